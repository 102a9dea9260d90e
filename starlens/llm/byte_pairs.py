"""Byte-level BPE encoding and decoding that encodes each distinct piece of the corpus once.

1. Each block of documents is exploded into pieces and their positions. Its distinct pieces are dealt to buckets by
   their hash; positions don't travel with them.
2. In its bucket, every distinct piece is encoded once for the whole corpus. A piece as frequent as "the" has one
   entry for each block, not one for each occurrence.
3. The ids return to their blocks, where they meet the positions, and are put back in order. Decoding looks the ids up
   in the table of token bytes.

Blocks are exploded twice, once for the pieces and once for the positions: that costs less than to keep either.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.hashing import in_parts
from starlens.llm.packing import read_definition
from starlens.llm.pieces import split_pieces

#: How text is split before pairs are merged; tokens never cross these matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16 << 20
BUCKETS = 64
#: The pieces of a block in one bucket: ``content`` has them one after another and ``lengths`` their characters on the way
#: out; their ids and the number of these on the way back.
PIECES = "block long, bucket int, content binary, lengths binary"
#: A block of documents: where each one's pieces end, how many positions each distinct piece has, and the gaps between them.
#: The distinct pieces are in the order of their buckets.
POSITIONS = "block long, docs array<long>, ends array<long>, sizes binary, gaps binary"
#: Pieces that a task remembers of a bucket; past this it forgets them all and starts anew.
REMEMBERED = 300_000


def load_ranks(definition: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers in as many bytes as each needs, seven bits at a time, the lowest first."""
    rest, planes, used = numbers.astype(np.uint64), [], []
    more = np.ones(len(rest), bool)
    while more.any():
        used.append(more)
        more = rest > 127
        planes.append((rest & np.uint64(127)).astype(np.uint8) | (more.astype(np.uint8) << 7))
        rest >>= np.uint64(7)
        more = more & used[-1]
    return np.stack(planes, 1)[np.stack(used, 1)].tobytes() if planes else b""


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    data = np.frombuffer(packed, np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another.

    Works through some hundred thousand runs at a time, so that its own numbers take little memory.
    """
    out = [values[:0]]
    for at in range(0, len(starts), 1 << 18):
        size = lengths[at:at + (1 << 18)]
        ends = np.cumsum(size)
        out.append(values[np.repeat(starts[at:at + (1 << 18)] - ends + size, size) + np.arange(ends[-1])])
    return np.concatenate(out)


def _blocks(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[tuple]:
    """Blocks of documents: number, ids, where their pieces end, the distinct pieces, their buckets, and all places.

    A block comes out alike however often it is made, so its pieces can go another way than its positions.
    """
    block = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts = batch["text"].fillna("")
        for part in in_parts(list(texts), BLOCK_BYTES):
            numbers: dict[str, int] = {}
            stream, ends = [], []
            for text in texts.iloc[part]:
                pieces = split_pieces(text)
                for new in dict.fromkeys(pieces):
                    numbers.setdefault(new, len(numbers))
                stream.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
                ends.append(len(pieces))
            bucket = np.fromiter((zlib.crc32(p.encode()) % buckets for p in numbers), np.int64, len(numbers))
            order = np.argsort(bucket, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            yield (block, list(batch["doc_id"].iloc[part]), np.cumsum(ends), np.array(list(numbers), object)[order],
                   bucket[order], rank[np.concatenate(stream)])
            block += 1


def _pieces(docs: DataFrame, buckets: int) -> DataFrame:
    """A row for each block and bucket with the distinct pieces that the block has in it."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _, _, pieces, bucket, _ in _blocks(batches, buckets):
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            yield pd.DataFrame([
                (block, k, "".join(own := pieces[a:b]).encode(), pack_numbers(np.fromiter(map(len, own), np.int64, b - a)))
                for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a], columns=_names(PIECES))

    return docs.select("doc_id", "text").mapInPandas(explode, PIECES)


def _positions(docs: DataFrame, buckets: int) -> DataFrame:
    """A row for each block with its documents and the places of all pieces."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, ids, ends, pieces, _, places in _blocks(batches, buckets):
            sizes = np.bincount(places, minlength=len(pieces))
            places = np.argsort(places, kind="stable")
            gaps = np.diff(places, prepend=0)
            firsts = np.cumsum(sizes) - sizes
            gaps[firsts] = places[firsts]
            yield pd.DataFrame([(block, ids, ends, pack_numbers(sizes), pack_numbers(gaps))], columns=_names(POSITIONS))

    return docs.select("doc_id", "text").mapInPandas(explode, POSITIONS)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _encode(entries: DataFrame, definition: str, buckets: int) -> DataFrame:
    shared = entries.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=load_ranks(shared.value), special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.bucket != bucket or len(known) > REMEMBERED:
                    bucket, known = row.bucket, {}
                text, ends = row.content.decode(), np.cumsum(unpack_numbers(row.lengths)).tolist()
                pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
                for piece in pieces:
                    if piece not in known:
                        known[piece] = encoding.encode_ordinary(piece)
                found = [known[p] for p in pieces]
                yield pd.DataFrame([(row.block, row.bucket, pack_numbers(np.array([i for one in found for i in one], np.int64)),
                                     pack_numbers(np.fromiter(map(len, found), np.int64, len(found))))], columns=_names(PIECES))

    return entries.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInPandas(encode, PIECES)


def _assemble(documents: pd.Series, rows: pd.DataFrame, token_bytes: np.ndarray, token_starts: np.ndarray) -> pd.DataFrame:
    """Puts the ids of a block back by position and decodes them."""
    ends = np.asarray(documents["ends"], np.int64)
    rows = rows.sort_values("bucket")
    own = np.concatenate([np.zeros(0, np.int64), *map(unpack_numbers, rows["lengths"])])
    ids = np.concatenate([np.zeros(0, np.uint32), *(unpack_numbers(c).astype(np.uint32) for c in rows["content"])])
    sizes, gaps = unpack_numbers(documents["sizes"]), unpack_numbers(documents["gaps"])
    firsts, sums = np.cumsum(sizes) - sizes, np.cumsum(gaps)
    places = sums - np.repeat(sums[firsts] - gaps[firsts], sizes)
    starts, lengths = np.zeros((2, ends[-1]), np.int64)
    starts[places] = np.repeat(np.cumsum(own) - own, sizes)
    lengths[places] = np.repeat(own, sizes)
    tokens = gather(ids, starts, lengths)
    widths = np.diff(token_starts)[tokens]
    text = gather(token_bytes, token_starts[tokens], widths)
    token_ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
    byte_ends = np.concatenate([[0], np.cumsum(widths)])[token_ends]
    tokens = tokens.astype("<u4")
    return pd.DataFrame({
        "doc_id": pd.array(documents["docs"], "Int64"), "n_tokens": np.diff(token_ends),
        "ids": [tokens[a:b].tobytes() for a, b in zip(token_ends, token_ends[1:])],
        "decoded": [text[a:b].tobytes() for a, b in zip(byte_ends, byte_ends[1:])]})


def encode_documents(docs: DataFrame, definition: str, buckets: int | None = None) -> DataFrame:
    """One row per document: ``n_tokens``, its ``ids`` (little-endian 32-bit numbers) and the bytes they decode to.

    ``definition`` is the text of a rank file with a token and its rank on each line. Strings of
    special tokens are ordinary text. Null and empty texts have no ids. Rows without an id and
    repeated rows are encoded like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = buckets or max(BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranks = load_ranks(definition)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8),
                                          np.cumsum([0, *map(len, tokens)])))

    def assemble(documents: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _assemble(documents.iloc[0], rows, *table.value)

    return _positions(docs, buckets).groupBy("block").cogroup(
        _encode(_pieces(docs, buckets), definition, buckets).groupBy("block")).applyInPandas(
        assemble, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of every document of the folder and of the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, read_definition("byte_bpe_50k.tiktoken", tokenizers)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
