"""Packs tokenised documents into training sequences of equal length.

A document longer than a sequence fills whole sequences first. What remains of the documents is
packed in groups by multiway differencing (Karmarkar and Karp): every rest starts as a partition
of its own with one filled window, and the two most uneven partitions are merged again and again,
the fullest window of one with the emptiest of the other. That leaves windows of nearly equal
size. What a window holds beyond its capacity then moves to one with room.

Packing needs no order among documents, so every task packs what it reads and nothing is shuffled.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.hashing import in_parts
from starlens.llm.pieces import Memory, load_tokenizer, split_pieces, tokenizer_file, worker_memory

CAPACITY = 2048
END = 1
#: Windows that are packed together.
GROUP = 16

#: A part of a document: its id, the number of its tokens, where the part starts, and its ids as bytes.
Part = tuple[int, int, int, bytes]
PIECE = ("doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long")


def even_windows(sizes: list[int], n: int) -> list[list[int]]:
    """Deals the items to ``n`` windows of nearly equal total size; returns the item numbers of each."""
    empty = [(0, [])] * (n - 1)
    heap = [(-size, i, [(size, [i]), *empty]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = sorted(((a + b, x + y) for (a, x), (b, y) in zip(one, reversed(other))), key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], made, merged))
        made += 1
    return [items for _, items in heap[0][2]] if heap else []


def _cut(part: Part, length: int) -> tuple[Part, Part]:
    doc, total, start, ids = part
    return (doc, total, start, ids[:4 * length]), (doc, total, start + length, ids[4 * length:])


def pack_group(parts: list[Part], capacity: int = CAPACITY) -> list[list[Part]]:
    """Sequences of at most ``capacity`` tokens that hold all parts; as few as their total allows."""
    sizes = [len(p[3]) // 4 for p in parts]
    windows = [[parts[i] for i in items] for items in even_windows(sizes, -(-sum(sizes) // capacity))]
    spare: list[Part] = []
    for window in windows:
        over = sum(len(p[3]) // 4 for p in window) - capacity
        while over > 0:
            part = window.pop()
            size = len(part[3]) // 4
            if size > over:
                kept, part = _cut(part, size - over)
                window.append(kept)
            spare.append(part)
            over -= size
    for window in windows:
        room = capacity - sum(len(p[3]) // 4 for p in window)
        while room > 0 and spare:
            part = spare.pop()
            if len(part[3]) // 4 > room:
                part, rest = _cut(part, room)
                spare.append(rest)
            window.append(part)
            room -= len(part[3]) // 4
    return windows


def pack(parts: Iterator[Part], capacity: int = CAPACITY) -> Iterator[list[Part]]:
    """Sequences for a stream of whole documents, holding no more than a group of them at a time."""
    waiting, size = [], 0
    for part in parts:
        while len(part[3]) >= 4 * capacity:
            full, part = _cut(part, capacity)
            yield [full]
        while part[3]:
            taken, part = _cut(part, GROUP * capacity - size)
            waiting.append(taken)
            size += len(taken[3]) // 4
            if size == GROUP * capacity:
                yield from pack_group(waiting, capacity)
                waiting, size = [], 0
    yield from pack_group(waiting, capacity)


def _plain(text: str) -> str:
    """The text in lower case where that can't change its ids, so that more pieces are equal.

    The tokenizer lowers case itself. Special strings must keep theirs, and beyond Latin-1 it may
    treat a letter differently.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """One row per piece of a document in a sequence: where it lies in both, and its token ids.

    ``definition`` is the text of the JSON file of a tokenizer that ignores case. A document is its ids and then ``end``; null
    and empty texts are just ``end``. ``ids`` holds little-endian 32-bit numbers. Rows without an id
    and repeated rows are packed like any other. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def remember() -> Memory:
        tokenizer = load_tokenizer(shared.value)
        return Memory(lambda new: (array("I", e.ids).tobytes()
                                   for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[Part]:
        memory, last = worker_memory(f"ids {hash(shared.value)}", remember), array("I", [end]).tobytes()
        for batch in batches:
            ids, texts = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"].fillna("")
            for part in in_parts(list(texts)):
                pieces = [split_pieces(_plain(t)) for t in texts.iloc[part]]
                memory.learn(pieces)
                for doc, found in zip(ids.iloc[part], pieces):
                    tokens = b"".join(map(memory.__getitem__, found)) + last
                    yield doc, len(tokens) // 4, 0, tokens

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows = TaskContext.get().partitionId() << 40, []
        for window in pack(encoded(batches), capacity):
            offset = 0
            for doc, total, start, ids in window:
                rows.append((doc, total, start, len(ids) // 4, ids, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= 2000:
                yield _rows(rows)
                rows = []
        yield _rows(rows)

    return docs.select("doc_id", "text").mapInPandas(run, PIECE)


def _rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])
    return frame.astype({"doc_id": "Int64"})


def read_definition(name: str, folder: str | None = None) -> str:
    with open(tokenizer_file(name, folder), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents of the folder packed into sequences, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, read_definition("word_bpe_49k.json", tokenizers)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
