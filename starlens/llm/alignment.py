"""Aligns the tokens that two tokenizers make of the same texts, and counts which ones stand for each other.

Both token sequences of a document cover the same bytes. An as-of merge finds, for each token start, the token
of the other side that covers it, in both directions. Where the covering token starts at the same byte, all
tokens before have ended on both sides, so a new group begins. Every token of a group is linked to every one
that the other side has in it.

How many documents link two ids is counted over the whole corpus. The pairs found most often are looked up in
a table of bounded size that every worker has, so a pair that most documents hold is never a hot key; the
many rare pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import gather
from starlens.llm.packing import read_definition
from starlens.llm.pieces import load_tokenizer, tokenizer_file, worker_memory
from starlens.llm.tables import stored

#: Characters of text whose tokens are aligned at once.
PART = 1 << 19
#: Pairs in the table that every worker has: 16 MB.
FREQUENT = 1 << 20
#: Groups with more links are counted by distinct ids, as listing the links would take too much memory.
LARGE_GROUP = 1 << 14
#: Pairs that a counting task holds before it passes on their counts.
HELD = 4 << 20

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer, by id.

    Its vocabulary writes a byte as the character of that number where this is printable, and the other bytes,
    in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte.get(c, 0) for c in token)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of every piece of a SentencePiece model, by id."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text before every space that follows a word. No token of either tokenizer lies across such a place.
split_words = re.compile(f"[{_SPACE}]*+[^{_SPACE}]++(?:(?! )[{_SPACE}]++[^{_SPACE}]*+)*+|[{_SPACE}]++").findall
#: Characters of new words that are encoded as one text, and characters of words that a worker remembers.
TEXT, REMEMBERED = 4000, 16 << 20


class Encoder:
    """Encodes texts with both tokenizers, and remembers the ids of every word.

    A word is encoded only once, together with other new ones, so that none costs a call of its own.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._one, self._other = load_tokenizer(definition), SentencePieceProcessor(model_proto=model)
        self._one.encode_special_tokens = True
        self.tokens = byte_level_tokens(definition), piece_tokens(self._other)
        self.widths = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens)
        self._bytes = tuple(np.frombuffer(b"".join(tokens), np.uint8) for tokens in self.tokens)
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, int] = {}
        self._size = 0
        self._ids = [np.zeros(0, np.int32)] * 2
        self._ends = [np.zeros(1, np.int64)] * 2
        self._known = np.zeros(0, bool)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        """The ids on both sides of texts that start with a space. The second tokenizer puts one there itself."""
        one = (e.ids for e in self._one.encode_batch_fast(texts, add_special_tokens=False))
        other = self._other.encode([t[1:] for t in texts], num_threads=1)
        return [np.concatenate([np.array(ids[1:], np.int32) for ids in side]) for side in (one, other)]

    def _same(self, side: int, ids: np.ndarray, text: bytes) -> bool:
        widths = self.widths[side]
        return widths[ids].sum() == len(text) and (
            gather(self._bytes[side], (np.cumsum(widths) - widths)[ids], widths[ids]).tobytes() == text)

    def _learn(self, words: list[str]) -> None:
        texts, size = [], TEXT
        for word in words:  # white space at the end of a word would join with what follows
            if size >= TEXT or texts[-1][-1].isspace():
                texts.append([" a"])
                size = 0
            texts[-1].append(word)
            size += len(word)
        whole, sizes = "".join(words).encode(), np.array([len(w.encode()) for w in words])
        sides = self._encoded(["".join(text) for text in texts])
        if all(self._same(side, ids, whole) for side, ids in enumerate(sides)):
            ends = [np.searchsorted(np.cumsum(self.widths[side][ids]), np.cumsum(sizes), "left") + 1
                    for side, ids in enumerate(sides)]
            known = np.ones(len(words), bool)
        else:  # some word has other bytes than its tokens
            each = [self._encoded([" a" + word]) for word in words]
            known = np.array([all(self._same(side, ids, word.encode()) for side, ids in enumerate(found))
                              for word, found in zip(words, each)])
            sides = [np.concatenate([found[side] for found in each]) for side in (0, 1)]
            ends = [np.cumsum([len(found[side]) for found in each]) for side in (0, 1)]
        self._words.update(zip(words, range(len(self._words), len(self._words) + len(words))))
        self._ends = [np.concatenate([old, old[-1] + new]) for old, new in zip(self._ends, ends)]
        self._ids = [np.concatenate(both) for both in zip(self._ids, sides)]
        self._known = np.concatenate([self._known, known])
        self._size += len(whole)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of each text on both sides; None if one side lacks any of its bytes."""
        if self._size > REMEMBERED:
            self._forget()
        found = list(map(split_words, texts))
        if new := list(set().union(*found).difference(self._words)):
            self._learn(new)
        words = np.fromiter(map(self._words.__getitem__, chain.from_iterable(found)), np.int64)
        edges = np.cumsum([0, *map(len, found)])
        sides = []
        for ids, ends in zip(self._ids, self._ends):
            sizes = np.diff(ends)[words]
            sides.append(np.split(gather(ids, ends[words], sizes), np.concatenate([[0], np.cumsum(sizes)])[edges[1:-1]]))
        known = np.logical_and.reduceat(self._known[words], edges[:-1])
        return [pair if good else None for *pair, good in zip(*sides, known)]


class Aligner(Encoder):
    """Aligns what both tokenizers make of a text."""

    def __init__(self, definition: str, model: bytes):
        super().__init__(definition, model)
        numbers = [f"{i}{end}".encode() for i in range(max(map(len, self.tokens))) for end in ",|;"]
        self._numbers = np.frombuffer(b"".join(numbers), np.uint8)
        self._number_widths = np.array([len(n) for n in numbers])
        self._number_starts = np.cumsum(self._number_widths) - self._number_widths

    def align(self, ids: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        """For each document: its groups and links, its groups as text, and its pairs of ids with their numbers.

        A pair is one number, the first id times the size of the second vocabulary plus the second id.
        Starts count on from one document to the next, so they are the key of a document as well: the token that
        covers a start always belongs to the same one.
        """
        sides = []
        for side in (0, 1):
            tokens = np.concatenate([pair[side] for pair in ids]).astype(np.int64)
            ends = np.cumsum(self.widths[side][tokens])
            sides.append(pd.DataFrame({"start": ends - self.widths[side][tokens], "id": tokens}))
        one, other = sides
        group = []
        for own, across in ((one, other), (other, one)):
            covering = pd.merge_asof(own[["start"]], across[["start"]].assign(cover=across["start"]), on="start")
            group.append(np.cumsum(covering["cover"].to_numpy() == own["start"].to_numpy()) - 1)
        a, b = one["id"].to_numpy(), other["id"].to_numpy()
        n = int(group[0][-1]) + 1
        n_a, n_b = (np.bincount(g, minlength=n) for g in group)
        end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
        doc_of_group = np.searchsorted(np.cumsum([len(pair[0]) for pair in ids]), end_a - 1, "right")
        edges = np.searchsorted(doc_of_group, np.arange(len(ids) + 1))
        links = np.concatenate([[0], np.cumsum(n_a * n_b)])[edges]

        text, text_ends = self._written(a, b, group, end_a, end_b)
        at = np.concatenate([[0], text_ends])[edges]
        keys, times = self._pairs(a, b, group[0], n_a, n_b, end_b, doc_of_group)
        bounds = np.searchsorted(keys >> 40, np.arange(len(ids) + 1))
        for k in range(len(ids)):
            own = slice(bounds[k], bounds[k + 1])
            yield (edges[k + 1] - edges[k], links[k + 1] - links[k], text[at[k]:at[k + 1] - 1],
                   keys[own] & ((1 << 40) - 1), times[own])

    def _written(self, a, b, group, end_a, end_b) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all groups as text, and where each group ends in it."""
        order = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
        order[np.arange(len(a)) + (end_b - n_b)[group[0]]] = 3 * a
        order[np.arange(len(b)) + end_a[group[1]]] = 3 * b
        order[end_a + end_b - n_b - 1] += 1
        order[end_a + end_b - 1] += 2
        widths = self._number_widths[order]
        return gather(self._numbers, self._number_starts[order], widths), np.cumsum(widths)[end_a + end_b - 1]

    def _pairs(self, a, b, group, n_a, n_b, end_b, doc_of_group) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of each document, in order, and how many links each has."""
        size = len(self.tokens[1])
        large = np.flatnonzero(n_a * n_b > LARGE_GROUP)
        repeats = np.where(np.isin(group, large), 0, n_b[group])
        ends = np.cumsum(repeats)
        right = np.arange(ends[-1]) + np.repeat((end_b - n_b)[group] - ends + repeats, repeats)
        keys = [np.repeat((doc_of_group[group] << 40) + a * size, repeats) + b[right]]
        times = [np.ones(len(keys[0]), np.int64)]
        end_a = np.cumsum(n_a)
        for g in large:
            (x, count_x), (y, count_y) = (np.unique(ids[end[g] - n[g]:end[g]], return_counts=True)
                                          for ids, end, n in ((a, end_a, n_a), (b, end_b, n_b)))
            keys.append(((doc_of_group[g] << 40) + x[:, None] * size + y).ravel())
            times.append((count_x[:, None] * count_y).ravel())
        keys, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first], np.add.reduceat(times, first)


@dataclass
class _Document:
    """What the parts of one text add up to."""

    doc_id: int | None
    whole: bool = True
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    digest: object = field(default_factory=hashlib.sha256)
    pairs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)

    def add(self, ids: tuple[np.ndarray, np.ndarray], groups: int, links: int, text: np.ndarray, pairs, times) -> None:
        self.digest.update(b";" * bool(self.pairs) + text.tobytes())
        self.numbers += [len(ids[0]), len(ids[1]), groups, links]
        self.pairs.append(pairs)
        self.times.append(times)

    def row(self) -> tuple:
        if not self.whole or not self.pairs:
            return self.doc_id, 0, 0, 0, 0, "", [], []
        pairs, times = self.pairs[0], self.times[0]
        if len(self.pairs) > 1:
            pairs, place = np.unique(np.concatenate(self.pairs), return_inverse=True)
            times = np.zeros(len(pairs), np.int64)
            np.add.at(times, place, np.concatenate(self.times))
        return self.doc_id, *self.numbers.tolist(), self.digest.hexdigest(), pairs, times


_between_words = re.compile(r"(?<=\w) (?=\w)").search


def _parts_of(text: str) -> Iterator[str]:
    """A text, cut between words into parts of about PART characters, each with the space before it."""
    text, start = " " + text, 0
    while len(text) - start > 2 * PART and (cut := _between_words(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, a digest of its groups, and its linked ids.

    ``pairs`` has each pair of ids once, as one number, and ``times`` how many links it has. ``row`` numbers the
    rows. See ``token_alignment`` for odd inputs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = worker_memory(f"aligner {hash(shared.value)}", lambda: Aligner(*shared.value))

        def align(waiting: list[tuple[_Document, str]]) -> None:
            found = list(zip([d for d, _ in waiting], aligner.encode([t for _, t in waiting])))
            for document, ids in found:
                document.whole &= ids is not None
            found = [(d, ids) for d, ids in found if ids is not None]
            if found:
                for (document, ids), result in zip(found, aligner.align([ids for _, ids in found])):
                    document.add(ids, *result)

        for batch in batches:
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            done, waiting, size = [], [], 0
            for doc_id, text in zip(ids, batch["text"]):
                done.append(_Document(doc_id))
                for part in _parts_of(text) if text else ():
                    waiting.append((done[-1], part))
                    size += len(part)
                    if size > PART:
                        align(waiting)
                        yield _rows(done[:-1])
                        done, waiting, size = done[-1:], [], 0
            align(waiting)
            yield _rows(done)

    found = docs.select("doc_id", "text").mapInPandas(run, ALIGNED.removeprefix("row long, "))
    return found.select(F.monotonically_increasing_id().alias("row"), "*")


def _rows(documents: list[_Document]) -> pd.DataFrame:
    names = [c.split()[0] for c in ALIGNED.split(", ")][1:]
    return pd.DataFrame([d.row() for d in documents], columns=names).astype({"doc_id": "Int64"})


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many documents link the two ids."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(pairs)
                size += len(pairs)
                if size > HELD:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("pair", "n"), np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True))))

    return aligned.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The pairs found in at least so many documents, a power of two, that there are at most ``most``."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 62, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row.power
    return counts.where(F.col("n") >= 2**least).toPandas().sort_values("pair")


def token_alignment(docs: DataFrame, definition: str, model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: how the tokens of two tokenizers align in it.

    ``definition`` is the text of the JSON file of a byte-level tokenizer, which encodes a space and the text;
    ``model`` has the bytes of a SentencePiece model, which puts that space itself. Special strings are plain text.
    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and ``n_links``, ``groups_sha256``,
    ``n_best`` (links whose pair is in no fewer documents than any other pair with the same first id) and
    ``count_sum`` (the documents that have the pair, added up over all links).

    Null and empty texts, and texts that either tokenizer doesn't keep byte for byte, have zeros and an empty
    digest. Rows without an id and repeated rows count like any other. Other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    spark, size = docs.sparkSession, SentencePieceProcessor(model_proto=model).get_piece_size()
    aligned = stored(align_documents(docs, definition, model), "aligned")
    counts = stored(count_pairs(aligned), "pair-counts")
    first_id = F.expr(f"pair div {size}")
    highest = counts.groupBy(first_id.alias("first")).agg(F.max("n").alias("highest"))
    best = highest.toPandas()  # one row for each id of a vocabulary
    top = np.zeros(int(best["first"].max()) + 1 if len(best) else 1, np.int64)
    top[best["first"]] = best["highest"]
    known = _frequent(counts, frequent)
    table = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64), top))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, numbers, top = table.value
        for batch in batches:
            rows = []
            for row, pairs, times in zip(batch["row"], batch["pairs"], batch["times"]):
                place = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
                found = keys[place] == pairs if len(keys) else np.zeros(len(pairs), bool)
                n, links = numbers[place[found]], times[found]
                rows.append((row, links[n == top[pairs[found] // size]].sum(), (n * links).sum(), pairs[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["row", "n_best", "count_sum", "pairs", "times"])

    sums = stored(aligned.select("row", "pairs", "times").where(F.size("pairs") > 0).mapInPandas(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "pair-sums")
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counts.where(F.col("n") <= (int(known["n"].min()) if len(known) else 2**62)), "pair")
            .withColumn("first", first_id).join(highest, "first")
            .select("row", F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("n") * F.col("times")).alias("count_sum")))
    whole = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(whole, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align in every document of the folder."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as f:
        model = f.read()
    return token_alignment(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           read_definition("byte_bpe_50k.json", tokenizers), model)
