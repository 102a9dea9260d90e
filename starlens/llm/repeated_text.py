"""Removes text that occurs more than once: a suffix sort that stops at a threshold depth.

A window is the first ``length`` bytes of a suffix. Two suffixes are equal to that depth exactly if
their windows are, so the groups of equal windows are the repeated passages. The sort goes from the
most significant digit to the least, and suffixes that no other one shares a digit with leave it:

1. Every window is led by the rarest-looking short run of bytes in it (the one whose hash is lowest).
   Equal windows are led by equal runs at the same place, so windows sort by their lead first.
   Neighbouring windows with the same lead move as one block.
2. A block whose lead occurs nowhere else is unique and leaves. Blocks that agree in every byte
   of all their windows are repeated; one of them goes on for all.
3. What is left is cut into blocks of STEP windows and sorted by the bytes that those have in common,
   and at last into single windows.

Each pass counts digits with a grouped aggregation and joins the counts back, so a passage that
occurs in a third of all documents is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.hashing import BYTE_VALUES, RangeHashes, mix
from starlens.llm.tables import passing_tables, stored

LENGTH = 400
STEP = 16
#: Bytes that a task works on at once. Its arrays take about 80 times as much, however long a text is.
PART = 1 << 19
#: Enough for a place in the text at hand, which has two parts and a window at most.
PLACE_BITS = np.uint64(21)
#: A document row: its id and a hash that tells apart rows which repeat an id.
ROW = ["doc_id", "version"]
BLOCK = "doc_id long, version int, lead long, first long, last long, digit long, whole long"


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))


def lead_windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of neighbouring windows with one lead: its place, the first and the last window.

    ``ends`` has where each text of ``data`` ends. Windows do not cross texts.
    """
    run, n = max(1, length // 6), len(data)
    starts = np.concatenate([[0], ends[:-1]])
    lasts = ends - length
    fits = lasts >= starts
    if not fits.any():
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(n - run + 1)
    ranks = (RangeHashes(data).of(places, places + run) >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)
    span = length - run + 1
    padded = np.full((-(-len(ranks) // span) + 1) * span, 2**64 - 1, np.uint64)
    padded[:len(ranks)] = ranks
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    windows = n - length + 1
    leads = (np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
             & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts[fits], 1)
    np.add.at(change, lasts[fits] + 1, -1)
    at = np.flatnonzero(np.cumsum(change[:windows]))
    leads = leads[at]
    new = np.ones(len(at), bool)
    new[1:] = (leads[1:] != leads[:-1]) | (at[1:] != at[:-1] + 1)
    firsts = np.flatnonzero(new)
    return leads[firsts], at[firsts], at[np.append(firsts[1:], len(at)) - 1]


class _Digits:
    """Hashes of byte ranges: one kind for digits, another for whole blocks, so both must agree."""

    def __init__(self, data: np.ndarray):
        self._digit, self._whole = RangeHashes(data), RangeHashes(data, mix(BYTE_VALUES))

    def of(self, lead, first, last, start, end, length):
        shape = ((lead - first) * (length + 1) + lead - last).astype(np.uint64)
        return (self._digit.of(start, end).view(np.int64),
                mix(self._whole.of(first, last + length) + shape).view(np.int64))


def _frame(part: pd.DataFrame, owner: np.ndarray, starts: np.ndarray, lead, first, last, digit, whole) -> pd.DataFrame:
    shift = (part["offset"].to_numpy() - starts)[owner]
    return pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[owner], "version": part["version"].to_numpy()[owner],
                         "lead": lead + shift, "first": first + shift, "last": last + shift, "digit": digit, "whole": whole})


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), ends, ends - [len(t) for t in texts]


def _parts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows and their texts, about PART bytes at a time.

    A longer text comes in slices. Each starts at a multiple of PART, its ``offset``, and reaches into the next one
    as far as the windows do that start in it, so every window lies in exactly one slice.
    """
    for batch in batches:
        rows, offsets, texts, size = [], [], [], 0
        for row, text in enumerate(batch["text"]):
            data = text.encode()
            for offset in range(0, max(1, len(data) - length + 1), PART):
                rows.append(row)
                offsets.append(offset)
                texts.append(data[offset:offset + PART + length - 1])
                size += len(texts[-1])
                if size >= PART:
                    yield batch.iloc[rows].assign(offset=offsets), texts
                    rows, offsets, texts, size = [], [], [], 0
        if rows:
            yield batch.iloc[rows].assign(offset=offsets), texts


def _first_blocks(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in _parts(batches, length):
            data, ends, starts = _joined(texts)
            lead, first, last = lead_windows(data, ends, length)
            if len(lead):
                found = _Digits(data).of(lead, first, last, lead, lead + max(1, length // 6), length)
                yield _frame(part, np.searchsorted(ends, lead, "right"), starts, lead, first, last, *found)

    return docs.where(F.octet_length("text") >= length).mapInPandas(find, BLOCK)


def _smaller_blocks(docs: DataFrame, blocks: DataFrame, length: int, step: int) -> DataFrame:
    """The blocks cut where the distance from lead to window is a multiple of ``step``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in _parts(batches, length):
            data, _, starts = _joined(texts)
            own = [b.reshape(-1, 3) for b in part["blocks"]]
            own = [b[b[:, 1] // PART == offset // PART] - offset for b, offset in zip(own, part["offset"])]
            owner = np.repeat(np.arange(len(part)), [len(b) for b in own])
            if not len(owner):
                continue
            lead, first, last = np.concatenate(own).T + starts[owner]
            low, high = (lead - last) // step, (lead - first) // step
            n = high - low + 1
            which = np.repeat(np.arange(len(lead)), n)
            number = low[which] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            lead, owner = lead[which], owner[which]
            first = np.maximum(first[which], lead - number * step - step + 1)
            last = np.minimum(last[which], lead - number * step)
            found = _Digits(data).of(lead, first, last, lead - number * step,
                                     lead - number * step - step + 1 + length, length)
            yield _frame(part, owner, starts, lead, first, last, *found)

    listed = (blocks.groupBy(*ROW).agg(F.flatten(F.collect_list(F.array("lead", "first", "last"))).alias("blocks"))
              .withColumnsRenamed({"doc_id": "b_id", "version": "b_version"}))
    both = docs.join(listed, F.col("doc_id").eqNullSafe(F.col("b_id")) & (F.col("version") == F.col("b_version")))
    return both.select(*ROW, "text", "blocks").mapInPandas(cut, BLOCK)


def _sort_pass(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks that occur more than once as a whole, and those that only share their digit.

    Of equal blocks one stays among the second, to be compared with others in the next pass. Only the places of both
    are kept: the tables of all blocks and their digits, which take most of the room, go when the pass ends.
    """
    with passing_tables() as held:
        blocks = held(found, "windows")
        counts = blocks.groupBy("digit").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                             F.max("whole").alias("high")).where("n > 1")
        digits = held(counts.select("digit", (F.col("low") != F.col("high")).alias("mixed")), "digits")
        shared = held(blocks.join(digits, "digit"), "shared-digits")
        place = F.struct(*ROW, "lead", "first")
        wholes = held(shared.where("mixed").groupBy("digit", "whole").agg(
            F.count("*").alias("n"), F.min(place).alias("one")), "wholes")
        columns = [*ROW, "lead", "first", "last"]
        mixed = shared.where("mixed").join(wholes, ["digit", "whole"]).select(
            *columns, (F.col("n") > 1).alias("repeated"), ((F.col("n") == 1) | (place == F.col("one"))).alias("open"))
        same = shared.where("NOT mixed").select(*columns, F.lit(True).alias("repeated"), F.lit(False).alias("open"))
        judged = stored(same.unionByName(mixed), "judged-blocks")
    return judged.where("repeated").select(columns), judged.where("open").select(columns)


def _cut_out(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, windows in zip(batch["text"], batch["windows"]):
                data, kept, at, spans = text.encode(), [], 0, 0
                for first, last in sorted(map(tuple, windows.reshape(-1, 2).tolist())):
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                    at = max(at, last + length)
                rest = b"".join([*kept, data[at:]])
                rows.append((rest, rest.decode("utf-8", "ignore"), len(data) - len(rest), spans,
                             hashlib.sha256(rest).hexdigest()))
            yield pd.concat([batch[ROW].reset_index(drop=True), pd.DataFrame(
                rows, columns=["kept", "kept_text", "n_removed", "n_spans", "kept_sha256"])], axis=1)

    listed = (repeated.groupBy(*ROW).agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("windows"))
              .withColumnsRenamed({"doc_id": "b_id", "version": "b_version"}))
    both = docs.join(listed, F.col("doc_id").eqNullSafe(F.col("b_id")) & (F.col("version") == F.col("b_version")))
    return both.select(*ROW, "text", "windows").mapInPandas(
        remove, "doc_id long, version int, kept binary, kept_text string, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents that lose text, with what they keep.

    A byte goes if it lies in a string of ``length`` bytes that starts at any other place, in the
    same document or another. All occurrences go, the first too. Strings are judged on the input. Returns one row for
    each distinct (``doc_id``, ``version``) with ``kept`` (the remaining UTF-8 bytes, which can be empty or hold
    parts of characters), ``kept_text`` (the same without such parts), ``n_removed``, ``n_spans`` and ``kept_sha256``; ``version`` is ``hash(text)``. Null, empty and
    short texts lose nothing. Rows that repeat a document repeat its text, so both lose it. Other
    columns are ignored.
    """
    rows = _identified(docs)
    repeated, left = _sort_pass(_first_blocks(rows, length))
    touched = repeated.select(*ROW).unionByName(left.select(*ROW)).distinct().withColumnsRenamed(
        {"doc_id": "t_id", "version": "t_version"})
    texts = stored(rows.join(touched, F.col("doc_id").eqNullSafe(F.col("t_id"))
                             & (F.col("version") == F.col("t_version")), "left_semi").distinct(), "touched-texts")
    for step in (STEP, 1):
        more, left = _sort_pass(_smaller_blocks(texts, left, length, step))
        repeated = repeated.unionByName(more)
    return _cut_out(texts, repeated, length)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the folder, how much repeated text it loses and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = stored(remove_repeats(docs).drop("kept", "kept_text"), "removed").withColumnsRenamed({"doc_id": "c_id", "version": "c_version"})
    rows = _identified(docs).select(*ROW, F.octet_length("text").cast("long").alias("n_bytes"),
                                    F.sha2(F.col("text"), 256).alias("text_sha256"))
    return rows.join(cut, F.col("doc_id").eqNullSafe(F.col("c_id")) & (F.col("version") == F.col("c_version")), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
