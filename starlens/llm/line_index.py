"""Removes lines that several documents share, and gives them back when documents go.

The index of a corpus has two parts:

* ``references``, an exact table with one row for each line key and document that holds it. How many rows
  a key has is its reference count.
* ``filters``, a cuckoo filter for each shard of the keys. It holds the keys with two references or more,
  so the lines that occur in one document only, which are most lines, leave after one look.
  What a filter takes for a shared line by mistake goes when the references are counted.

Adding documents adds references, and deleting documents removes them. A key enters its filter when its count
reaches two and leaves it when the count falls below. So after a deletion the index, and what it drops, is
the same as if the documents had never been added. Every update writes new tables and leaves the old
ones alone, so a stopped update has no effect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.cuckoo import CuckooFilter
from starlens.llm.tables import stored

#: Shorter keys are never dropped, such as closing brackets and empty lines.
SHORTEST = 10
#: A shard keeps about three bytes in memory for each shared line, so ten billion of these take 120 MB a task.
SHARDS = 256
WHITE_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """A digest of the line without outer white space and with A-Z in lower case; None for a short one."""
    text = line.strip(WHITE_SPACE).lower()
    if len(text) < SHORTEST or len(text) < 4 * SHORTEST and len(text.decode()) < SHORTEST:
        return None
    return hashlib.blake2b(text, digest_size=16).digest()


def held_lines(docs: DataFrame) -> DataFrame:
    """(key, doc_id): each line key of each document once. Rows without an id count as one last document."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = {line_key(line) for line in text.encode().split(b"\n")} - {None}
                keys += found
                owners += [doc_id] * len(found)
            yield pd.DataFrame({"key": keys, "doc_id": pd.Series(owners, dtype="int64")})

    return docs.select(_place("doc_id").alias("doc_id"), "text").where("text IS NOT NULL").mapInPandas(
        find, "key binary, doc_id long").distinct()


def _place(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(2**63 - 1))


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(spark.createDataFrame([], "key binary, doc_id long"),
                   spark.createDataFrame([], "shard int, tables array<binary>"))

    def _through_filters(self, keys: DataFrame, update: bool) -> DataFrame:
        """Sends each key past the filter of its shard.

        With ``update``, keys whose ``shared`` is true enter and the others leave, and the new filters come
        back. Else the keys come back that a filter holds. A filter comes first in its shard, and the keys
        follow in batches, so a task holds one filter at a time.
        """
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, own = None, CuckooFilter()
            for batch in batches:
                for number, rows in batch.groupby("shard", sort=True):
                    if number != shard:
                        if update and shard is not None:
                            yield pd.DataFrame({"shard": [shard], "tables": [own.to_bytes()]})
                        shard, own = number, CuckooFilter()
                    first = rows["tables"].iloc[0]
                    if first is not None:
                        own, rows = CuckooFilter(first), rows.iloc[1:]
                    if not len(rows):
                        continue
                    hashes, shared = _hashes(rows["key"]), rows["shared"].to_numpy(bool)
                    if update:
                        own.remove(hashes[~shared])
                        own.add(hashes[shared])
                    else:
                        yield rows[["key"]][own.holds(hashes)]
            if update and shard is not None:
                yield pd.DataFrame({"shard": [shard], "tables": [own.to_bytes()]})

        flag = F.col("shared") if update else F.lit(True)
        asked = keys.select(F.pmod(F.crc32("key"), F.lit(SHARDS)).cast("int").alias("shard"), "key",
                            flag.alias("shared"), F.lit(None).cast("array<binary>").alias("tables"))
        both = asked.unionByName(self.filters, allowMissingColumns=True)
        return both.repartition("shard").sortWithinPartitions("shard", F.col("tables").isNull()).mapInPandas(
            run, "shard int, tables array<binary>" if update else "key binary")

    def _counted(self, keys: DataFrame) -> DataFrame:
        """The reference count of each of ``keys`` that has any, and its first document."""
        return (self.references.join(keys, "key", "left_semi").groupBy("key")
                .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))

    def _moved(self, changed: DataFrame, after: LineIndex) -> LineIndex:
        """``after`` with filters for the keys in ``changed`` that became shared or ceased to be."""
        counts = changed.join(self._counted(changed).select("key", F.col("n").alias("old")), "key", "left").join(
            after._counted(changed).select("key", F.col("n").alias("new")), "key", "left")
        was, now = (F.coalesce(F.col(c), F.lit(0)) > 1 for c in ("old", "new"))
        moved = counts.where(was != now).select("key", now.alias("shared"))
        return replace(after, filters=stored(self._through_filters(moved, update=True), "line-filters"))

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents. One that it has already gains the lines that are new to it."""
        added = stored(held_lines(docs).join(self.references, ["key", "doc_id"], "left_anti"), "line-references")
        return self._moved(added.select("key").distinct(), replace(self, references=self.references.unionByName(added)))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``ids``.

        This writes the references anew, so delete many documents at a time.
        """
        gone = ids.select(_place("doc_id").alias("doc_id")).distinct()
        left = stored(self.references.join(gone, "doc_id", "left_anti").select("key", "doc_id"), "line-references")
        changed = stored(self.references.join(gone, "doc_id", "left_semi").select("key").distinct(), "line-keys")
        return self._moved(changed, replace(self, references=left))

    def repeated_lines(self) -> DataFrame:
        """(doc_id, keys): the lines of each document that one with a smaller id holds as well."""
        maybe = stored(self._through_filters(self.references.select("key").distinct(), update=False), "line-keys")
        firsts = self._counted(maybe).where("n > 1").select("key", "first")
        return (self.references.join(firsts, "key").where("doc_id > first")
                .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Every row of ``docs`` as ``document``, with ``n_lines``, ``n_dropped`` and the ``kept_text``.

    ``docs`` are documents of the index, all or some. A line of ten characters or more stays only in the
    document with the smallest id of those that hold it, there as often as it occurs; outer white space and
    the case of A-Z don't count. A null or empty text is one empty line and keeps it (``kept_text`` is empty).
    Rows without an id keep only what no document with an id holds. Rows that repeat an id count as one document.
    Other columns stay inside ``document``.
    """
    @F.pandas_udf("n long, text string")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, keys):
            if text is None:
                rows.append((0, None))
                continue
            lines, dropped = text.encode().split(b"\n"), set(dropped)
            kept = [line for line in lines if line_key(line) not in dropped]
            rows.append((len(lines) - len(kept), b"\n".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n", "text"])

    text = F.coalesce("document.text", F.lit(""))
    both = docs.select(F.struct("*").alias("document"), _place("doc_id").alias("place")).join(
        index.repeated_lines().withColumnRenamed("doc_id", "place"), "place", "left")
    cut = both.select("document", without(F.when(F.col("keys").isNotNull(), text), F.col("keys")).alias("cut"))
    return cut.select("document", F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                      F.col("cut.n").alias("n_dropped"), F.coalesce("cut.text", text).alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the folder, how many lines it loses to others and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs, LineIndex.empty(spark).insert(docs)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
