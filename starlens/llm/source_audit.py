"""Compares the vocabulary of every source of documents with its language and with the other sources.

Sources are told apart by the shares that their terms have in them, and the terms that a source uses most beyond
its language name what is peculiar about it: boilerplate, a topic, a broken extraction.

Term texts stay where they were counted. What is shuffled to count terms is a 64-bit digest of each. Texts come
in twice, both times late: the least and the greatest text of each digest that is frequent enough, which
differ exactly where two terms share a digest, so that those are split by their text; and the texts of the terms
that a report lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import stored
from starlens.operators.joins import bounded_broadcast

#: A term counts for a language if so many of its documents hold it.
LEAST_DOCUMENTS = 3
TOP = 200
#: Shares are whole numbers of this part, so that sums don't depend on their order.
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it passes them on, and counts that are compared at once.
HELD, BLOCK_TERMS = 500_000, 50_000
#: A task counts fewer than 2**40 occurrences before it passes them on.
PLACE_BITS = 40
#: Bytes of a long text that are cut into terms at once.
SLICE = 4 << 20
#: ASCII letters in lower case, bytes of other characters as they are, and spaces for the rest.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms(text: str) -> Iterator[list[bytes]]:
    """The runs of ASCII letters and non-ASCII characters of a text, some MB at a time; A-Z in lower case."""
    data, start = text.encode().translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, counts): for each term the documents with it, and its occurrences in each source.

    They are counted within each task only, and packed as numbers with the ``place`` of the source above PLACE_BITS;
    place 0 is for the documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, dict[int, Counter]] = {}

        def passed_on() -> Iterator[pd.DataFrame]:
            for lang, places in held.items():
                rows: dict[bytes, list[int]] = {term: [] for term in places[0]}
                for place, own in places.items():
                    for term, n in own.items():
                        rows[term].append((place << PLACE_BITS) + n)
                if rows:
                    yield pd.DataFrame({"lang": lang, "term": [t.decode() for t in rows], "counts": list(rows.values())})
            held.clear()

        for batch in batches:
            for lang, place, text in zip(batch["lang"], batch["place"], batch["text"]):
                places = held.setdefault(lang, {0: Counter()})
                own, seen = places.setdefault(place, Counter()), set()
                for found in terms(text):
                    own.update(found)
                    seen.update(found)
                places[0].update(seen)
            if sum(len(own) for places in held.values() for own in places.values()) > HELD:
                yield from passed_on()
        yield from passed_on()

    return docs.select("lang", "place", "text").mapInPandas(count, "lang string, term string, counts array<long>")


def _summed(parts: DataFrame, key: str) -> DataFrame:
    """(lang, key, places, ns): what all tasks counted for each term that enough documents hold.

    Rows move once, to the task of their term. What follows there needs no other shuffle.
    """
    each = parts.select("lang", key, "counts").repartition("lang", key).select("lang", key, F.explode("counts").alias("count"))
    sums = each.groupBy("lang", key, F.shiftright("count", PLACE_BITS).cast("int").alias("place")).agg(
        F.sum(F.col("count").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).alias("n"))
    rows = sums.groupBy("lang", key).agg(
        F.max(F.when(F.col("place") == 0, F.col("n"))).alias("docs"),
        F.collect_list(F.when(F.col("place") > 0, F.struct("place", "n"))).alias("counts"))
    return rows.where(F.col("docs") >= LEAST_DOCUMENTS).select(
        "lang", key, F.col("counts.place").alias("places"), F.col("counts.n").alias("ns"))


def _filled(column: str) -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)``, exact for totals up to 9e15."""
    rest, share = np.broadcast_arrays(counts, totals)[0].astype(np.int64), 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // totals, rest % totals
    return share + 1


def divergence(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What a term adds to the distance of its share from another."""
    return (share - other) ** 2 // other


def _compare(lang: str, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """For some terms of a language: what they add to the distance of each pair of its sources, and the terms
    with the largest excess in each source (with all that tie with the last)."""
    groups = groups.sort_values("place")
    names, totals = groups["source"].to_numpy(object), groups["total"].to_numpy(np.int64)
    size = int(groups["terms"].iloc[0]) if len(groups) else 0
    pairs, out = np.zeros((len(names), len(names)), np.int64), []
    for first in range(0, len(terms), step := max(1, 2_000_000 // max(1, len(names)))):
        rows = terms.iloc[first:first + step]
        term = np.repeat(np.arange(len(rows)), rows["places"].map(len))
        place = np.searchsorted(groups["place"], np.concatenate(list(rows["places"])))
        n = np.zeros((len(rows), len(names)), np.int64)
        n[term, place] = np.concatenate(list(rows["ns"]))
        share = shares(n + 1, totals + size)
        usual = shares(n.sum(1) + 1, totals.sum() + size)
        for k in range(len(names)):
            pairs[:, k] += divergence(share, share[:, k:k + 1]).sum(0)
        own, base = share[term, place], usual[term]
        more = pd.DataFrame({"source": names[place], "digest": rows["digest"].astype("Int64").array[term],
                             "split": rows["split"].to_numpy(object)[term], "value": divergence(own, base)})[own > base]
        out.append(more[more.groupby("source")["value"].rank(method="min", ascending=False) <= TOP])
    one, two = np.nonzero(~np.eye(len(names), dtype=bool))
    out.append(pd.DataFrame({"source": names[one], "other": names[two], "value": pairs[one, two],
                             "digest": pd.array([pd.NA] * len(one), "Int64")}))
    texts = {c: object for c in ("lang", "source", "other", "split")}  # Spark takes no Arrow strings in several parts
    return pd.concat(out).assign(lang=lang).reindex(columns=[*texts, "digest", "value"]).astype(texts)


def audit_sources(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """How each source of a language differs from the others (``pair``) and by which terms (``term``).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then by
    ``item``). A term has the share ``p = 1 + floor(UNIT * (n + 1) / (N + V))`` in a source: ``n`` of its occurrences
    there, out of ``N`` of the ``V`` terms that at least LEAST_DOCUMENTS documents of the language hold. Distances
    add up ``floor((p - q)**2 / q)``. Every other source of the language is an ``item`` of ``pair``, where ``q`` is its
    share. In ``term``, ``q`` is the share in the whole language, and the TOP terms with ``p > q`` are listed.

    Null texts, languages and sources count as empty ones. Sources without terms are compared too. Repeated rows
    count as often as they occur. Other columns are ignored. ``digest`` may replace the digest of ``term``.
    """
    digest = (F.xxhash64("term") if digest is None else digest).cast("long").alias("digest")
    rows = docs.select(*map(_filled, ("lang", "source", "text")))
    sources = stored(rows.select("lang", "source").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source"))), "sources")
    parts = stored(count_terms(rows.join(bounded_broadcast(sources), ["lang", "source"])), "term-counts").select("*", digest)
    frequent = stored(_summed(parts, "digest"), "frequent-terms")
    texts = stored(parts.select("lang", "digest", "term").join(frequent.select("lang", "digest"), ["lang", "digest"], "left_semi")
                   .groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "term-texts")
    clashes = texts.where("low <> high").select("lang", "digest")
    split = _summed(parts.join(clashes, ["lang", "digest"], "left_semi"), "term").withColumnRenamed("term", "split")
    kept = stored(frequent.join(clashes, ["lang", "digest"], "left_anti").unionByName(
        split.withColumn("digest", F.xxhash64("split")), allowMissingColumns=True), "kept-terms")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = kept.select("lang", F.explode(F.arrays_zip("places", "ns")).alias("one")).groupBy(
        "lang", F.col("one.places").alias("place")).agg(F.sum("one.ns").alias("total"))
    groups = stored(sources.join(totals, ["lang", "place"], "left").join(sizes, "lang", "left").fillna(
        0, ["total", "terms"]), "source-totals")

    blocks = -(-kept.count() // BLOCK_TERMS) or 1
    block = F.pmod(F.xxhash64("digest"), F.lit(blocks)).alias("block")
    compared = stored(kept.select("*", block).groupBy("lang", "block").cogroup(
        groups.where("terms > 0").select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
        .groupBy("lang", "block")).applyInPandas(
        lambda key, rows, sources: _compare(key[0], rows, sources),
        "lang string, source string, other string, split string, digest long, value long"), "compared-sources")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    others = groups.select("lang", F.col("source").alias("item"))
    distances = compared.where("other IS NOT NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(
        F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(distances, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .withColumn("rank", F.row_number().over(ranked)))
    highest = compared.where("other IS NULL").withColumn(
        "place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("place") <= TOP)
    named = (highest.join(texts.select("lang", "digest", "low"), ["lang", "digest"], "left")
             .withColumn("item", F.coalesce("split", "low"))
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP))
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionByName(
        named.select("lang", "source", F.lit("term").alias("part"), *columns))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all sources of the documents of the folder."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
