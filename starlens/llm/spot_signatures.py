"""SpotSigs fingerprints: chains of content words that follow common words.

Common words ("the", "of") are spread over running text and rare in menus and boilerplate. Each is an
anchor, and its signature is the anchor with the next CHAIN content words. A fingerprint is the set of
signatures. The start of the text counts as an anchor too, so every text has a fingerprint.

Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au de des du elle en est et la le les pour que qui sur un une
das den der die ein eine ist mit nicht sich und von zu
del el las los para por se su una y
""".split()
CHAIN = 2
SIMILARITY = 0.8


def signatures(text: Column) -> Column:
    """The signatures of a text as a sorted array of different 32-bit hashes; null counts as empty.

    The i-th anchor, at place p, has p - i content words before it, so its chain starts there in
    the list of content words.
    """
    hashes = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    anchors = [F.xxhash64(F.lit(w)) for w in ANCHORS]

    def chains(words: Column) -> Column:
        content = F.filter(words, lambda h: ~h.isin(anchors))
        places = F.filter(F.transform(words, lambda h, i: F.when(h.isin(anchors), i)), lambda i: i.isNotNull())
        return _with(F.struct(words.alias("words"), content.alias("content"), places.alias("places")), lambda s: F.concat(
            F.array(F.hash(*[F.get(s["content"], F.lit(k)) for k in range(CHAIN)])),
            F.transform(s["places"], lambda p, i: F.hash(
                F.get(s["words"], p), *[F.get(s["content"], p - i + k) for k in range(CHAIN)]))))

    return F.sort_array(F.array_distinct(_with(hashes, chains)))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two sets of signatures."""
    return _with(F.size(F.array_intersect(one, other)), lambda both: both / (F.size(one) + F.size(other) - both))


def as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def similar_pairs(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of fingerprints that are at least ``similarity`` alike, as ``one_id`` < ``other_id`` and ``likeness``.

    Equal fingerprints are compared once, under their smallest id. Sets are partitioned by length so that
    only the same and the next partition can hold a match. In each set the rarest signatures come first,
    and two alike sets share one of the first few, so only those are joined. Rows without an id are
    left out.
    """
    sets = (docs.where("doc_id IS NOT NULL").select("doc_id", signatures(F.col("text")).alias("found"))
            .groupBy("found").agg(F.min("doc_id").alias("doc_id")).withColumn("n", F.size("found"))
            .withColumn("band", F.floor(F.log("n") / -math.log(similarity) + 1e-9)))
    single = sets.select("doc_id", "n", "band", F.explode("found").alias("signature"))
    counts = single.groupBy("signature").agg(F.count("*").alias("uses"))
    ranked = (single.join(counts, "signature").groupBy("doc_id", "n", "band")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "signature"))).alias("ranked")))
    first = F.col("n") - F.ceil(similarity * F.col("n") - 1e-9).cast("int") + 1
    heads = ranked.select("doc_id", "n", "band", F.explode(F.slice("ranked", F.lit(1), first)).alias("r")).select(
        "doc_id", "n", "band", F.col("r.signature").alias("signature"))
    one = heads.select(F.col("doc_id").alias("a"), F.col("n").alias("an"), "signature", F.explode(
        F.array(F.col("band"), F.col("band") + 1)).alias("band"), F.col("band").alias("own"))
    pairs = one.join(heads, ["signature", "band"]).where(
        ((F.col("own") < F.col("band")) | (F.col("a") < F.col("doc_id")))
        & (F.least("an", "n") >= similarity * F.greatest("an", "n"))).select("a", F.col("doc_id").alias("b")).distinct()
    found = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("found").alias("a_found")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("b_found")), "b"))
    return found.select(F.least("a", "b").alias("one_id"), F.greatest("a", "b").alias("other_id"),
                        likeness(F.col("a_found"), F.col("b_found")).alias("likeness")).where(F.col("likeness") >= similarity)


def with_next(docs: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """``doc_id``, ``text`` and the ``extra`` columns, with those of the next document as ``next_*``.

    The next document has the next smaller id; after the smallest comes the largest. Rows are split
    by ranges of the id. The largest of a range is also sent to the range above, where it is next to
    the smallest. Only the bounds of the ranges pass through the driver. Repeated ids follow each other by
    text, and rows without id come after all others.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10000)).first()[0]
    bounds = sorted(set(cuts or []))
    place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"),
                                       lambda b: b < F.col("doc_id"))), F.lit(0)) if bounds else F.lit(0)
    place = F.when(F.col("doc_id").isNull(), 0).otherwise(place)
    tops = {r.range: r.top for r in docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops)
    above = {a: b for a, b in zip(order, [*order[1:], *order[:1]])}
    known = [(tops[r], above[r]) for r in order if tops[r] is not None]
    guest = F.element_at(F.create_map(*[F.lit(v).cast("long") for pair in known for v in pair]), F.col("doc_id")) if known else F.lit(None).cast("long")
    here = F.struct(place.cast("long").alias("range"), F.lit(False).alias("guest"))
    there = F.struct(guest.alias("range"), F.lit(True).alias("guest"))
    spread = (docs.select("doc_id", "text", F.explode(F.filter(F.array(here, there), lambda x: x["range"].isNotNull())).alias("at"))
              .select("doc_id", "text", "at.*").repartition(ranges, "range").withColumns(extra))
    window = Window.partitionBy("range").orderBy(F.desc("guest"), F.col("doc_id").asc_nulls_first(), "text")
    return (spread.withColumns({f"next_{c}": F.lag(c).over(window) for c in ["text", *extra]})
            .where("NOT guest").drop("range", "guest"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy from another text, for every document.

    The edited text has the last third of its characters replaced by the start of the next document.
    Null texts count as empty. A single document is its own next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, {"found": signatures(F.col("text"))}).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = pairs.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third)))
    compared = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found", "next_found",
                             signatures(F.col("edited")).alias("edited_found"))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document of the folder and of its edited copy, and how alike they are."""
    return edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
