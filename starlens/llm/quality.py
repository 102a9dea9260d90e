"""Quality rules: counts that expose junk, and how much a text resembles trusted ones.

Every document gets a score: the mean log-likelihood ratio of its hashed word n-grams between two
multinomials, one counted over the trusted documents and one over all of them. Text made of
n-grams that trusted documents avoid scores below zero. Nothing is sampled and nothing is random:
the same corpus gives the same verdicts.

Everything runs as Spark expressions. The model is one number per hash bucket, so its size is
fixed by ``buckets`` whatever the size of the corpus, and it travels as a constant of the plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import once

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters that markup, tables and boilerplate leave behind.
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
BUCKETS = 1 << 14
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.06


def split_words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def hash_pairs(hashes: Column, gap: int = 1) -> Column:
    """One hash for each pair of elements ``gap`` places apart."""
    n = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, gap + 1, n), lambda a, b: F.xxhash64(a, b))


def with_ngrams(docs: DataFrame, text: Column) -> DataFrame:
    """Adds ``words``, their hashes as ``ones`` and the hashes of neighbouring pairs as ``twos``."""
    return (docs.withColumn("words", split_words(text))
            .withColumn("ones", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("twos", hash_pairs(F.col("ones"))))


def train_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per hash bucket, log(probability in trusted documents / probability in all documents).

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of trusted documents, where
    repeats and nulls are ignored. Each bucket gets one n-gram more, trusted as often as the average,
    so a bucket never seen has ratio zero. Without trusted documents all ratios are zero.
    """
    chosen = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("is_trusted", F.lit(1))
    # Labels grow with the corpus, so the join is planned for large ones at every size.
    marked = docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left")
    grams = with_ngrams(marked, F.col("text")).select("is_trusted", F.explode(F.concat("ones", "twos")).alias("gram"))
    rows = (grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
            .agg(F.count("*").alias("n"), F.count("is_trusted").alias("k")).collect())
    every, good = [0] * buckets, [0] * buckets
    for r in rows:
        every[r.bucket], good[r.bucket] = r.n, r.k
    if not any(good):
        return [0.0] * buckets
    share = sum(good) / sum(every)
    return [math.log((g + share) / (share * (e + 1))) for g, e in zip(good, every)]


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of WINDOW words found at least twice in the text.

    Equal window hashes lie side by side once sorted with their places. The places of repeated
    windows, in order again, cover up to WINDOW words each. Texts without a repeated window, most
    of them, are spared the sorting.
    """
    same = lambda x, i: x["h"].eqNullSafe(F.get("placed", i)["h"])
    return (
        docs.withColumn("windows", F.zip_with(
            hash_pairs(F.col("twos"), 2), F.slice("ones", WINDOW, F.greatest(F.size("ones") - WINDOW + 1, F.lit(0))),
            lambda four, fifth: F.when(fifth.isNotNull(), F.xxhash64(four, fifth))))
        .withColumn("windows", F.slice("windows", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
        .withColumn("placed", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("starts", F.sort_array(F.transform(
            F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("starts", lambda x, i: F.least(
                F.lit(WINDOW), x - F.coalesce(F.get("starts", i - 1), F.lit(-WINDOW)))),
            F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("windows", "placed", "starts"))


def judge_quality(docs: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: the whole row as ``document``, its counts, its score and the verdict.

    A document fails the base rules if it has under MIN_WORDS words or if over MAX_REPEATED_PERCENT
    percent of them lie in repeated windows. It is kept if it passes them and its mean ratio is at
    least ``min_score``. Null and empty texts have no words, score 0 and are rejected. Repeated rows
    get the same verdict each. Other columns of ``docs`` may have any name.
    """
    table = F.split(F.lit(",".join(f"{x:.4g}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = with_repeated_words(with_ngrams(docs.select(F.struct("*").alias("document")), text))
    counted = split.withColumn("lines", lines).select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        (F.aggregate(F.concat("ones", "twos"), F.lit(0.0),
                     lambda a, b: a + F.get(table, F.pmod(b, F.lit(len(ratios))).cast("int")))
         / F.greatest(F.size("ones") + F.size("twos"), F.lit(1))).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    values = F.struct(*[c for c in counted.columns if c != "document"])
    return (counted.select("document", once(values).alias("v")).select("document", "v.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict for every document of the folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ratios = train_ratios(docs, trusted_documents(spark, data_dir))
    return judge_quality(docs.select("doc_id", "text"), ratios).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "score")
