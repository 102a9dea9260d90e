"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes what a stage returns as
Parquet in the shared work folder, and the next stage reads it, so a lost executor or a restart repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.language import UNDETERMINED, is_held_out, predict_language, train_language_model
from starlens.llm.near_duplicates import near_duplicate_classes
from starlens.llm.packing import pack_documents, read_definition
from starlens.llm.quality import judge_quality, train_ratios, trusted_documents
from starlens.llm.repeated_text import remove_repeats
from starlens.llm.tables import once, stored

#: A passage of 50 short words takes about this many bytes; shorter repeats are left alone.
PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and resemble trusted ones."""
    ratios = train_ratios(docs, trusted_documents(spark, data_dir))
    return judge_quality(docs, ratios).where("kept").select("document.*")


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; a missing ``lang`` is filled in with the predicted one."""
    langs, net = train_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select(F.struct("*").alias("document"), once(predict_language(F.col("text"), langs, net)).alias("found"))
    known = found.where(F.col("found.lang_pred") != UNDETERMINED) if langs else found
    return known.select(*[F.coalesce("document.lang", "found.lang_pred").alias("lang") if c == "lang"
                          else F.col("document")[c].alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near duplicates, the one with the smallest id.

    Rows are classed under keys of their own, so repeated rows and rows without id join the classes too. A row
    without id stays only if no row of its class has one.
    """
    keyed = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("key")), "keyed-rows")
    classes = near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "key")
    place = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "key")
    members = stored(keyed.select("key", place.alias("place")).join(classes, "key"), "class-members")
    kept = members.groupBy("class_id").agg(F.min("place").alias("first")).select("first.key")
    copies = members.select("key").join(kept, "key", "left_anti")
    return keyed.join(copies, "key", "left_anti").select("document.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once; ``n_chars`` follows the text."""
    cut = remove_repeats(docs, PASSAGE_BYTES).select(
        F.struct("doc_id", "version").alias("row"), F.col("kept_text").alias("kept"))
    rows = docs.select(F.struct("*").alias("document"),
                       F.struct(F.col("doc_id"), F.hash("text").alias("version")).alias("key"))
    both = rows.join(cut, F.col("key").eqNullSafe(F.col("row")), "left")
    text = F.coalesce("kept", "document.text")
    changed = {"text": text, "n_chars": F.when(F.col("kept").isNull(), F.col("document.n_chars"))
               .otherwise(F.length("kept").cast("long"))}
    return both.select(*[changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, read_definition("word_bpe_49k.json"))


STAGES = [("quality rules", quality_rules), ("language ID", language_id), ("near-duplicates", near_dedup),
          ("repeated passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
