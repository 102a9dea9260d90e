"""Language identification with a recurrent network over bytes, trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.byte_gru import Network, label_texts, train

UNDETERMINED = "und"
#: Documents per language, and characters of each, that the network is trained on. A hash of the id chooses
#: the documents and where in the whole text the passage starts, so they are the same in every run.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 2000
#: Bytes that a task labels at a time.
CHUNK = 16 << 20


def train_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], Network | None]:
    """The languages found in ``lang`` and a network that tells them apart.

    Rows without id, text or language, or whose text has no letter, teach nothing. Without any
    usable row there is no language and no network.
    """
    usable = labelled.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], None
    langs = sorted(counts)
    share = F.create_map(*[F.lit(v) for k in langs for v in (k, min(1.0, sample_docs / counts[k]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    starts = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("passage")), starts).cast("int") + 1
    rows = (usable.where(place < share[F.col("lang")])
            .select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), "doc_id")
            .orderBy("doc_id", "text").collect())
    return langs, train([r.text.encode() for r in rows], [langs.index(r.lang) for r in rows], len(langs))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(text: Column, langs: list[str], net: Network | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, the mean probability of that language over the text.

    Null texts, texts without a letter, and all texts if no language was learned, are ``und`` with
    score 0. Texts of any length are read whole, a bounded number of bytes at a time.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            encoded = [(t or "").encode() for t in texts]
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, encoded)]) // CHUNK))
            found = [label_texts(net, part) for part in _parts(encoded, cuts)]
            p = np.concatenate(found) if found else np.zeros((0, len(langs)))
            yield pd.DataFrame({"lang_pred": np.array(langs, object)[p.argmax(1)], "score": p.max(1).clip(0, 1)})

    return F.when(has_letter(text), label(text)).otherwise(unknown)


def _parts(items: list, cuts: np.ndarray) -> Iterator[list]:
    edges = [0, *(int(c) for c in cuts), len(items)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield items[a:b]


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never trained on, to measure accuracy; rows without id too."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    langs, net = train_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(F.col("text"), langs, net).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
