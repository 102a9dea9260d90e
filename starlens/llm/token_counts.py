"""Counts the tokens of documents with a lookup in two tiers, without shuffling any text.

The first tier is a table of the most frequent pieces of the corpus and their token counts. Its size is
bounded by ``FREQUENT``, so it is sent to every worker. The second is the memory of the worker, which
encodes each other piece when it first meets it. Neither changes a result, only its cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.hashing import in_parts
from starlens.llm.packing import read_definition
from starlens.llm.pieces import Memory, load_tokenizer, split_pieces, worker_memory

FREQUENT = 100_000
LIMIT = 1024


def frequent_pieces(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """The pieces found most often, counted over all documents.

    A piece that a stretch of a few MB of text holds only once is too rare to matter and not counted.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in in_parts(list(texts), 32 << 20):
                seen = Counter()
                for text in texts.iloc[part]:
                    seen.update(split_pieces(text))
                rows = [(p, n) for p, n in seen.items() if n > 1]
                yield pd.DataFrame(rows, columns=["piece", "n"])

    counted = docs.select("text").mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in counted.orderBy(F.desc("n"), "piece").limit(most).collect()]


def count_tokens(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether these are more than ``limit``.

    ``definition`` is the text of a tokenizer's JSON file. Null and empty texts have no tokens. The
    string of a special token inside a text counts as that one token. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    tokenizer = load_tokenizer(definition)
    frequent = frequent_pieces(docs)
    table = {p: len(e) for p, e in zip(frequent, tokenizer.encode_batch_fast(frequent, add_special_tokens=False))}
    shared = context.broadcast((definition, table))

    def remember() -> Memory:
        own = load_tokenizer(shared.value[0])
        return Memory(lambda new: map(len, own.encode_batch_fast(new, add_special_tokens=False)), shared.value[1])

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = worker_memory(f"lengths {hash(shared.value[0])}", remember)
        for texts in batches:
            counts: list[int] = []
            for part in in_parts(list(texts)):
                pieces = [split_pieces(t) for t in texts.iloc[part]]
                memory.learn(pieces)
                counts += [sum(map(memory.__getitem__, found)) for found in pieces]
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The token count of every document of the folder."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_definition("byte_bpe_50k.json", tokenizers))
