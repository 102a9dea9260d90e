"""Reading and writing award records as headed CSV files.

A delivery is one file or a folder of them. Files count in the order of their paths, and records are numbered over
all of them, so it makes no difference how a delivery is cut into files. A file's columns are found by the names
in its header; each file may have its own order and further columns.

A quoted value can hold line breaks, so only a parser that starts at the top of a file knows where its records
begin. Each file is therefore read by one task: cut large deliveries into files of some hundred MB.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import pin
from starlens.sources.award_lines import DATA_COLUMNS, LINEAGE_COLUMNS

#: Quotes inside a value are doubled, and nothing else is escaped.
_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
_RAW = "_raw_record"


class DeliveryRejected(ValueError):
    """Raised when a file lacks a data column or a record has more fields than its header."""


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files of a delivery by header line, and whether their lines end in CR LF."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    firsts = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("value"))
    files = defaultdict(list)
    for row in firsts.orderBy("file").collect():  # one row for each file
        files[row.value.removeprefix("﻿").removesuffix("\r"), row.value.endswith("\r")].append(row.file)
    return files


def _read_alike(spark: SparkSession, header: str, crlf: bool, files: list[str]) -> DataFrame:
    """The records of files with the same header, and whether each has more fields than that."""
    names = next(csv.reader([header]))
    missing = [c for c in DATA_COLUMNS if names.count(c) != 1]
    if missing:
        raise DeliveryRejected(f"{files[0]} must have these columns once: {', '.join(missing)}")
    schema = T.StructType([T.StructField(c if c in DATA_COLUMNS else f"_column_{i}", T.StringType())
                           for i, c in enumerate(names)] + [T.StructField(_RAW, T.StringType())])
    records = (spark.read.schema(schema).options(**_FORMAT, multiLine=True, lineSep="\r\n" if crlf else "\n",
                                                columnNameOfCorruptRecord=_RAW, columnPruning=False).csv(files))
    # Spark keeps the text of records whose number of fields is wrong; fields beyond a record's end are null.
    commas = F.regexp_replace(_RAW, r'"(?:[^"]|"")*+"|[^,"]++', "")
    return records.select(
        *DATA_COLUMNS, F.coalesce(F.length(commas) >= len(names), F.lit(False)).alias("_too_long"),
        F.col("_metadata.file_path").alias("src_file"), F.monotonically_increasing_id().alias("_place"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))


def _numbered(records: DataFrame) -> DataFrame:
    """``records`` with ``src_row``, their place in the delivery.

    One task reads a file from its top, so a record's place in its file is known as it is read, and
    only the sizes of the files before it are added. The records themselves are not moved.
    """
    held = pin(records)
    files = held.groupBy("src_file").agg(F.min("_place").alias("_top"), F.count("*").alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1))
    files = pin(files.select("src_file", "_top", F.coalesce(earlier, F.lit(0)).alias("_earlier")))  # one row for each file
    return held.join(F.broadcast(files), "src_file").withColumn("src_row", F.expr("_earlier + _place - _top + 1"))


def read_award_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of a delivery, every column as text, with ``src_row`` counting from 1 over all files.

    Commas, quotes, line breaks and outer spaces inside values stay; empty fields are null. A record with fewer
    fields than its header has nulls for the rest. Raises DeliveryRejected if a file lacks a data column or
    has it twice, or if a record has too many fields.
    """
    groups = _headers(spark, path)
    if not groups:
        raise DeliveryRejected(f"no files in {path}")
    records = None
    for (header, crlf), files in groups.items():
        alike = _read_alike(spark, header, crlf, files)
        records = alike if records is None else records.unionByName(alike)
    numbered = _numbered(records)
    wrong = numbered.where("_too_long").select("src_file", "src_row").limit(5).collect()
    if wrong:
        raise DeliveryRejected(f"records with more fields than their header: {[tuple(r) for r in wrong]}")
    return numbered.select(*LINEAGE_COLUMNS, *DATA_COLUMNS)


def write_award_csv(records: DataFrame, path: str) -> None:
    """Write the ten data columns of ``records`` as headed CSV files, a file for each partition.

    Every value is quoted, so ``read_award_csv`` gets it back as it is; only an empty text comes back as null.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in DATA_COLUMNS]
    (records.select(*columns).write.options(**_FORMAT, quoteAll=True, emptyValue="", lineSep="\n",
                                            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
