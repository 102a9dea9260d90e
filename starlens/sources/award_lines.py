"""Reading delivered award lines.

A delivery is a set of flat files, one award per line, with ten text data
columns. Each line carries ``src_row``, its position in the whole input, which
is the order that decides which duplicate a load keeps and how ids are
numbered. Lines are read as text with a declared schema (no inference) and
missing-value tokens become NULL; typing happens later, in cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import MISSING_TOKENS, null_if_missing

# The ten data columns of a delivered line, in file order.
DATA_COLUMNS = (
    "name", "birth_year", "birth_date", "birthplace", "race_ethnicity",
    "religion", "sexual_orientation", "year_edition", "category", "movie",
)

# Columns a landing process adds to every line.
LINEAGE_COLUMNS = ("src_row", "src_file", "received_at")

LINE_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType(), False),
     T.StructField("src_file", T.StringType(), False),
     T.StructField("received_at", T.TimestampNTZType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in DATA_COLUMNS]
)

def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed award lines stored as Parquet, read with the declared line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_award_lines(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Award lines as text, with NULL in place of missing-value tokens and the order kept in ``src_row``.

    ``'Na'`` is not a token: it is the orientation placeholder that cleaning handles.
    """
    return lines.select("src_row", *[null_if_missing(c, tokens).alias(c) for c in DATA_COLUMNS])


def read_award_lines_with_lineage(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """As :func:`read_award_lines`, keeping ``src_file`` and ``received_at``."""
    return lines.select(*LINEAGE_COLUMNS, *[null_if_missing(c, tokens).alias(c) for c in DATA_COLUMNS])
