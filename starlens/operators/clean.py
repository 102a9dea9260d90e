"""Typing and cleaning delivered award lines.

Cleaning never drops or merges a line: it only turns text into typed values,
with NULL where a value cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import ORIENTATION_PLACEHOLDER, date_from_text, int_from_text, nan_to_null


def sentinel_to_null(df: DataFrame, column: str, token: str) -> DataFrame:
    """Replace the exact value ``token`` of one column with NULL."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(token)))


def parse_dates(df: DataFrame, column: str, fmt: str = "yyyy-m-d") -> DataFrame:
    """Parse text of the format ``fmt`` into a date; anything else, or an impossible day, becomes NULL."""
    return df.withColumn(column, date_from_text(column, fmt))


def parse_int_text(df: DataFrame, columns) -> DataFrame:
    """Turn integer text (``1950`` or ``1950.0``) into int; anything else becomes NULL."""
    return df.withColumns({c: int_from_text(c) for c in columns})


def nan_to_null_columns(df: DataFrame, columns) -> DataFrame:
    """NULL in place of NaN in floating columns, so that missing values follow SQL semantics.

    Columns that are not floating already hold NULL for a missing value and are left as they are.
    """
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.withColumns({c: nan_to_null(c) for c in columns if c in floating})


def clean_award_lines(read: DataFrame, placeholder: str = ORIENTATION_PLACEHOLDER) -> DataFrame:
    """Typed award lines: placeholder orientation to NULL, years to int, birth date to date.

    All other columns, lineage columns included, are copied unchanged.
    """
    out = sentinel_to_null(read, "sexual_orientation", placeholder)
    out = parse_int_text(out, ["birth_year", "year_edition"])
    return parse_dates(out, "birth_date")
