"""Profiling operators for any flat table, parameterised by column names.

Each profile is one aggregation over one scan (several columns at once are
unpivoted into (column, value) pairs), so the cost is a single pass with
partial aggregation before the shuffle, whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import DATE_FORMATS, NUMBER_FORMATS, date_from_text, decade, ratio_half_even
from starlens.operators.sequence import dense_number, running_total
from starlens.session import pin

#: Kinds of columns by the name of their stored type; all others are ``other``.
KINDS = {"byte": "integer", "short": "integer", "integer": "integer", "long": "integer", "float": "float", "double": "float",
         "string": "text", "date": "time", "timestamp": "time", "timestamp_ntz": "time"}


def _pairs(columns: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                               for c in columns]))


def table_shape(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """(rows, columns): every row counts; only the data columns are counted as columns."""
    return df.agg(F.count("*").alias("rows")).select("rows", F.lit(len(data_columns)).alias("columns"))


def schema_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, position, data_type, non_null) for the given columns, in their order."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    row = df.agg(*[F.count(c).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null"))
               for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, nulls, pct): NULLs per column and their share, rounded half to even; NULL pct without rows."""
    row = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns]
    long = row.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    return long.select("column_name", "nulls", ratio_half_even("nulls", "_rows").alias("pct"))


def first_seen_values(df: DataFrame, column: str, order: str = "src_row") -> DataFrame:
    """(value, first_<order>, rank): distinct values, NULL included, numbered by first appearance."""
    firsts = df.groupBy(F.col(column).alias("value")).agg(F.min(order).alias(f"first_{order}"))
    ranked = dense_number(firsts, [f"first_{order}"], "rank")
    return ranked.select("value", f"first_{order}", F.col("rank").cast("int").alias("rank"))


def sentinel_count(df: DataFrame, column: str, token: str, name: str = "rows") -> DataFrame:
    """One row: rows whose ``column`` equals ``token`` exactly."""
    return df.agg(F.count_if(F.col(column) == token).alias(name))


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "count",
                 dropna: bool = False) -> DataFrame:
    """(column_name, value, count) for every value of every column; NULL is a value unless ``dropna``."""
    long = df.select(_pairs(columns).alias("p")).select("p.*")
    if dropna:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count("*").alias(count_name))


def column_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, format, fits, misfits, chosen): how the present values of text columns read.

    A value counts for every number and date format that the whole of it fits, and as ``text`` if it fits none.
    ``chosen`` marks the format that most values fit; of equal ones, the first of NUMBER_FORMATS, DATE_FORMATS
    and ``text``. Formats that no value fits, and columns without values, are left out.
    """
    value = F.col("value")
    reads = {**{name: value.rlike(shape) for name, shape in NUMBER_FORMATS.items()},
             **{name: date_from_text(value, name).isNotNull() for name in DATE_FORMATS}}
    formats = [*reads, "text"]
    long = df.select(_pairs(columns).alias("p")).select("p.*").where(value.isNotNull())
    read = long.select("column_name", F.array(*reads.values()).alias("reads"))
    counts = read.groupBy("column_name").agg(
        F.count("*").alias("present"), *[F.count_if(F.col("reads")[i]).alias(name) for i, name in enumerate(reads)],
        F.count_if(~F.array_contains("reads", True)).alias("text"))
    most = F.greatest(*[F.col(f"`{name}`") for name in formats])
    first = F.coalesce(*[F.when(F.col(f"`{name}`") == most, F.lit(name)) for name in formats])
    entries = F.array(*[F.struct(F.lit(name).alias("format"), F.col(f"`{name}`").alias("fits")) for name in formats])
    return (counts.select("column_name", "present", first.alias("first"), F.explode(entries).alias("e")).where("e.fits > 0")
            .select("column_name", "e.format", "e.fits", (F.col("present") - F.col("e.fits")).alias("misfits"),
                    (F.col("e.format") == F.col("first")).alias("chosen")))


def value_range(df: DataFrame, column: str, low: str = "min", high: str = "max") -> DataFrame:
    """One row: smallest and largest non-null value."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-null values per column, in one pass."""
    long = df.select(_pairs(columns).alias("p")).select("p.*").where(F.col("value").isNotNull())
    return long.distinct().groupBy("column_name").agg(F.count("*").alias("distinct_values"))


def repeated_values(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """(column, count) for non-null values held by more than one row."""
    g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))
    return g.where(F.col(count_name) > 1)


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: n, mean, sample deviation, min, interpolated quartiles and max of non-null values.

    Quartiles are exact (``percentile`` over (value, frequency) pairs reduced
    per distinct value first), interpolating at ``p * (n - 1)``.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    per_value = values.groupBy(column).agg(F.count("*").alias("_f"))
    moments = values.agg(F.count("*").alias("n"), F.avg(column).alias("mean"),
                         F.stddev_samp(column).alias("stddev"),
                         F.min(column).cast("double").alias("min"), F.max(column).cast("double").alias("max"))
    quart = per_value.agg(F.percentile(F.col(column), [0.25, 0.5, 0.75], F.col("_f")).alias("_q"))
    return moments.crossJoin(quart).select(
        "n", "mean", "stddev", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max")


def exact_quartiles(counts: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """(group, q1, median, q3) of values that occur ``count`` times each, interpolated at ``p * (n - 1)``.

    Values are ranked by running totals over range partitions, so no task holds all distinct values of a group.
    """
    totals = counts.groupBy(group).agg(F.sum(count).alias("_n"))
    ranked = running_total(counts, group, value, count, "_end").join(F.broadcast(totals), group)
    parts = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ends = []
    for name, p in parts.items():
        for side, rank in (("low", F.floor(p * (F.col("_n") - 1))), ("high", F.ceil(p * (F.col("_n") - 1)))):
            here = (rank < F.col("_end")) & (rank >= F.col("_end") - F.col(count))
            ends.append(F.max(F.when(here, F.col(value))).alias(f"{name}_{side}"))
    found = ranked.groupBy(group).agg(F.first("_n").alias("_n"), *ends)
    share = {name: F.pmod(p * (F.col("_n") - 1), F.lit(1.0)) for name, p in parts.items()}
    return found.select(group, *[((1 - share[q]) * F.col(f"{q}_low") + share[q] * F.col(f"{q}_high")).alias(q) for q in parts])


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column of any flat table: its kind, missing and distinct values, and for numbers their distribution.

    NULL is missing, and so is NaN in floating columns. Distinct values and quartiles are exact. Mean, sample
    deviation, range and quartiles are NULL for other kinds than ``integer`` and ``float`` and for columns without values.
    """
    names, types = df.columns, [f.dataType.typeName() for f in df.schema.fields]
    kinds = [KINDS.get(t, "other") for t in types]
    places = [f"c{i}" for i in range(len(names))]
    # NaN becomes NULL, and -0.0 becomes 0.0, as the two are equal.
    present = df.toDF(*places).select(*[F.when(~F.isnan(c), F.col(c) + F.lit(0).cast(t)).alias(c) if k == "float" else F.col(c)
                                        for c, k, t in zip(places, kinds, types)])
    nothing = F.lit(None).cast("double")
    numeric = [k in ("integer", "float") for k in kinds]
    moments = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    row = present.agg(F.count("*").alias("rows"), *[F.struct(
        F.count(c).alias("present"), *[(f(c).cast("double") if number else nothing).alias(m) for m, f in moments.items()]).alias(c)
        for c, number in zip(places, numeric)])
    about = row.select("rows", F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(names[i]).alias("column_name"), F.lit(kinds[i]).alias("kind"), F.col(c).alias("m"))
        for i, c in enumerate(places)])).alias("e")).select("rows", "e.*")
    values = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), (F.unix_micros(c) if types[i] == "timestamp" else F.col(c)).cast("string").alias("value"),
        (F.col(c).cast("double") if numeric[i] else nothing).alias("number")) for i, c in enumerate(places)])
    counts = pin(present.select(F.explode(values).alias("v")).select("v.*").where("value IS NOT NULL")
                 .groupBy("position", "value").agg(F.count("*").alias("n"), F.first("number").alias("number")))
    distinct = counts.groupBy("position").agg(F.count("*").alias("distinct_values"))
    quartiles = exact_quartiles(counts.where("number IS NOT NULL").select("position", "number", "n"), "position", "number", "n")
    nulls = F.col("rows") - F.col("m.present")
    return (about.withColumn("nulls", nulls).join(distinct, "position", "left").join(quartiles, "position", "left")
            .select("column_name", "position", "kind", "nulls", ratio_half_even("nulls", "rows").alias("pct"),
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "m.mean", "m.stddev", "m.min",
                    "q1", "median", "q3", "m.max"))


def bucket_counts(df: DataFrame, column: str, counted: str, bucket: str = "decade",
                  count_name: str = "count") -> DataFrame:
    """(bucket, count): non-null ``counted`` values per decade of ``column``; rows with a NULL ``column`` are left out."""
    return df.where(F.col(column).isNotNull()).groupBy(decade(column).alias(bucket)) \
        .agg(F.count(counted).alias(count_name))


def head_rows(df: DataFrame, n: int = 5, order: str = "src_row") -> DataFrame:
    """The ``n`` rows first in ``order`` (a top-n, not a sort of the whole table)."""
    return df.orderBy(order).limit(n)
