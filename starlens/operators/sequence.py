"""Ordered scans within groups that stay balanced when one group is huge.

A window partitioned by a group key sends the whole group to one task; if one
winner or one category holds a third of all awards, that task holds a third
of the data. These operators instead range-partition on the full sort key
``(group..., order...)``, so a hot group spreads over many partitions, and
repair the few group runs that cross a partition edge with a table that has
one row per partition.

Steps:

1. ``repartitionByRange`` on the group and order keys, sort within each
   partition, tag rows with the partition number and their position in it,
   and pin that layout with a reliable checkpoint (range bounds are sampled,
   so a recomputation could cut elsewhere).
2. Number rows and take the previous row within (partition, group): these
   windows are bounded by the partition size.
3. Summarise each non-empty partition by its first and last group, the count
   of its last group's rows and its last row, by aggregations over the
   pinned rows that leave one row per task. That table has one row per
   partition, so its size is bounded by the partition count, not the data,
   and it is broadcast.
4. The first group of a partition continues the last group of the previous
   non-empty partitions: add their row counts to its positions and take the
   previous row from the partition before it.

The sort key should be a total order (end it with a unique id); equal keys
always fall in the same partition, so ties stay consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import pin

_PART, _POS, _RN, _PREV, _GROUP = "_sl_part", "_sl_pos", "_sl_rn", "_sl_prev", "_sl_group"

#: The part of ``monotonically_increasing_id`` that counts rows within a partition.
_PLACE_BITS = 2**33 - 1


def _keys(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged(df: DataFrame, sort_keys: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()))
    return pin(laid_out)


def scan_groups(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                position: str | None = "position", previous: Sequence[str] = (),
                previous_prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add, per row, its 1-based ``position`` within its group in ``order`` and the
    ``previous`` columns of the row just before it in the same group (NULL for the first).

    ``group`` may be empty: positions then number the whole table 1..n.
    Null group values form one group, as in ``GROUP BY``.
    """
    group = list(group)
    src = df if group else df.withColumn(_GROUP, F.lit(0))
    gcols = group or [_GROUP]
    gkey = F.struct(*[F.col(c) for c in gcols])
    ranged = _ranged(src, _keys(gcols) + _keys(order), partitions)

    w = Window.partitionBy(_PART, *gcols).orderBy(_POS)
    carry = F.struct(*[F.col(c) for c in previous]) if previous else F.lit(None)
    local = (ranged.withColumn(_RN, F.row_number().over(w))
             .withColumn(_PREV, F.lag(carry).over(w) if previous else F.lit(None)))

    # One row per non-empty partition, bounded by the partition count. Each
    # pinned partition holds a single partition number, so these aggregations
    # reduce to one row per task before their (tiny) shuffle.
    ends = ranged.groupBy(_PART).agg(
        F.min_by(gkey, F.col(_POS)).alias("first_key"),
        F.max_by(gkey, F.col(_POS)).alias("last_key"),
        (F.max_by(carry, F.col(_POS)) if previous else F.lit(None)).alias("last_row"),
    )
    last_keys = ends.select(F.col(_PART).alias("_lk_part"), F.col("last_key").alias("_lk_key"))
    last_counts = (ranged.join(F.broadcast(last_keys), ranged[_PART] == last_keys["_lk_part"])
                   .where(gkey.eqNullSafe(F.col("_lk_key")))
                   .groupBy(F.col("_lk_part")).agg(F.count("*").alias("last_count")))
    edges = ends.join(last_counts, ends[_PART] == last_counts["_lk_part"]).drop("_lk_part")
    by_part = Window.orderBy(_PART)
    run = Window.partitionBy("last_key").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    edges = (edges
             .withColumn("run_count", F.sum("last_count").over(run))
             .withColumn("prev_last_key", F.lag("last_key").over(by_part))
             .withColumn("prev_run_count", F.lag("run_count").over(by_part))
             .withColumn("prev_last_row", F.lag("last_row").over(by_part))
             .select(F.col(_PART).alias("_e_part"), "first_key",
                     F.when(F.col("prev_last_key").eqNullSafe(F.col("first_key")), F.col("prev_run_count"))
                     .otherwise(F.lit(0)).alias("carried_count"),
                     F.when(F.col("prev_last_key").eqNullSafe(F.col("first_key")), F.col("prev_last_row"))
                     .alias("carried_row")))

    joined = local.join(F.broadcast(edges), local[_PART] == edges["_e_part"], "left")
    continues = gkey.eqNullSafe(F.col("first_key"))
    out = joined
    if position:
        out = out.withColumn(position, (F.col(_RN) + F.when(continues, F.col("carried_count"))
                                        .otherwise(F.lit(0))).cast("long"))
    if previous:
        prev_row = F.when(continues & (F.col(_RN) == 1), F.col("carried_row")).otherwise(F.col(_PREV))
        out = out.withColumn(_PREV, prev_row)
        for c in previous:
            out = out.withColumn(previous_prefix + c, F.col(_PREV)[c])
    keep = [c for c in df.columns]
    added = ([position] if position else []) + [previous_prefix + c for c in previous]
    return out.select(*keep, *added)


def dense_number(df: DataFrame, order: Sequence[str | Column], name: str, start: int | Column = 1,
                 partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order`` without sending them to one task.

    A row's place in its sorted partition is known once the layout is pinned, so only the sizes of the
    partitions before it are added: the rows are shuffled once.
    """
    ranged = _ranged(df, _keys(order), partitions)
    sizes = dict(ranged.groupBy(_PART).agg(F.count("*")).collect())  # one row for each partition
    before = accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    earlier = F.get(F.expr(f"array({', '.join(f'{n}L' for n in before)})"), F.col(_PART))
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = earlier + F.col(_POS).bitwiseAND(_PLACE_BITS) + start_col
    return ranged.select(*[c for c in df.columns if c != name], number.cast("long").alias(name))


def exclusive_running_max(df: DataFrame, order: str, value: str, name: str,
                          partitions: int | None = None) -> DataFrame:
    """Per distinct ``order`` value, the largest ``value`` among rows with a strictly smaller ``order``.

    Returns one row per distinct ``order`` value with ``name`` (NULL when nothing is earlier).
    Runs over the per-value maxima, range-partitioned, carrying each partition's maximum
    forward through a table with one row per partition.
    """
    per_key = df.where(F.col(order).isNotNull()).groupBy(order).agg(F.max(value).alias("_sl_v"))
    ranged = _ranged(per_key, [F.col(order)], partitions)
    w = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_sl_before", F.max("_sl_v").over(w))
    totals = ranged.groupBy(_PART).agg(F.max("_sl_v").alias("_sl_part_max"))
    carried = totals.select(
        F.col(_PART).alias("_e_part"),
        F.max("_sl_part_max").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_sl_carried"))
    out = local.join(F.broadcast(carried), local[_PART] == carried["_e_part"], "left")
    return out.select(order, F.greatest("_sl_before", "_sl_carried").alias(name))


def running_total(df: DataFrame, group: str, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the same group up to and with this one in ``order``.

    Each partition carries on from the totals before it, through a table with one row per partition and group in it.
    """
    ranged = _ranged(df, [F.col(group), F.col(order)], partitions)
    local = ranged.withColumn("_sl_sum", F.sum(value).over(Window.partitionBy(_PART, group).orderBy(_POS)))
    totals = ranged.groupBy(_PART, group).agg(F.sum(value).alias("_sl_total"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_sl_carried", F.coalesce(F.sum("_sl_total").over(before), F.lit(0))).drop("_sl_total")
    return local.join(F.broadcast(carried), [_PART, group]).select(
        *df.columns, (F.col("_sl_sum") + F.col("_sl_carried")).alias(name))
