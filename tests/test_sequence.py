"""Ordered scans within groups equal plain windows, including when one group is huge."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens.operators.sequence import dense_number, exclusive_running_max, scan_groups


def make_rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # one group holds about a third of the rows; some groups are null
        g = 0 if rng.random() < 0.35 else (None if rng.random() < 0.03 else rng.randrange(1, 60))
        out.append((i, g, rng.randrange(1920, 2020), rng.randrange(0, 10)))
    return out


def test_positions_and_previous_match_windows(spark):
    df = spark.createDataFrame(make_rows(), "id long, g int, year int, v int")
    got = scan_groups(df, ["g"], ["year", "id"], position="pos", previous=["year", "v"], partitions=16)
    w = Window.partitionBy("g").orderBy("year", "id")
    expected = df.select("id", F.row_number().over(w).alias("pos"),
                         F.lag("year").over(w).alias("previous_year"), F.lag("v").over(w).alias("previous_v"))
    a = sorted(tuple(r) for r in got.select("id", "pos", "previous_year", "previous_v").collect())
    b = sorted(tuple(r) for r in expected.collect())
    assert a == b


def test_hot_group_is_split_across_partitions(spark):
    df = spark.createDataFrame([(i, 0, i) for i in range(4000)], "id long, g int, year int")
    got = scan_groups(df, ["g"], ["year", "id"], position="pos", previous=["year"], partitions=8)
    rows = sorted((r.id, r.pos, r.previous_year) for r in got.collect())
    assert rows == [(i, i + 1, i - 1 if i else None) for i in range(4000)]


def test_dense_number_with_start(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(500)], "k long").repartition(7)
    got = dense_number(df, ["k"], "n", start=101, partitions=5)
    assert sorted((r.k, r.n) for r in got.collect()) == [(i * 3, 101 + i) for i in range(500)]


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "id long, g int")
    assert scan_groups(empty, ["g"], ["id"], position="pos").count() == 0
    one = spark.createDataFrame([(1, 5)], "id long, g int")
    r = scan_groups(one, ["g"], ["id"], position="pos", previous=["id"]).collect()[0]
    assert r.pos == 1 and r.previous_id is None


def test_exclusive_running_max(spark):
    rng = random.Random(3)
    data = [(rng.randrange(0, 200), rng.randrange(1900, 2020)) for _ in range(2000)]
    df = spark.createDataFrame(data, "t int, y int")
    got = {r.t: r.m for r in exclusive_running_max(df, "t", "y", "m", partitions=6).collect()}
    for t in {t for t, _ in data}:
        earlier = [y for tt, y in data if tt < t]
        assert got[t] == (max(earlier) if earlier else None)


def test_dense_number_shuffles_the_rows_once(spark):
    numbered = dense_number(spark.range(100).withColumnRenamed("id", "k"), ["k"], "n", partitions=5)
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert [r.n for r in numbered.orderBy("k").collect()] == list(range(1, 101))
