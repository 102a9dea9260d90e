import os

import pandas as pd
import pytest

from starlens import jobs
from starlens.operators.profile import profile_table


def test_numbers_match_pandas(spark, small_dir):
    table = pd.read_parquet(os.path.join(small_dir, "lineitem.parquet"))
    found = {r.column_name: r for r in jobs.profile_any_table(spark, small_dir).collect()}
    assert [r.column_name for r in sorted(found.values(), key=lambda r: r.position)] == list(table.columns)
    for name, r in found.items():
        assert (r.nulls, r.distinct_values) == (table[name].isna().sum(), table[name].nunique()), name
        if r.kind in ("integer", "float"):
            expected = table[name].astype(float).describe()
            got = [r.mean, r.stddev, r.min, r.q1, r.median, r.q3, r.max]
            assert got == pytest.approx(list(expected[["mean", "std", "min", "25%", "50%", "75%", "max"]])), name


def test_missing_values_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None, "a"), (float("nan"), None, "A"), (-0.0, None, "a"), (0.0, None, None)],
                               "`odd.name` double, n int, t string")
    found = [tuple(r) for r in profile_table(df).orderBy("position").collect()]
    assert found[0][:6] == ("odd.name", 1, "float", 1, 25.0, 2) and found[0][9:] == (0.0, 0.0, 0.5, 1.0)
    assert found[1] == ("n", 2, "integer", 4, 100.0, 0, *[None] * 7)
    assert found[2] == ("t", 3, "text", 1, 25.0, 2, *[None] * 7)
    assert profile_table(df.limit(0)).count() == 3
