"""Comparing a DataFrame with SQL run in DuckDB over the same Parquet tables."""

import decimal
import os

import duckdb

TABLES = ("award_rows", "edition", "category", "film", "winner", "award")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, t) + ".parquet"
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def assert_same(df, con, sql):
    got = rows(df.collect())
    expected = rows(con.execute(sql).fetchall())
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
