"""Joins between the fact and its dimensions.

Broadcasting is a promise about size. A dimension is hinted for broadcast
only after a bounded count proves it small (``limit(n + 1).count()`` reads at
most ``n + 1`` rows). Dimensions that grow with the data (films, winners) get
no hint: they join by sort-merge on the id, and adaptive execution may still
switch to a broadcast at run time when the measured size is small, or split
a skewed fact partition when one id is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.star_tables import ID_COLUMNS

# Largest dimension hinted for broadcast: a few MB of ids and short text.
BROADCAST_MAX_ROWS = 200_000

# Dimensions whose size does not grow with the data.
FIXED_SIZE_DIMENSIONS = ("edition", "category")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def star_join(star: dict[str, DataFrame], dims: dict[str, list[str]],
              fact_columns: list[str] | None = None) -> DataFrame:
    """Inner-join the award fact with the listed dimensions on their ids.

    ``dims`` maps a dimension to the columns wanted from it. Awards whose id
    has no row in a joined dimension are left out, as in SQL.
    """
    keys = [ID_COLUMNS[d] for d in dims]
    cols = list(dict.fromkeys(["award_id"] + keys + (fact_columns or [])))
    out = star["award"].select(*cols)
    for d, wanted in dims.items():
        key = ID_COLUMNS[d]
        dim = star[d].select(key, *[c for c in wanted if c != key])
        if d in FIXED_SIZE_DIMENSIONS:
            dim = bounded_broadcast(dim)
        out = out.join(dim, key, "inner")
    return out


def lookup_keys(df: DataFrame, key_map: DataFrame, natural_key: str, id_column: str,
                df_key: str | None = None) -> DataFrame:
    """Resolve a natural key to its surrogate id with a left join; a miss leaves the id NULL.

    A left join keeps every input row, so a missing key shows up as a NULL id
    that a not-null check then rejects, instead of silently dropping the row.
    """
    df_key = df_key or natural_key
    km = key_map.select(F.col(natural_key).alias("_lk_key"), F.col(id_column))
    joined = df.join(km, df[df_key] == km["_lk_key"], "left")
    return joined.drop("_lk_key")


def insert_if_absent(new: DataFrame, existing: DataFrame, key: str, existing_key: str | None = None) -> DataFrame:
    """Rows of ``new`` whose key no row of ``existing`` holds, as ``ON CONFLICT DO NOTHING`` keeps them.

    Stored rows are never returned or changed. A NULL stored key matches nothing.
    """
    existing_key = existing_key or key
    known = existing.select(F.col(existing_key).alias("_ia_known")).where(F.col("_ia_known").isNotNull())
    return new.join(known, new[key] == known["_ia_known"], "left_anti")
