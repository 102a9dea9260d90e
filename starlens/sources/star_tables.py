"""Reading and writing the five star tables.

The star is a mapping from table name to DataFrame. A delivered star is one
Parquet file or folder per table. A star that this library writes is a
:class:`StarStore`, whose commit log makes a load visible only once all of its
tables are written.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import run_together

STAR_SCHEMAS: dict[str, T.StructType] = {
    "edition": T.StructType([
        T.StructField("edition_id", T.LongType()), T.StructField("year", T.IntegerType())]),
    "category": T.StructType([
        T.StructField("category_id", T.LongType()), T.StructField("category", T.StringType())]),
    "film": T.StructType([
        T.StructField("film_id", T.LongType()), T.StructField("title", T.StringType())]),
    "winner": T.StructType([
        T.StructField("winner_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()), T.StructField("birth_date", T.DateType()),
        T.StructField("birthplace", T.StringType()), T.StructField("ethnicity", T.StringType()),
        T.StructField("religion", T.StringType()), T.StructField("orientation", T.StringType())]),
    "award": T.StructType([
        T.StructField("award_id", T.LongType()), T.StructField("winner_id", T.LongType()),
        T.StructField("film_id", T.LongType()), T.StructField("category_id", T.LongType()),
        T.StructField("edition_id", T.LongType())]),
}

STAR_TABLES = tuple(sorted(STAR_SCHEMAS))
DIMENSIONS = ("edition", "category", "film", "winner")

# Surrogate key and natural key of each dimension.
DIMENSION_KEYS = {
    "edition": ("edition_id", "year"),
    "category": ("category_id", "category"),
    "film": ("film_id", "title"),
    "winner": ("winner_id", "name"),
}

ID_COLUMNS = {"edition": "edition_id", "category": "category_id", "film": "film_id",
              "winner": "winner_id", "award": "award_id"}

LOAD_COLUMN = "load_id"


def read_star_files(spark: SparkSession, directory: str, suffix: str = ".parquet") -> dict[str, DataFrame]:
    """The star as delivered: one Parquet file or folder per table, ``<directory>/<table><suffix>``."""
    return {t: spark.read.parquet(os.path.join(directory, t + suffix)) for t in STAR_TABLES}


ATTEMPT_COLUMN = "attempt"
_COMMITS = T.StructType([
    T.StructField(LOAD_COLUMN, T.IntegerType()), T.StructField(ATTEMPT_COLUMN, T.StringType()),
    T.StructField("generation", T.IntegerType()), T.StructField("position", T.IntegerType())])


class StarStore:
    """A star on storage: an optional read-only base star plus numbered loads.

    Each attempt at a load writes its rows to partitions of its own in ``<directory>/<table>``. The load
    becomes visible when one line naming the attempt is added to the commit log (``<directory>/_commits``),
    after all tables are written. What a stopped attempt wrote is never read, whichever load comes next.
    A rebuild starts a new generation in the same log; until its line is there, readers see the old star.
    ``base`` is a delivered star that is read but never written, such as the output of an earlier system.
    """

    def __init__(self, spark: SparkSession, directory: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.directory = directory
        self.base = base

    def _path(self, name: str) -> str:
        return os.path.join(self.directory, name)

    def _commits(self) -> dict[int, tuple[str, int, int]]:
        """Attempt, generation and position of each load that counts: its latest log line in the latest generation."""
        path = self._path("_commits")
        if not path_exists(self.spark, path):
            return {}
        log = self.spark.read.schema(_COMMITS).parquet(path).collect()  # one line for each load
        newest = max((r.generation for r in log), default=0)
        return {r[LOAD_COLUMN]: (r[ATTEMPT_COLUMN], r.generation, r.position)
                for r in sorted(log, key=lambda r: r.position) if r.generation == newest}

    def committed_loads(self) -> list[int]:
        return sorted(self._commits())

    def next_load(self) -> int:
        return max(self._commits(), default=0 if self.base is not None else -1) + 1

    def read(self, before: int | None = None, with_lineage: bool = False,
             committed: list[int] | None = None) -> dict[str, DataFrame]:
        """Base rows plus committed loads (only loads numbered below ``before`` if given).

        ``committed`` may pass the loads that count, if already known.
        """
        attempts = [attempt for load, (attempt, _, _) in self._commits().items()
                    if (before is None or load < before) and (committed is None or load in committed)]
        out = {}
        for t in STAR_TABLES:
            schema = self._schema(t, with_lineage)
            cols = [F.col(f.name).cast(f.dataType) for f in schema]
            parts = []
            if self.base is not None:
                b = self.base[t]
                if "src_row" in schema.names and "src_row" not in b.columns:
                    b = b.withColumn("src_row", F.lit(None).cast("long"))
                parts.append(b.select(*cols))
            if attempts and path_exists(self.spark, self._path(t)):
                stored = self.spark.read.schema(T.StructType(
                    self._schema(t, True).fields + [T.StructField(ATTEMPT_COLUMN, T.StringType())])).parquet(self._path(t))
                parts.append(stored.where(F.col(ATTEMPT_COLUMN).isin(attempts)).select(*cols))
            df = parts[0] if parts else self.spark.createDataFrame([], schema)
            for p in parts[1:]:
                df = df.unionByName(p)
            out[t] = df
        return out

    @staticmethod
    def _schema(table: str, with_lineage: bool) -> T.StructType:
        """The columns of a table; with lineage, awards also name the line they came from."""
        extra = [T.StructField("src_row", T.LongType())] if with_lineage and table == "award" else []
        return T.StructType(STAR_SCHEMAS[table].fields + extra)

    def write_tables(self, tables: dict[str, DataFrame]) -> str:
        """Write the rows of one attempt, dimensions before the fact, and return its name."""
        attempt = uuid.uuid4().hex

        def write(t: str) -> None:
            schema = self._schema(t, "src_row" in tables[t].columns)
            df = tables[t].select(*[F.col(f.name).cast(f.dataType) for f in schema])
            (df.withColumn(ATTEMPT_COLUMN, F.lit(attempt)).write.mode("append")
             .partitionBy(ATTEMPT_COLUMN).parquet(self._path(t)))

        dimensions = [partial(write, t) for t in DIMENSIONS if t in tables]
        if dimensions:
            run_together(self.spark, *dimensions)
        if "award" in tables:
            write("award")
        return attempt

    def write_load(self, load_id: int, tables: dict[str, DataFrame], replace_all: bool = False,
                   committed: list[int] | None = None) -> None:
        """Write one load and record it in the commit log; a load written again takes its old place.

        With ``replace_all`` the star then holds only this load.
        """
        attempt = self.write_tables(tables)
        lines = self._commits().values()
        generation = max((g for _, g, _ in lines), default=-1)
        position = max((p for _, _, p in lines), default=-1) + 1
        values = (load_id, attempt, max(generation, 0) + (replace_all and generation >= 0), position)
        line = self.spark.range(1).coalesce(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, _COMMITS, strict=True)])
        line.write.mode("append").parquet(self._path("_commits"))


def register_star_views(star: dict[str, DataFrame]) -> None:
    """Register each star table as a temporary view under its own name, for SQL."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
