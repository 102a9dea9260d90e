"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet beside the checkpoints, and read back.

    Later steps read the same rows whatever happens to the executors that made them. Columns are
    compressed, so this takes less room than a checkpoint.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored``, whose tables are deleted at the end of the block.

    Only what runs within the block may read them, so store its result in another way.
    """
    made = []

    def hold(df: DataFrame, label: str) -> DataFrame:
        spark = df.sparkSession
        made.append((spark, work_dir(spark, label)))
        df.write.parquet(made[-1][1])
        return spark.read.schema(df.schema).parquet(made[-1][1])

    try:
        yield hold
    finally:
        for spark, path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def once(column: Column) -> Column:
    """``column``, computed once a row, however many later filters and columns use it.

    Spark moves filters towards the scan and copies into them the expressions they use. It does not do
    so past a generator, so the value is passed through one. Use it for one column of a ``select``.
    """
    return F.explode(F.array(column))
