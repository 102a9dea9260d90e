import datetime

from pyspark.sql import functions as F

from starlens.operators.clean import parse_dates
from starlens.operators.profile import column_formats


def test_a_value_counts_for_every_format_it_fits(spark):
    rows = [("1950", "03/04/1950"), ("-7.5", "31/12/1999"), (" 1", "02/30/2001"), (None, None), ("1950", "12/31/1999")]
    df = spark.createDataFrame(rows, "n string, d string").withColumn("empty", F.lit(None).cast("string"))
    found = {tuple(r) for r in column_formats(df, df.columns).collect()}
    assert found == {("n", "integer", 2, 2, False), ("n", "decimal", 3, 1, True), ("n", "text", 1, 3, False),
                     ("d", "m/d/yyyy", 2, 2, True), ("d", "d/m/yyyy", 2, 2, False), ("d", "text", 1, 3, False)}
    dates = [r.d for r in parse_dates(df, "d", "d/m/yyyy").collect()]
    assert dates == [datetime.date(1950, 4, 3), datetime.date(1999, 12, 31), None, None, None]
