import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.functions import business_date, calendar_date, date_in_path, iso_date, period_start_end

CASES = [
    (dt.datetime(2020, 10, 30, 14, 59, 59), dt.date(2020, 10, 29)),
    (dt.datetime(2020, 10, 30, 14, 59, 59, 999999), dt.date(2020, 10, 29)),
    (dt.datetime(2020, 10, 30, 15, 0, 0), dt.date(2020, 10, 30)),
    (dt.datetime(2020, 11, 2, 9, 0, 0), dt.date(2020, 11, 1)),
    (dt.datetime(2021, 1, 1, 0, 0, 0), dt.date(2020, 12, 31)),
]


def test_business_and_calendar_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "ts timestamp_ntz")
    rows = df.select(business_date(F.col("ts")).alias("b"), calendar_date(F.col("ts")).alias("c"), "ts").collect()
    assert [r.b for r in rows] == [d for _, d in CASES]
    assert [r.c for r in rows] == [t.date() for t, _ in CASES]
    zero = df.select(business_date(F.col("ts"), 0).alias("b")).collect()
    assert [r.b for r in zero] == [t.date() for t, _ in CASES]


@pytest.mark.parametrize(
    "path,expected",
    [
        ("2020-10-26.parquet/part-0.parquet", dt.date(2020, 10, 26)),
        ("trade_date=2021-03-01/part-0.parquet", dt.date(2021, 3, 1)),
        ("2020-13-45.parquet/part-0.parquet", None),
        ("2020-02-30/x.parquet", None),
        ("README.txt", None),
        ("2020-10-26/2020-10-27.parquet", dt.date(2020, 10, 26)),
    ],
)
def test_date_in_path(spark, path, expected):
    assert spark.createDataFrame([(path,)], "p string").select(date_in_path(F.col("p")).alias("d")).first().d == expected


def test_iso_text(spark):
    assert spark.createDataFrame([(dt.date(2020, 5, 2),)], "d date").select(iso_date(F.col("d")).alias("t")).first().t == "2020-05-02"


def test_periods():
    assert period_start_end("2020") == (dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    assert period_start_end("2020-02") == (dt.date(2020, 2, 1), dt.date(2020, 2, 29))
    assert period_start_end("2020-12") == (dt.date(2020, 12, 1), dt.date(2020, 12, 31))
    with pytest.raises(ValueError):
        period_start_end("2020-1")
