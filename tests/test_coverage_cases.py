"""Landed and missing dates for every state a lake day can be in.

The listing rows below are made up for the test.
"""

import datetime as dt

from tradelake.operators import coverage
from tradelake.schemas import LAKE_FILES

ROOTS = {"broker_trades": "/lake/raw/broker_trades", "daily_quotes": "/lake/raw/daily_quotes"}
T = dt.datetime(2020, 11, 1, 18, 0)
DAYS = [dt.date(2020, 5, 22), dt.date(2020, 10, 26), dt.date(2020, 10, 27), dt.date(2020, 10, 28),
        dt.date(2020, 10, 29), dt.date(2020, 10, 30)]


def _listing(root):
    part = "part-00000-1b2c-c000.snappy.parquet"
    return [
        (root, True, 0, T, None),
        (f"{root}/README.txt", False, 10, T, None),
        (f"{root}/_SUCCESS", False, 0, T, None),
        # 2020-10-26: directory and a committed part file
        (f"{root}/2020-10-26.parquet", True, 0, T, None),
        (f"{root}/2020-10-26.parquet/{part}", False, 900, T, 120),
        (f"{root}/2020-10-26.parquet/.{part}.crc", False, 12, T, None),
        (f"{root}/2020-10-26.parquet/_SUCCESS", False, 0, T, None),
        # 2020-10-27: empty directory
        (f"{root}/2020-10-27.parquet", True, 0, T, None),
        # 2020-10-29: part file only under _temporary
        (f"{root}/trade_date=2020-10-29", True, 0, T, None),
        (f"{root}/trade_date=2020-10-29/_temporary/0/{part}", False, 900, T, 50),
        # 2020-10-30: part file with zero rows
        (f"{root}/trade_date=2020-10-30/{part}", False, 300, T, 0),
        # a hidden staging leftover
        (f"{root}/.spark-staging-1/trade_date=2020-10-28/{part}", False, 900, T, 40),
    ]


def _source(spark, days):
    return spark.createDataFrame([(d,) for d in days], "trade_date date")


def test_landed_and_missing(spark):
    rows = _listing(ROOTS["broker_trades"]) + _listing(ROOTS["daily_quotes"])
    listing = spark.createDataFrame(rows, LAKE_FILES)
    landed = {(r.dataset, r.landed_date, r.n_files, r.n_rows) for r in coverage.landed_dates(listing, ROOTS).collect()}
    assert landed == {("broker_trades", DAYS[1], 1, 120), ("daily_quotes", DAYS[1], 1, 120)}
    src = _source(spark, DAYS)
    missing_trades = sorted(r.trade_date for r in coverage.missing_dates(src, listing, ROOTS, "broker_trades").collect())
    assert missing_trades == [DAYS[0], *DAYS[2:]]
    missing_quotes = sorted(
        r.trade_date for r in coverage.missing_dates(src, listing, ROOTS, "daily_quotes", after=DAYS[0]).collect()
    )
    assert missing_quotes == DAYS[2:]
    health = {(r.dataset, r.day): r for r in coverage.lake_health(listing, ROOTS).collect()}
    trades = {day: health[("broker_trades", day)] for (ds, day) in health if ds == "broker_trades"}
    assert trades[DAYS[1]].status == "landed" and trades[DAYS[1]].has_success
    assert trades[DAYS[2]].status == "empty"
    assert trades[DAYS[4]].status == "uncommitted" and trades[DAYS[4]].uncommitted_files == 1
    assert trades[DAYS[5]].status == "empty" and trades[DAYS[5]].zero_row_files == 1
    assert DAYS[3] not in trades


def test_empty_listing_means_everything_is_missing(spark):
    listing = spark.createDataFrame([], LAKE_FILES)
    assert coverage.landed_dates(listing, ROOTS).count() == 0
    missing = coverage.missing_dates(_source(spark, DAYS), listing, ROOTS, "broker_trades")
    assert sorted(r.trade_date for r in missing.collect()) == DAYS
    assert coverage.ready_dates(listing, ROOTS, "broker_trades", "daily_quotes").count() == 0
