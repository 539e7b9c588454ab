"""Bring the whole chain up to date in one run: raw lake, daily reports, monthly histories.

A date's stored report marks it as done, so reports are written last.  A run that stops before
that leaves its dates without a report, and the next run takes them up again, also when their
raw data and histories were already written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import coverage
from tradelake.operators.history import in_period
from tradelake.operators.report import daily_reports
from tradelake.plans import ingest, publish
from tradelake.schemas import DAILY_REPORT, HISTORY, QUOTES, TRADES
from tradelake.session import shared_dir
from tradelake.sources.lake import read_lake


def _on(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    return rows.where(F.col("trade_date").isin(days))


def _held(spark: SparkSession, listing: DataFrame, roots: dict[str, str], name: str, loaded: list[dt.date], place: str, schema) -> set:
    """Dates of a dataset that were landed before or have rows since this run's load."""
    landed = ingest.settled_dates(coverage.landed_days(listing, roots, name))
    return {*landed, *ingest.settled_dates(_on(read_lake(spark, place, schema), loaded))}


def catch_up_histories(
    trades: DataFrame,
    quotes: DataFrame,
    listing: DataFrame,
    roots: dict[str, str],
    trades_root: str,
    quotes_root: str,
    quarantine_root: str,
    reports_root: str,
    histories_root: str,
    floor: dt.date | None = None,
) -> list[str]:
    """Load the dates the lake lacks, report those now complete, and redo their months' histories.

    ``listing`` says what has landed; quotes are loaded only after ``floor``, if given.  Dates
    landed before, reports stored before and other months stay as they are.  Returns the months
    ('yyyy-mm') that got new report rows; a further run with a fresh listing returns none.
    """
    spark = trades.sparkSession
    shared_dir(spark)
    new_trades = ingest.backfill_trades(trades, listing, roots, trades_root)
    new_quotes = ingest.backfill_quotes(quotes, listing, roots, quotes_root, quarantine_root, floor)
    complete = _held(spark, listing, roots, "broker_trades", new_trades, trades_root, TRADES)
    complete &= _held(spark, listing, roots, "daily_quotes", new_quotes, quotes_root, QUOTES)
    stored = read_lake(spark, reports_root, DAILY_REPORT)
    days = sorted(complete.difference(ingest.settled_dates(stored)))
    landed = read_lake(spark, trades_root, TRADES), read_lake(spark, quotes_root, QUOTES)
    # Used for the months' histories and then stored.
    new = daily_reports(*(_on(rows, days) for rows in landed)).checkpoint()
    months = sorted({day.strftime("%Y-%m") for day in ingest.settled_dates(new)})
    for month in months:
        publish.publish_history(in_period(stored.unionByName(new), month), histories_root, month)
    publish.publish_reports(new, reports_root)
    return months


def read_histories(spark: SparkSession, root: str, periods: list[str]) -> DataFrame:
    """The stored histories of several periods."""
    parts = [publish.read_history(spark, root, period) for period in periods]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], HISTORY))
