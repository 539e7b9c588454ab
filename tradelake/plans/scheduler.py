"""Turn scheduler requests into work: target dates, work items, report runs.

A request names a job and the local time it was made, and optionally an
explicit date.  Without one, the date is the business date of the request time:
from the cutoff hour (15:00) on, the same day; before it, the previous day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import business_date, calendar_date
from tradelake.operators import coverage
from tradelake.operators.report import by_stock_day, daily_reports
from tradelake.plans.ingest import settled_dates
from tradelake.plans.publish import publish_reports
from tradelake.schemas import DAILY_REPORT
from tradelake.sources.lake import read_lake

DATED_JOBS = ("ingest_trades", "ingest_quotes", "daily_report")


def business_dates(requests: DataFrame, cutoff_hour: int = 15) -> DataFrame:
    """(run_id, requested_at, business_date, calendar_date) per request."""
    return requests.select(
        "run_id",
        "requested_at",
        business_date(F.col("requested_at"), cutoff_hour).alias("business_date"),
        calendar_date(F.col("requested_at")).alias("calendar_date"),
    )


def target_date(cutoff_hour: int = 15):
    return F.coalesce(F.col("requested_date"), business_date(F.col("requested_at"), cutoff_hour))


def trading_days(requests: DataFrame, calendar: DataFrame, jobs=DATED_JOBS, cutoff_hour: int = 15) -> DataFrame:
    """Per request, the exchange trading day to process: its target date or the last one before.

    NULL for target dates before the first trading day or after the calendar's end.
    """
    # One row per date of the calendar, so the ordered windows are bounded by it.
    known = calendar.where(F.col("trade_date").isNotNull())
    days = known.groupBy("trade_date").agg(F.max("is_trading_day").alias("open"))
    days = days.withColumn("end", F.max("trade_date").over(Window.partitionBy())).where("open")
    following = F.date_sub(F.lead("trade_date").over(Window.orderBy("trade_date")), 1)
    spans = days.select("trade_date", F.coalesce(following, "end").alias("until"))
    covered = spans.select(
        F.explode(F.sequence("trade_date", "until")).alias("target_date"), F.col("trade_date").alias("trading_day")
    )
    asked = requests.where(F.col("job").isin(*jobs)).select("run_id", "job", target_date(cutoff_hour).alias("target_date"))
    return asked.join(F.broadcast(covered), "target_date", "left").select("run_id", "job", "target_date", "trading_day")


def work_items(requests: DataFrame, jobs=DATED_JOBS, cutoff_hour: int = 15) -> DataFrame:
    """One item per (job, target_date), however often it was requested."""
    return (
        requests.where(F.col("job").isin(*jobs))
        .withColumn("target_date", target_date(cutoff_hour))
        .groupBy("job", "target_date")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def daily_report_requests(
    requests: DataFrame,
    listing: DataFrame,
    roots: dict[str, str],
    trades: DataFrame,
    quotes: DataFrame,
    reports_root: str,
    cutoff_hour: int = 15,
) -> DataFrame:
    """Resolve daily-report requests against the lake and the sources, and publish their reports.

    Returns one row per request with its target date, whether both inputs have landed and the
    report size.  Each distinct ready target date is published once, below ``reports_root``, and
    its size counted there.  Reports of dates that aren't ready are only counted.
    """
    asked = requests.where(F.col("job") == "daily_report").select("run_id", target_date(cutoff_hour).alias("target_date"))
    targets = settled_dates(asked.select(F.col("target_date").alias("trade_date")))
    ready = settled_dates(coverage.ready_dates(listing, roots, "broker_trades", "daily_quotes").toDF("trade_date"))
    served = sorted(set(targets).intersection(ready))
    waiting = F.col("trade_date").isin(sorted(set(targets).difference(ready)))
    now = F.col("trade_date").isin(served)

    publish_reports(daily_reports(by_stock_day(trades.where(now)), quotes.where(now)), reports_root, days=served)
    published = read_lake(requests.sparkSession, reports_root, DAILY_REPORT).where(now)
    counted = daily_reports(trades.where(waiting), quotes.where(waiting))
    sizes = published.select("trade_date").unionByName(counted.select("trade_date")).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("report_rows")
    )
    return asked.join(F.broadcast(sizes), asked.target_date == sizes.trade_date, "left").select(
        "run_id",
        "target_date",
        F.coalesce(F.col("target_date").isin(ready), F.lit(False)).alias("inputs_ready"),
        F.coalesce(F.col("report_rows"), F.lit(0).cast("bigint")).alias("report_rows"),
    )
