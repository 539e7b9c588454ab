"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the raw tables
(``broker_trades.parquet``, ``daily_quotes.parquet``, ``lake_files.parquet``,
``run_requests.parquet``) and returns the job's result as a DataFrame.  Jobs that
publish to the lake write below a fresh folder of the session's shared work
folder (``spark.checkpoint.dir``) and return what they read back.

Parameters default to the values below; the operators themselves take them as
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import (
    approx,
    behaviour,
    cotrading,
    coverage,
    deliveries,
    direction,
    equity,
    history,
    last_close,
    leaders,
    levels,
    positions,
    quality,
    rankings,
    revisions,
    signals,
    surveillance,
)
from tradelake.operators.report import daily_report, daily_reports, export_daily
from tradelake.operators.spread import partitions_for
from tradelake.operators.totals import broker_totals, trade_sums
from tradelake.plans import ingest, publish, scheduler
from tradelake.schemas import DAILY_REPORT, LATE_ROWS, QUOTES, TRADES
from tradelake.session import fresh_dir
from tradelake.sources import tables
from tradelake.sources.lake import read_days, read_lake
from tradelake.streaming import histories
from tradelake.streaming import jobs as streams

# Default report date: a Friday with trades and quotes.
REPORT_DATE = dt.date(2020, 10, 30)
# Default history period, as 'yyyy-mm' or 'yyyy'.
HISTORY_PERIOD = "2020-10"
# Quotes are backfilled only for dates strictly after this floor.
QUOTE_FLOOR = dt.date(2020, 5, 22)
# Times from this hour on belong to the same business day.
CUTOFF_HOUR = 15
# Lake roots of the raw datasets, as they appear in lake listings.
LAKE_ROOTS = {
    "broker_trades": "/lake/raw/broker_trades",
    "daily_quotes": "/lake/raw/daily_quotes",
}


def daily_report_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily broker P&L report for the default report date."""
    return daily_report(tables.trades(spark, folder), tables.quotes(spark, folder), REPORT_DATE)


def all_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Daily broker P&L report for every date, in one job."""
    return daily_reports(tables.trades(spark, folder), tables.quotes(spark, folder))


def broker_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shares, money, net position and average prices per stock, broker and day."""
    return broker_totals(tables.trades(spark, folder))


def _listing_and_sources(spark: SparkSession, folder: str):
    listing = tables.lake_files(spark, folder)
    sources = {"broker_trades": tables.trades(spark, folder), "daily_quotes": tables.quotes(spark, folder)}
    return listing, sources


def lake_landed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of each dataset that have landed as committed Parquet rows."""
    return coverage.landed_dates(tables.lake_files(spark, folder), LAKE_ROOTS)


def trade_dates_to_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Trade dates the source holds and the lake lacks."""
    return coverage.missing_dates(
        tables.trades(spark, folder), tables.lake_files(spark, folder), LAKE_ROOTS, "broker_trades"
    )


def quote_dates_to_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Quote dates after the floor that the source holds and the lake lacks."""
    return coverage.missing_dates(
        tables.quotes(spark, folder), tables.lake_files(spark, folder), LAKE_ROOTS, "daily_quotes", after=QUOTE_FLOOR
    )


def report_ready_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which both trades and quotes have landed."""
    return coverage.ready_dates(tables.lake_files(spark, folder), LAKE_ROOTS, "broker_trades", "daily_quotes")


def lake_health_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and date: landed, uncommitted or empty, with file counts."""
    return coverage.lake_health(tables.lake_files(spark, folder), LAKE_ROOTS)


def dates_to_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Landed dates whose source rows were recorded after the date landed."""
    listing, sources = _listing_and_sources(spark, folder)
    return coverage.late_reload_dates(listing, LAKE_ROOTS, sources)


def delivery_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and date: exchange open or closed, source rows, and landed or not."""
    listing, sources = _listing_and_sources(spark, folder)
    return coverage.trading_day_status(tables.trading_calendar(spark, folder), listing, LAKE_ROOTS, sources)


def source_table_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of each source table with row counts."""
    _, sources = _listing_and_sources(spark, folder)
    return coverage.source_dates(sources)


def valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    """All valid trades; rejected rows are quarantined with their reason."""
    return ingest.validate_trades(tables.trades(spark, folder), fresh_dir(spark, "rejected-trades"))


def rejected_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows that fail validation, with the first broken rule."""
    return quality.trade_quality_issues(tables.trades(spark, folder))


def quote_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-days with conflicting, inconsistent or incomplete quotes."""
    return quality.quote_quality_issues(tables.quotes(spark, folder))


def repeated_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, how many trade rows were delivered more than once."""
    return quality.duplicate_trade_report(tables.trades(spark, folder))


def trades_outside_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, rows recorded before or after its business day."""
    return quality.late_trade_rows(tables.trades(spark, folder), CUTOFF_HOUR)


def broker_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Broker codes stored in several spellings."""
    return quality.broker_code_variants(tables.trades(spark, folder))


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted volume against the shares brokers reported, per stock-day."""
    return quality.quote_trade_reconciliation(tables.trades(spark, folder), tables.quotes(spark, folder))


def trades_off_quoted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Trades priced outside the day's quoted low-high range."""
    return quality.off_range_trades(tables.trades(spark, folder), tables.quotes(spark, folder))


def price_change_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes whose stated change disagrees with the previous close."""
    return quality.quote_change_check(tables.quotes(spark, folder))


def missing_quote_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days inside a stock's quoted span with no quote for it."""
    return quality.quote_gaps(tables.quotes(spark, folder))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return broker_totals(tables.trades(spark, folder))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return all_daily_reports(spark, folder)


def leading_net_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day, the fifteen brokers with the largest net shares bought."""
    return rankings.top_net_buyers(_totals(spark, folder))


def leading_net_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day, the fifteen brokers with the largest net shares sold."""
    return rankings.top_net_sellers(_totals(spark, folder))


def main_force_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Top-fifteen net buyers against top-fifteen net sellers per stock-day."""
    return rankings.main_force_net(_totals(spark, folder))


def trading_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Top-five share and concentration index of each stock-day's trading."""
    return rankings.broker_concentration(_totals(spark, folder))


def broker_daily_money_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker and day: money paid, received and net flow."""
    return rankings.broker_money_flow(_totals(spark, folder))


def price_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock, day and price: shares bought and sold and brokers."""
    return rankings.volume_at_price(tables.trades(spark, folder))


def accumulation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three consecutive trading days of net buying."""
    trades = tables.trades(spark, folder)
    # Gathered by pair, trades are summed and streaks found without another shuffle.
    gathered = trades.repartition(partitions_for(trades), "stock_id", "broker_id")
    return rankings.net_buy_streaks(broker_totals(gathered), trades, min_days=3)


def daily_pnl_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten brokers with the highest total P&L."""
    return rankings.broker_pnl_leaderboard(_reports(spark, folder))


def monthly_broker_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker and month: summed P&L, active days and stocks."""
    return rankings.broker_monthly_pnl(_reports(spark, folder))


def broker_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker: share of stock-days that ended with a profit."""
    return rankings.broker_win_rate(_reports(spark, folder))


def stock_position_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day: brokers by position class, volume and P&L."""
    return rankings.stock_daily_summary(_reports(spark, folder))


def monthly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open, high, low, close, volume and turnover per stock."""
    return rankings.stock_monthly_ohlc(tables.quotes(spark, folder))


def buy_vwap_against_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day: brokers' volume-weighted buy price against the close."""
    return rankings.market_vwap(tables.trades(spark, folder), tables.quotes(spark, folder))


# ---------------------------------------------------------------------------
# Jobs that write: each writes below a fresh work folder and reads back.


def published_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report of the default date as its lake partition; read it back."""
    root = fresh_dir(spark, "daily-report")
    publish.publish_reports(daily_report(tables.trades(spark, folder), tables.quotes(spark, folder), REPORT_DATE), root)
    return publish.read_report(spark, root, REPORT_DATE)


def published_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report of every date in one job (one file per date); read back."""
    root = fresh_dir(spark, "reports")
    publish.publish_reports(all_daily_reports(spark, folder), root)
    return read_lake(spark, root, DAILY_REPORT)


def published_period_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the default period's running history, replacing it; read back."""
    root = fresh_dir(spark, "history")
    report = history.in_period(all_daily_reports(spark, folder), HISTORY_PERIOD)
    publish.publish_history(report, root, HISTORY_PERIOD)
    return publish.read_history(spark, root, HISTORY_PERIOD)


def full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running position and averages over the whole history, no restarts."""
    return history.running_history(all_daily_reports(spark, folder))


def period_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """The default period's history in its original column layout."""
    return history.export_history(history.history_report(all_daily_reports(spark, folder), HISTORY_PERIOD))


def history_after_day_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the period's history before the report date, upsert that date, read it back."""
    root = fresh_dir(spark, "history-upsert")
    reports = all_daily_reports(spark, folder)
    earlier = history.in_period(reports, HISTORY_PERIOD).where(F.col("trade_date") < F.lit(REPORT_DATE))
    publish.publish_history(earlier, root, HISTORY_PERIOD)
    day = daily_report(tables.trades(spark, folder), tables.quotes(spark, folder), REPORT_DATE)
    publish.upsert_history_day(spark, day, root, HISTORY_PERIOD, REPORT_DATE)
    return publish.read_history(spark, root, HISTORY_PERIOD).where(F.col("trade_date") == F.lit(REPORT_DATE))


def positions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's running position as of the default report date.

    Running totals up to a date depend only on earlier rows, so the date filter
    is applied before the window, where it reaches the Parquet scans.
    """
    reports = all_daily_reports(spark, folder).where(F.col("trade_date") <= F.lit(REPORT_DATE))
    return history.latest_positions(history.running_history(reports), REPORT_DATE)


def report_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First ten rows of the default date's published report, by stock and broker."""
    root = fresh_dir(spark, "preview")
    publish.publish_reports(daily_report(tables.trades(spark, folder), tables.quotes(spark, folder), REPORT_DATE), root)
    return publish.preview(publish.read_report(spark, root, REPORT_DATE), 10)


def ingested_trade_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land the default date's trades in a raw lake; read the partition back."""
    root = fresh_dir(spark, "raw-trades")
    ingest.ingest_trades_day(tables.trades(spark, folder), REPORT_DATE, root)
    return read_days(spark, root, TRADES, REPORT_DATE)


def ingested_quote_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land the default date's quotes (conflicts quarantined); read the partition back."""
    root = fresh_dir(spark, "raw-quotes")
    ingest.ingest_quotes_day(tables.quotes(spark, folder), REPORT_DATE, root, root + "-quarantine")
    return read_days(spark, root, QUOTES, REPORT_DATE)


def backfilled_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every trade date missing from the listed lake; read the new lake back."""
    root = fresh_dir(spark, "backfill-trades")
    ingest.backfill_trades(tables.trades(spark, folder), tables.lake_files(spark, folder), LAKE_ROOTS, root)
    return read_lake(spark, root, TRADES)


def backfilled_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every quote date after the floor missing from the listed lake; read back."""
    root = fresh_dir(spark, "backfill-quotes")
    ingest.backfill_quotes(
        tables.quotes(spark, folder), tables.lake_files(spark, folder), LAKE_ROOTS, root, root + "-quarantine", QUOTE_FLOOR
    )
    return read_lake(spark, root, QUOTES)


def reports_from_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Land the dates that the listing shows for both inputs; publish their reports from the lake."""
    root = fresh_dir(spark, "landed-reports")
    listing, sources = _listing_and_sources(spark, folder)
    days = ingest.settled_dates(
        coverage.ready_dates(listing, LAKE_ROOTS, "broker_trades", "daily_quotes").toDF("trade_date")
    )
    ingest.ingest_trades(sources["broker_trades"], days, f"{root}/trades")
    ingest.ingest_quotes(sources["daily_quotes"], days, f"{root}/quotes", f"{root}/quarantine")
    ingest.report_landed_days(spark, days, f"{root}/trades", f"{root}/quotes", f"{root}/reports")
    return read_lake(spark, f"{root}/reports", DAILY_REPORT)


# ---------------------------------------------------------------------------
# Scheduler requests.


def request_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """The exchange trading day that each request for a day's job should process."""
    requests, calendar = tables.run_requests(spark, folder), tables.trading_calendar(spark, folder)
    return scheduler.trading_days(requests, calendar, cutoff_hour=CUTOFF_HOUR)


def request_business_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Business and calendar date of every scheduler request."""
    return scheduler.business_dates(tables.run_requests(spark, folder), CUTOFF_HOUR)


def request_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (job, target date) work items of dated requests."""
    return scheduler.work_items(tables.run_requests(spark, folder), cutoff_hour=CUTOFF_HOUR)


def served_daily_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve daily-report requests, publish each ready date once, list per request."""
    return scheduler.daily_report_requests(
        tables.run_requests(spark, folder),
        tables.lake_files(spark, folder),
        LAKE_ROOTS,
        tables.trades(spark, folder),
        tables.quotes(spark, folder),
        fresh_dir(spark, "requested-reports"),
        CUTOFF_HOUR,
    )


# ---------------------------------------------------------------------------
# Approximate statistics over the whole history.


def distinct_brokers_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct brokers per stock and month."""
    return approx.approx_distinct_brokers(tables.trades(spark, folder))


def trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate trade-size percentiles per stock."""
    return approx.approx_trade_size_quantiles(tables.trades(spark, folder))


def heavy_brokers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers carrying at least one percent of a month's shares."""
    return approx.heavy_brokers(tables.trades(spark, folder))


# ---------------------------------------------------------------------------
# Streams over the source tables (each run reads what is available, then stops).


def streamed_trade_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Land trades continuously under their trade dates; read the lake back."""
    root = fresh_dir(spark, "stream-trades")
    query = streams.land_trades(streams.stream_table(spark, folder, "broker_trades"), f"{root}/lake", f"{root}/checkpoint")
    query.awaitTermination()
    return read_lake(spark, f"{root}/lake", TRADES)


def streamed_quote_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Land quotes continuously, withdrawing stock-days that turn conflicting; read back."""
    root = fresh_dir(spark, "stream-quotes")
    query = streams.maintain_quotes(
        streams.stream_table(spark, folder, "daily_quotes"),
        f"{root}/lake",
        f"{root}/quarantine",
        f"{root}/arrivals",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_lake(spark, f"{root}/lake", QUOTES)


def streamed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the daily report current as trades and quotes stream in; read it back."""
    root = fresh_dir(spark, "stream-reports")
    query = streams.maintain_reports(
        streams.stream_table(spark, folder, "broker_trades"),
        streams.stream_table(spark, folder, "daily_quotes"),
        f"{root}/reports",
        f"{root}/arrivals",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_lake(spark, f"{root}/reports", DAILY_REPORT)


def streamed_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every running position current as trades and quotes stream in; read it back."""
    root = fresh_dir(spark, "stream-histories")
    query = histories.maintain_histories(
        streams.stream_table(spark, folder, "broker_trades"),
        streams.stream_table(spark, folder, "daily_quotes"),
        f"{root}/histories",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return histories.current_history(spark, f"{root}/histories")


def streamed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count early and late trade rows per trading day as trades stream in."""
    root = fresh_dir(spark, "stream-late")
    query = streams.count_late_rows(
        streams.stream_table(spark, folder, "broker_trades"), f"{root}/counts", f"{root}/checkpoint", CUTOFF_HOUR
    )
    query.awaitTermination()
    return read_lake(spark, f"{root}/counts", LATE_ROWS)


# ---------------------------------------------------------------------------
# Analytics beyond the daily view.


def carried_average_cost_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Positions carried across days, valued with the average cost method."""
    return positions.average_cost_pnl(tables.trades(spark, folder), tables.quotes(spark, folder))


def unusual_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-stock-days far outside the pair's own recent history."""
    return surveillance.unusual_broker_activity(_totals(spark, folder))


def trader_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers grouped by trading behaviour with k-means."""
    return behaviour.broker_behaviour_clusters(all_daily_reports(spark, folder))


def next_day_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample next-day direction scores from broker flows."""
    return direction.next_day_direction(tables.trades(spark, folder), tables.quotes(spark, folder))


def cotrading_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers linked by accumulating the same stocks on at least 20 shared days."""
    return cotrading.broker_cotrading_components(_totals(spark, folder), k=20)


def daily_report_original_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The default date's report with original column names and FLOAT/INT types."""
    return export_daily(daily_report(tables.trades(spark, folder), tables.quotes(spark, folder), REPORT_DATE))


def report_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, positions that reach the report and why the others do not."""
    return quality.report_coverage(tables.trades(spark, folder), tables.quotes(spark, folder))


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day and rule, rejected trade rows."""
    return quality.trade_quarantine_summary(tables.trades(spark, folder))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed date, how rows recorded after landing change the daily report."""
    listing, _ = _listing_and_sources(spark, folder)
    return revisions.report_revisions(tables.trades(spark, folder), tables.quotes(spark, folder), listing, LAKE_ROOTS)


def broker_holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker, how many carried positions opened and closed and how long they were held."""
    return positions.holding_periods(carried_average_cost_pnl(spark, folder))


def returns_after_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker, how stocks moved in the five trading days after it net-bought them."""
    return signals.broker_signal_returns(trade_sums(tables.trades(spark, folder)), tables.quotes(spark, folder))


def main_force_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, returns of the ten stocks the main force accumulated most, held five days."""
    return signals.main_force_backtest(trade_sums(tables.trades(spark, folder)), tables.quotes(spark, folder))


def overnight_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day, expected and actual next-day selling of the shares brokers net-bought."""
    trades = tables.trades(spark, folder)
    return signals.overnight_flip_pressure(trade_sums(trades), trades)


def best_brokers_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the ten brokers with the best record so far and what their purchases earned."""
    return signals.best_brokers_backtest(trade_sums(tables.trades(spark, folder)), tables.quotes(spark, folder))


def followed_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers ranked by how much others follow their purchases on the next trading day."""
    trades = tables.trades(spark, folder)
    return leaders.broker_leaders(trade_sums(trades), trades)


def all_reports_at_last_close(spark: SparkSession, folder: str) -> DataFrame:
    """Every position of every day marked to the stock's last known close, with its age."""
    return last_close.reports_at_last_close(tables.trades(spark, folder), tables.quotes(spark, folder))


def totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Trading totals by stock, broker and month: alone, in every combination, and overall."""
    return levels.trading_totals_by_level(tables.trades(spark, folder))


def delivery_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When the source delivered trades and quotes, and the loads that ran into a delivery."""
    found = {"broker_trades": tables.trades(spark, folder), "daily_quotes": tables.quotes(spark, folder)}
    return deliveries.source_delivery_bursts(found, tables.run_requests(spark, folder))


def broker_results_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each broker's money, shares carried at their latest close, and fall from its peak, day by day."""
    return equity.broker_equity_curve(tables.trades(spark, folder), tables.quotes(spark, folder))
