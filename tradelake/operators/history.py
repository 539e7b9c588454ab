"""Running position, money and average prices per stock and broker.

History is built on the stored daily report.  Daily cost and proceeds are
rebuilt as shares times the report's *rounded* average prices, then summed in a
window per (stock_id, broker_id) ordered by date.  A period history ('yyyy' or
'yyyy-mm') keeps only that period's report rows first, so the totals restart at
the period's start.  Running averages stay unrounded (DOUBLE) and are NULL until
that side has traded.

The window is partitioned by stock and broker; one partition holds at most one
row per trading day of that pair, so its size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import period_start_end
from tradelake.schemas import HISTORY_COLUMNS, RUNNING_MONEY

PAIR = ["stock_id", "broker_id"]


def _running_average(money: Column, shares: Column) -> Column:
    return F.when(shares != 0, money.cast("double") / shares.cast("double"))


def history_inputs(report: DataFrame) -> DataFrame:
    """Daily cost and proceeds rebuilt from shares and rounded average prices."""
    return report.select(
        *PAIR,
        "trade_date",
        "total_buy",
        "total_sell",
        "net_position",
        "close",
        (F.col("total_buy") * F.col("avg_buy_price")).cast(RUNNING_MONEY).alias("cost"),
        (F.col("total_sell") * F.col("avg_sell_price")).cast(RUNNING_MONEY).alias("proceeds"),
    )


def finish_history(cum: DataFrame) -> DataFrame:
    """History rows from running sums: adds the running averages and fixes order and types."""
    return cum.select(
        *PAIR,
        "trade_date",
        F.col("cum_cost").cast(RUNNING_MONEY).alias("cum_cost"),
        "cum_buy",
        F.col("cum_proceeds").cast(RUNNING_MONEY).alias("cum_proceeds"),
        "cum_sell",
        _running_average(F.col("cum_cost"), F.col("cum_buy")).alias("avg_buy_price"),
        _running_average(F.col("cum_proceeds"), F.col("cum_sell")).alias("avg_sell_price"),
        "close",
        "cum_position",
    ).select(*HISTORY_COLUMNS)


def running_history(report: DataFrame) -> DataFrame:
    """Running totals over all given report rows, one output row per input row."""
    return accumulate(history_inputs(report))


def accumulate(daily: DataFrame) -> DataFrame:
    """History rows from each day's shares and money, as ``history_inputs`` gives them."""
    upto = Window.partitionBy(*PAIR).orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        *PAIR,
        "trade_date",
        "close",
        F.sum("cost").over(upto).alias("cum_cost"),
        F.sum("total_buy").over(upto).alias("cum_buy"),
        F.sum("proceeds").over(upto).alias("cum_proceeds"),
        F.sum("total_sell").over(upto).alias("cum_sell"),
        F.sum("net_position").over(upto).alias("cum_position"),
    )
    return finish_history(cum)


def in_period(df: DataFrame, period: str) -> DataFrame:
    """Rows whose date, as ISO text, starts with ``period`` (a closed date range)."""
    first, last = period_start_end(period)
    return df.where(F.col("trade_date").between(F.lit(first), F.lit(last)))


def history_report(report: DataFrame, period: str) -> DataFrame:
    """Running totals within a 'yyyy' or 'yyyy-mm' period, restarting at its start."""
    return running_history(in_period(report, period))


def continue_history(previous: DataFrame, day_report: DataFrame) -> DataFrame:
    """History rows of one new report date, continuing from stored history.

    ``previous`` holds stored history rows for earlier dates; each pair continues
    from its latest one, or starts fresh.  Only pairs with a report row on the
    new date get a row.  Equal to recomputing the whole period.
    """
    state_cols = ["cum_cost", "cum_buy", "cum_proceeds", "cum_sell", "cum_position"]
    latest = previous.groupBy(*PAIR).agg(
        F.max_by(F.struct(*state_cols), "trade_date").alias("last")
    )
    daily = history_inputs(day_report)
    joined = daily.join(latest, PAIR, "left")

    def carried(name: str, daily_col: str) -> Column:
        prior = F.col(f"last.{name}")
        return F.when(prior.isNull(), F.col(daily_col)).otherwise(prior + F.col(daily_col))

    cum = joined.select(
        *PAIR,
        "trade_date",
        "close",
        carried("cum_cost", "cost").alias("cum_cost"),
        carried("cum_buy", "total_buy").alias("cum_buy"),
        carried("cum_proceeds", "proceeds").alias("cum_proceeds"),
        carried("cum_sell", "total_sell").alias("cum_sell"),
        carried("cum_position", "net_position").alias("cum_position"),
    )
    return finish_history(cum)


def export_history(history: DataFrame) -> DataFrame:
    """History in its original layout: original names, float averages and position."""
    return history.select(
        F.col("stock_id").alias("sID"),
        F.col("broker_id").alias("bID"),
        F.col("trade_date").alias("Date"),
        F.col("cum_cost").cast("double").alias("cumsum_cost"),
        F.col("cum_buy").alias("cumsum_buy"),
        F.col("cum_proceeds").cast("double").alias("cumsum_recieve"),
        F.col("cum_sell").alias("cumsum_sell"),
        F.col("avg_buy_price").cast("float").alias("avg_buy_price"),
        F.col("avg_sell_price").cast("float").alias("avg_sell_price"),
        F.col("close").cast("float").alias("close"),
        F.col("cum_position").cast("float").alias("cumsum_storage"),
    )


def latest_positions(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each pair's latest history row on or before ``as_of``."""
    fields = ["cum_position", "cum_buy", "cum_sell", "avg_buy_price", "avg_sell_price", "close"]
    latest = (
        history.where(F.col("trade_date") <= F.lit(as_of))
        .groupBy(*PAIR)
        .agg(F.max("trade_date").alias("as_of"), F.max_by(F.struct(*fields), "trade_date").alias("row"))
    )
    return latest.select(*PAIR, "as_of", *[F.col(f"row.{f}").alias(f) for f in fields])
