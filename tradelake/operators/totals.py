"""Per stock, broker and day sums of shares and money (the report's first stage).

Money is summed exactly: ``INT * DECIMAL(12,2)`` is ``DECIMAL(23,2)`` and its sum
``DECIMAL(33,2)``, so no cent is lost however many trades a group holds.  The
aggregation is partial-then-final, so a stock that dominates the volume is
combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import rounded_quotient, to_money

TOTALS_KEY = ["stock_id", "broker_id", "trade_date"]

BROKER_TOTALS_COLUMNS = [
    "stock_id",
    "broker_id",
    "trade_date",
    "total_buy",
    "total_cost",
    "total_sell",
    "total_proceeds",
    "net_position",
    "avg_buy_price",
    "avg_sell_price",
]


def trade_sums(trades: DataFrame) -> DataFrame:
    """Exact sums per (stock_id, broker_id, trade_date); codes as stored.

    NULL terms are skipped; a sum over only NULLs is NULL.  ``net_position`` is
    NULL when either side is.
    """
    buy = F.col("buy_qty")
    sell = F.col("sell_qty")
    price = F.col("price")
    return (
        trades.groupBy(*TOTALS_KEY)
        .agg(
            F.sum(buy.cast("bigint")).alias("total_buy"),
            F.sum(buy * price).alias("total_cost"),
            F.sum(sell.cast("bigint")).alias("total_sell"),
            F.sum(sell * price).alias("total_proceeds"),
        )
        .withColumn("net_position", F.col("total_buy") - F.col("total_sell"))
    )


def average_price(money: str, shares: str):
    """Volume-weighted price rounded to cents; 0 where it is undefined."""
    return F.coalesce(to_money(rounded_quotient(F.col(money), F.col(shares))), F.lit(0).cast("decimal(20,2)"))


def broker_totals(trades: DataFrame) -> DataFrame:
    """Shares, money, net position and average prices per stock, broker and day.

    Every trade row counts, repeats included; no quote is needed.
    """
    sums = trade_sums(trades)
    return sums.select(
        "stock_id",
        "broker_id",
        "trade_date",
        F.col("total_buy"),
        to_money(F.col("total_cost")).alias("total_cost"),
        F.col("total_sell"),
        to_money(F.col("total_proceeds")).alias("total_proceeds"),
        F.col("net_position"),
        average_price("total_cost", "total_buy").alias("avg_buy_price"),
        average_price("total_proceeds", "total_sell").alias("avg_sell_price"),
    )
