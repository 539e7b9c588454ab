"""Each broker's result day by day: its money, the shares it carries, and the fall from its peak.

Brokers start with no shares and no money.  What a broker holds changes only on days it trades a
stock, but its value changes with every close.  So each change of a position is joined once to the
stock's row of closes, an array with one entry per trading day, and spread over the days it lasts.
These values are summed per broker and day before they are shuffled: what travels grows with
brokers times days, not with positions times days.

Windows run over the days of one position or of one broker, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.last_close import last_closes
from tradelake.schemas import RUNNING_MONEY

EQUITY_SCHEMA = (
    "broker_id string, trade_date date, cash decimal(38,2), holdings_value decimal(38,2), "
    "equity decimal(38,2), drawdown decimal(38,2)"
)


def _closes_by_stock(trades: DataFrame, quotes: DataFrame, days: list) -> DataFrame:
    """For each traded stock, its latest close on or before each of ``days``; 0 where it has none."""
    every_day = trades.select("stock_id").distinct().select("stock_id", F.explode(F.lit(days)).alias("trade_date"))
    close = F.coalesce("close", F.lit(0).cast("decimal(12,2)"))
    per_day = last_closes(every_day, quotes).groupBy("stock_id").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", close.alias("close")))).alias("days")
    )
    return per_day.select("stock_id", F.col("days.close").alias("closes"))


def broker_equity_curve(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per broker and trading day, from its first trade to the last trading day of all.

    ``cash`` is money received less money paid so far, ``holdings_value`` all shares carried at
    their stocks' latest closes (shares owed count negative), ``equity`` their sum, and
    ``drawdown`` the fall from the highest equity so far, or from 0.  Trades without a price
    don't count, a missing quantity counts as 0, and a stock without any close yet is worth 0.
    Later trades and quotes never change a row.
    """
    # Distinct dates, which the calendar bounds.
    days = sorted(r[0] for r in trades.select("trade_date").distinct().collect())
    if not days:
        return trades.sparkSession.createDataFrame([], EQUITY_SCHEMA)
    numbered = trades.sparkSession.createDataFrame(list(enumerate(days)), "day int, trade_date date")

    sold = F.coalesce("sell_qty", F.lit(0)).cast("long") - F.coalesce("buy_qty", F.lit(0)).cast("long")
    priced = trades.where(F.col("price").isNotNull()).select("stock_id", "broker_id", "trade_date", "price", sold.alias("sold"))
    moves = priced.groupBy("stock_id", "broker_id", "trade_date").agg(
        F.sum("sold").alias("sold"), F.sum(F.col("sold") * F.col("price")).cast(RUNNING_MONEY).alias("cash")
    )
    pair = Window.partitionBy("stock_id", "broker_id").orderBy("day")
    held = moves.join(F.broadcast(numbered), "trade_date").select(
        "stock_id",
        "broker_id",
        "day",
        "cash",
        (-F.sum("sold").over(pair)).alias("position"),
        F.lead("day", 1, len(days)).over(pair).alias("until"),
    )
    lasting = F.slice("closes", F.col("day") + 1, F.col("until") - F.col("day"))
    spread = held.join(_closes_by_stock(trades, quotes, days), "stock_id").select(
        "broker_id", "day", "cash", "position", F.posexplode(lasting).alias("later", "close")
    )
    per_day = spread.groupBy("broker_id", (F.col("day") + F.col("later")).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("cash"))), F.lit(0)).alias("cash"),
        F.sum(F.col("position") * F.col("close")).cast(RUNNING_MONEY).alias("holdings_value"),
    )
    so_far = Window.partitionBy("broker_id").orderBy("day")
    cash = F.sum("cash").over(so_far).cast(RUNNING_MONEY)
    curve = per_day.withColumn("cash", cash).withColumn("equity", (F.col("cash") + F.col("holdings_value")).cast(RUNNING_MONEY))
    peak = F.greatest(F.max("equity").over(so_far), F.lit(0))
    return curve.withColumn("drawdown", (peak - F.col("equity")).cast(RUNNING_MONEY)).join(F.broadcast(numbered), "day").select(
        "broker_id", "trade_date", "cash", "holdings_value", "equity", "drawdown"
    )
