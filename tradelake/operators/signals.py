"""What prices did after brokers bought: forward returns, a main-force strategy, overnight flips.

Days are counted in trading days.  Looking ahead or back a fixed number of days is a window
over one stock's (or one stock and broker's) days, so it is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.quality import trading_day_index
from tradelake.operators.quotes import resolve_quotes
from tradelake.operators.rankings import STOCK_DAY, main_force_net


def _known_days(df: DataFrame) -> DataFrame:
    """Its trading days, numbered; one row per date, so small enough to broadcast."""
    return F.broadcast(trading_day_index(df.where(F.col("trade_date").isNotNull())))


def _on_day(value: str, partition: list[str], offset: int) -> Column:
    """``value`` on the day ``offset`` trading days later; NULL if that day has no row."""
    window = Window.partitionBy(*partition).orderBy("day_index").rangeBetween(offset, offset)
    return F.max(value).over(window)


def _gain(end: Column, start: Column) -> Column:
    """Relative change between two prices; NULL unless both are above 0."""
    return F.when((end > 0) & (start > 0), end.cast("double") / start.cast("double") - 1)


def forward_returns(quotes: DataFrame, horizon: int) -> DataFrame:
    """(stock_id, trade_date, forward_return): close to close, ``horizon`` trading days ahead."""
    days = resolve_quotes(quotes).join(_known_days(quotes), "trade_date")
    later = days.withColumn("later", _on_day("close", ["stock_id"], horizon))
    found = later.select(*STOCK_DAY, _gain(F.col("later"), F.col("close")).alias("forward_return"))
    return found.where(F.col("forward_return").isNotNull())


def broker_signal_returns(totals: DataFrame, quotes: DataFrame, horizon: int = 5) -> DataFrame:
    """Per broker, how the stocks it net-bought moved afterwards, and the market with them."""
    returns = forward_returns(quotes, horizon)
    market = returns.groupBy("trade_date").agg(F.avg("forward_return").alias("market_return"))
    signals = totals.where(F.col("net_position") > 0).select("broker_id", *STOCK_DAY)
    followed = signals.join(returns, STOCK_DAY).join(F.broadcast(market), "trade_date")
    return followed.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.count_if(F.col("forward_return") > 0).alias("n_up"),
        F.avg("forward_return").alias("avg_return"),
        F.avg("market_return").alias("avg_market_return"),
    )


def best_brokers_backtest(totals: DataFrame, quotes: DataFrame, horizon: int = 5, n: int = 10, min_signals: int = 30) -> DataFrame:
    """Each month, the ``n`` brokers with the best record so far, and what their purchases then earned.

    A purchase enters a broker's record once its return is known before the month begins, so
    no pick depends on later prices.  Purchases are summed per broker and day first; what is
    added up month by month is bounded by brokers times months.
    """
    days = _known_days(quotes)
    month = F.date_format("trade_date", "yyyy-MM")
    months = days.groupBy(month.alias("month")).agg(F.min("day_index").alias("first_index"))
    returns = forward_returns(quotes, horizon)
    market = returns.groupBy("trade_date").agg(F.avg("forward_return").alias("market_return"))
    bought = totals.where(F.col("net_position") > 0).select("broker_id", *STOCK_DAY).join(returns, STOCK_DAY)
    daily = bought.groupBy("broker_id", "trade_date").agg(F.count(F.lit(1)).alias("n"), F.sum("forward_return").alias("gain"))
    daily = daily.join(F.broadcast(market), "trade_date").join(days, "trade_date")
    daily = daily.withColumn("month", month).withColumn("market_gain", F.col("n") * F.col("market_return"))
    totals_of = {c: F.sum(c) for c in ("n", "gain", "market_gain")}
    monthly = daily.groupBy("broker_id", "month").agg(*[total.alias(c) for c, total in totals_of.items()])

    # A day's purchases count in every month that begins after their returns are known.
    known = F.col("day_index") + horizon < F.col("first_index")
    past = daily.drop("month").join(F.broadcast(months), known).groupBy("month", "broker_id")
    record = past.agg(totals_of["n"].alias("past_signals"), (F.sum(F.col("gain") - F.col("market_gain")) / F.sum("n")).alias("past_excess"))
    best = Window.partitionBy("month").orderBy(F.round("past_excess", 9).desc(), "broker_id")
    picks = record.where(F.col("past_signals") >= min_signals).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return picks.join(monthly, ["month", "broker_id"], "left").select(
        "month",
        "rank",
        "broker_id",
        "past_signals",
        "past_excess",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_signals"),
        (F.col("gain") / F.col("n")).alias("avg_return"),
        (F.col("market_gain") / F.col("n")).alias("avg_market_return"),
    )


def main_force_backtest(totals: DataFrame, quotes: DataFrame, n: int = 10, hold: int = 5) -> DataFrame:
    """Returns of buying, after each day, the ``n`` stocks the main force accumulated most.

    A stock is bought at the next trading day's open and sold at the close of the
    ``hold``-th trading day.  Days too near the end to be sold again have no row.
    """
    days = _known_days(quotes)
    signal_days = days.select("trade_date", (F.col("day_index") + hold).alias("exit_index"))
    exits = days.select(F.col("day_index").alias("exit_index"))
    signal_days = F.broadcast(signal_days.join(exits, "exit_index", "left_semi"))

    prices = resolve_quotes(quotes).join(days, "trade_date")
    sold = prices.select(
        "stock_id",
        F.col("day_index").alias("exit_index"),
        _gain(F.col("close"), _on_day("open", ["stock_id"], 1 - hold)).alias("trade_return"),
    )
    returns = sold.where(F.col("trade_return").isNotNull()).join(signal_days, "exit_index")
    returns = returns.select(*STOCK_DAY, "trade_return")
    market = returns.groupBy("trade_date").agg(F.avg("trade_return").alias("market_return"))

    rank = F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("main_force_net"), F.asc("stock_id")))
    wanted = main_force_net(totals).where(F.col("main_force_net") > 0).join(signal_days, "trade_date", "left_semi")
    picks = wanted.withColumn("rank", rank).where(F.col("rank") <= n).select(*STOCK_DAY)
    traded = picks.join(returns, STOCK_DAY, "left").groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_picks"),
        F.count("trade_return").cast("int").alias("n_priced"),
        F.avg("trade_return").alias("avg_return"),
    )
    return traded.join(market, "trade_date", "left")


def overnight_flip_pressure(sums: DataFrame, trades: DataFrame) -> DataFrame:
    """Per stock-day, shares just net-bought that brokers will likely sell the next day.

    A broker's flip rate is the share of its earlier net purchases, in any stock, that it
    net-sold again on the next trading day.  It is summed per broker and day first, so its
    running total reads one row per broker and day however much a broker trades.
    """
    days = _known_days(trades)
    moves = sums.select("broker_id", *STOCK_DAY, "net_position").join(days, "trade_date")
    following = _on_day("net_position", ["stock_id", "broker_id"], 1)
    net = F.col("net_position")
    buys = moves.withColumn("following", following).where(net > 0)
    buys = buys.withColumn(
        "flipped", F.when(F.col("following") < 0, F.least(net, -F.col("following"))).otherwise(F.lit(0).cast("bigint"))
    )
    before = Window.partitionBy("broker_id").orderBy("day_index").rowsBetween(Window.unboundedPreceding, -1)
    rates = (
        buys.groupBy("broker_id", "day_index")
        .agg(F.sum("flipped").alias("flipped"), F.sum("net_position").alias("bought"))
        .select(
            F.col("broker_id").alias("broker"),
            F.col("day_index").alias("day"),
            F.coalesce(F.sum("flipped").over(before) / F.sum("bought").over(before), F.lit(0.0)).alias("rate"),
        )
    )
    rated = buys.join(rates, F.col("broker_id").eqNullSafe(F.col("broker")) & (F.col("day_index") == F.col("day")))
    last_day = F.broadcast(days.agg(F.max("day_index").alias("day_index")).withColumn("last", F.lit(True)))
    per_stock = rated.groupBy(*STOCK_DAY, "day_index").agg(
        F.sum("net_position").alias("bought"),
        F.sum(net * F.col("rate")).alias("expected_flip"),
        F.sum("flipped").alias("flipped"),
    )
    return per_stock.join(last_day, "day_index", "left").select(
        *STOCK_DAY, "bought", "expected_flip", F.when(F.col("last").isNull(), F.col("flipped")).alias("actual_flip")
    )
