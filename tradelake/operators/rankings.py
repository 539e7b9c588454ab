"""Who bought, who sold, and who made money: per-day broker rankings and flows.

Rankings rank brokers inside one stock-day (or one day).  After the per-broker
aggregation such a group holds at most one row per broker, so every window here
is bounded by the number of brokers, however much one stock trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import month_of
from tradelake.operators.quality import trading_day_index
from tradelake.operators.quotes import QUOTE_KEY, resolve_quotes

STOCK_DAY = ["stock_id", "trade_date"]
TOP_BROKERS = 15


def top_net_buyers(totals: DataFrame, n: int = TOP_BROKERS) -> DataFrame:
    """Per stock-day, the ``n`` brokers with the largest positive net position."""
    ranked = totals.where(F.col("net_position") > 0).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*STOCK_DAY).orderBy(F.desc("net_position"), F.asc("broker_id"))),
    )
    return ranked.where(F.col("rank") <= n).select(*STOCK_DAY, "rank", "broker_id", "net_position", "avg_buy_price")


def top_net_sellers(totals: DataFrame, n: int = TOP_BROKERS) -> DataFrame:
    """Per stock-day, the ``n`` brokers with the most negative net position."""
    ranked = totals.where(F.col("net_position") < 0).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*STOCK_DAY).orderBy(F.asc("net_position"), F.asc("broker_id"))),
    )
    return ranked.where(F.col("rank") <= n).select(*STOCK_DAY, "rank", "broker_id", "net_position", "avg_sell_price")


def main_force_net(totals: DataFrame, n: int = TOP_BROKERS) -> DataFrame:
    """Net shares of the top ``n`` net buyers against the top ``n`` net sellers.

    Ordered by net position descending, the buyers come first, so their row
    number is their rank among buyers; ascending, the sellers come first.  Both
    windows share the stock-day partitioning, and so does the final fold, so the
    job shuffles the broker totals once.
    """
    day = Window.partitionBy(*STOCK_DAY)
    buy_rank = F.row_number().over(day.orderBy(F.desc_nulls_last("net_position"), F.asc("broker_id")))
    sell_rank = F.row_number().over(day.orderBy(F.asc_nulls_last("net_position"), F.asc("broker_id")))
    ranked = totals.select(*STOCK_DAY, "net_position", buy_rank.alias("buy_rank"), sell_rank.alias("sell_rank"))
    net = F.col("net_position")
    agg = ranked.groupBy(*STOCK_DAY).agg(
        F.coalesce(F.sum(F.when((net > 0) & (F.col("buy_rank") <= n), net)), F.lit(0).cast("bigint")).alias(
            "top_buy_shares"
        ),
        F.coalesce(F.sum(F.when((net < 0) & (F.col("sell_rank") <= n), net)), F.lit(0).cast("bigint")).alias(
            "top_sell_shares"
        ),
        F.count_if(net > 0).alias("n_net_buyers"),
        F.count_if(net < 0).alias("n_net_sellers"),
    )
    return agg.select(
        *STOCK_DAY,
        "top_buy_shares",
        "top_sell_shares",
        (F.col("top_buy_shares") + F.col("top_sell_shares")).alias("main_force_net"),
        "n_net_buyers",
        "n_net_sellers",
    )


def broker_concentration(totals: DataFrame, top: int = 5) -> DataFrame:
    """Share of the top ``top`` brokers and the Herfindahl index of gross shares."""
    gross = F.coalesce(F.col("total_buy"), F.lit(0)) + F.coalesce(F.col("total_sell"), F.lit(0))
    ranked = totals.select(*STOCK_DAY, "broker_id", gross.alias("gross")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*STOCK_DAY).orderBy(F.desc("gross"), F.asc("broker_id")))
    )
    day_total = Window.partitionBy(*STOCK_DAY)
    shares = ranked.withColumn("gross_shares", F.sum("gross").over(day_total))
    share = F.col("gross").cast("double") / F.col("gross_shares").cast("double")
    agg = shares.groupBy(*STOCK_DAY).agg(
        F.first("gross_shares").alias("gross_shares"),
        F.count(F.lit(1)).alias("n_brokers"),
        F.sum(F.when(F.col("rank") <= top, F.col("gross"))).alias("top_gross"),
        F.sum(F.when(F.col("gross_shares") != 0, share * share)).alias("hhi"),
    )
    defined = F.col("gross_shares") != 0
    return agg.select(
        *STOCK_DAY,
        "gross_shares",
        "n_brokers",
        F.when(defined, F.col("top_gross").cast("double") / F.col("gross_shares").cast("double")).alias("top5_share"),
        F.when(defined, F.col("hhi")).alias("hhi"),
    )


def broker_money_flow(totals: DataFrame) -> DataFrame:
    """Per broker and day: money paid, received and the net flow across stocks."""
    zero = F.lit(0).cast("decimal(38,2)")
    agg = totals.groupBy("broker_id", "trade_date").agg(
        F.coalesce(F.sum("total_cost").cast("decimal(38,2)"), zero).alias("bought_value"),
        F.coalesce(F.sum("total_proceeds").cast("decimal(38,2)"), zero).alias("sold_value"),
        # Totals hold one row per stock, broker and day, so rows are distinct stocks.
        F.count(F.lit(1)).alias("n_stocks"),
    )
    return agg.select(
        "broker_id",
        "trade_date",
        "bought_value",
        "sold_value",
        (F.col("bought_value") - F.col("sold_value")).cast("decimal(38,2)").alias("net_flow"),
        "n_stocks",
    )


def volume_at_price(trades: DataFrame) -> DataFrame:
    """Per stock, day and price: shares bought and sold, brokers and rows.

    Counted per broker first, so the distinct-broker count needs no second pass
    over the raw rows.
    """
    key = [*STOCK_DAY, "price"]
    per_broker = (
        trades.where(F.col("price").isNotNull())
        .groupBy(*key, "broker_id")
        .agg(
            F.sum(F.col("buy_qty").cast("bigint")).alias("bought"),
            F.sum(F.col("sell_qty").cast("bigint")).alias("sold"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return per_broker.groupBy(*key).agg(
        F.coalesce(F.sum("bought"), zero).alias("bought"),
        F.coalesce(F.sum("sold"), zero).alias("sold"),
        F.count(F.lit(1)).alias("n_brokers"),
        F.sum("n_rows").alias("n_rows"),
    )


def net_buy_streaks(totals: DataFrame, trading_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive trading days on which a pair was a net buyer.

    Trading days are numbered once; a run ends where the pair's next net-buy day has
    not the next number.  Its figures are differences of running ones, so one sort by pair
    and day does it all and no table of runs is held in memory.
    """
    index = F.broadcast(trading_day_index(trading_days))
    buys = totals.where(F.col("net_position") > 0).select("stock_id", "broker_id", "trade_date", "net_position")
    pair = Window.partitionBy("stock_id", "broker_id").orderBy("day_index")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.col("day_index")
    days = buys.join(index, "trade_date").select(
        "*",
        F.coalesce(day - F.lag(day).over(pair) > 1, F.lit(True)).alias("starts"),
        F.coalesce(F.lead(day).over(pair) - day > 1, F.lit(True)).alias("ends"),
        F.sum("net_position").over(so_far).alias("running"),
    )

    def at_start(value):
        return F.last(F.when(F.col("starts"), value), ignorenulls=True).over(so_far)

    runs = days.select(
        "stock_id",
        "broker_id",
        at_start(F.col("trade_date")).alias("start_date"),
        F.col("trade_date").alias("end_date"),
        (day - at_start(day) + 1).cast("int").alias("n_days"),
        (F.col("running") - at_start(F.col("running") - F.col("net_position"))).alias("shares"),
        "ends",
    )
    return runs.where(F.col("ends") & (F.col("n_days") >= min_days)).drop("ends")


def broker_pnl_leaderboard(report: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` brokers with the highest total P&L across stocks."""
    per_broker = (
        report.where(F.col("total_pnl").isNotNull())
        .groupBy("trade_date", "broker_id")
        .agg(F.sum("total_pnl").cast("decimal(38,2)").alias("total_pnl"), F.count(F.lit(1)).alias("n_stocks"))
    )
    ranked = per_broker.withColumn(
        "rank", F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("total_pnl"), F.asc("broker_id")))
    )
    return ranked.where(F.col("rank") <= n).select("trade_date", "rank", "broker_id", "total_pnl", "n_stocks")


def broker_monthly_pnl(report: DataFrame) -> DataFrame:
    """Per broker and month: summed P&L, active days, stocks and report rows."""
    # Summed per stock first, with the days of the month as bits, so that distinct days and
    # stocks need no copies of the report's rows.
    per_stock = (
        report.withColumn("month", month_of(F.col("trade_date")))
        .groupBy("broker_id", "month", "stock_id")
        .agg(
            F.sum("realized_pnl").alias("realized_pnl"),
            F.sum("total_pnl").alias("total_pnl"),
            F.bit_or(F.expr("shiftleft(1L, day(trade_date))")).alias("days"),
            F.count(F.lit(1)).alias("report_rows"),
        )
    )
    return per_stock.groupBy("broker_id", "month").agg(
        F.sum("realized_pnl").cast("decimal(38,2)").alias("realized_pnl"),
        F.sum("total_pnl").cast("decimal(38,2)").alias("total_pnl"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("days_active"),
        F.count("stock_id").alias("stocks_traded"),
        F.sum("report_rows").alias("report_rows"),
    )


def broker_win_rate(report: DataFrame) -> DataFrame:
    """Per broker: how often a stock-day ended with a profit."""
    scored = report.where(F.col("total_pnl").isNotNull())
    agg = scored.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("total_pnl") > 0).alias("n_wins"),
        F.count_if(F.col("total_pnl") < 0).alias("n_losses"),
    )
    return agg.withColumn("win_rate", F.col("n_wins").cast("double") / F.col("n_rows").cast("double"))


def stock_daily_summary(report: DataFrame) -> DataFrame:
    """Per stock-day: brokers by position class, with summed volume and P&L."""
    net = F.col("net_position")
    return report.groupBy(*STOCK_DAY).agg(
        F.count(F.lit(1)).alias("n_brokers"),
        F.count_if(net > 0).alias("n_over_bought"),
        F.count_if(net < 0).alias("n_over_sold"),
        F.count_if(net == 0).alias("n_day_trade"),
        F.sum("total_buy").alias("total_buy"),
        F.sum("total_sell").alias("total_sell"),
        F.sum("realized_pnl").cast("decimal(38,2)").alias("realized_pnl"),
        F.sum("total_pnl").cast("decimal(38,2)").alias("total_pnl"),
    )


def stock_monthly_ohlc(quotes: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and turnover per stock."""
    q = resolve_quotes(quotes).withColumn("month", month_of(F.col("trade_date")))
    day = F.col("trade_date")
    return q.groupBy("stock_id", "month").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), day)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), day)).alias("close"),
        F.sum(F.col("volume").cast("bigint")).alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count_if(F.col("volume") > 0).alias("trading_days"),
    )


def market_vwap(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per stock-day: brokers' volume-weighted buy price against the quoted close."""
    buying = (F.col("buy_qty") > 0) & F.col("price").isNotNull()
    sums = trades.groupBy(*STOCK_DAY).agg(
        F.coalesce(F.sum(F.when(buying, F.col("buy_qty").cast("bigint"))), F.lit(0).cast("bigint")).alias("bought"),
        F.sum(F.when(buying, F.col("buy_qty") * F.col("price"))).alias("bought_value"),
    )
    closes = resolve_quotes(quotes).select(*QUOTE_KEY, "close")
    vwap = F.when(F.col("bought") != 0, F.col("bought_value").cast("double") / F.col("bought").cast("double"))
    out = sums.join(closes, QUOTE_KEY, "left").select(*STOCK_DAY, "bought", vwap.alias("vwap"), "close")
    premium = F.when(F.col("close") != 0, F.col("vwap") / F.col("close").cast("double") - 1)
    return out.withColumn("premium", premium)
