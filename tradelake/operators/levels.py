"""Trading totals at every level of stock, broker and month, with exact distinct counts.

Trades are read once and reduced to a row per stock, broker and month.  Each coarser level is
then added up from finer ones.  Distinct counts need no second look at the trades: a level with
stocks in its key has one row per stock, so counting its rows counts the stocks of the level
above, and likewise for brokers.  Days are bits of one number per month, which merge by OR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.session import shared_dir

LEVEL_KEYS = ("stock_id", "broker_id", "month")
SUMS = ("bought", "sold", "bought_value", "sold_value")
COUNTS = ("n_days", "n_stocks", "n_brokers")


def _monthly_positions(trades: DataFrame) -> DataFrame:
    """Sums and days, as bits of ``days``, per stock, broker and month."""
    buy, sell, price = F.col("buy_qty").cast("bigint"), F.col("sell_qty").cast("bigint"), F.col("price")

    def total(value: Column, kind: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return trades.groupBy("stock_id", "broker_id", F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        total(buy, "bigint").alias("bought"),
        total(sell, "bigint").alias("sold"),
        total(F.col("buy_qty") * price, "decimal(38,2)").alias("bought_value"),
        total(F.col("sell_qty") * price, "decimal(38,2)").alias("sold_value"),
        F.bit_or(F.expr("shiftleft(1, day(trade_date) - 1)")).alias("days"),
    )


def _added(df: DataFrame, keys: list[str], **more: Column) -> DataFrame:
    # Grouping by a constant gives an empty table no row.
    by = [F.col(k) for k in keys] or [F.lit(0).alias("all")]
    kinds = dict(df.dtypes)
    sums = [F.sum(c).cast(kinds[c]).alias(c) for c in SUMS]
    return df.groupBy(*by).agg(*sums, *[column.alias(name) for name, column in more.items()])


def trading_totals_by_level(trades: DataFrame) -> DataFrame:
    """Totals by stock, broker and month: each alone, in every combination, and overall.

    A key that a level isn't split by is NULL.  ``n_days``, ``n_stocks`` and ``n_brokers`` count
    the distinct ones behind a row.  Every trade row counts, repeats included.
    """
    shared_dir(trades.sparkSession)
    each = _monthly_positions(trades).checkpoint(eager=True)
    s, b, m = LEVEL_KEYS
    rows, one, days = F.count(F.lit(1)), F.lit(1).cast("bigint"), F.bit_count("days").cast("bigint")

    by_sm = _added(each, [s, m], days=F.bit_or("days"), n_brokers=rows)
    by_bm = _added(each, [b, m], days=F.bit_or("days"), n_stocks=rows)
    by_sb = _added(each, [s, b], n_days=F.sum(days))
    by_s = _added(by_sm, [s], n_days=F.sum(days)).join(by_sb.groupBy(s).agg(rows.alias("n_brokers")), s)
    by_b = _added(by_bm, [b], n_days=F.sum(days)).join(by_sb.groupBy(b).agg(rows.alias("n_stocks")), b)
    by_m = _added(by_sm, [m], days=F.bit_or("days"), n_stocks=rows).join(by_bm.groupBy(m).agg(rows.alias("n_brokers")), m)
    # The last level takes its days from months, its stocks and brokers from their own levels.
    parts = by_m.select(*SUMS, days.alias("n_days"), F.lit(0).alias("n_stocks"), F.lit(0).alias("n_brokers"))
    none = [F.lit(0).cast(kind).alias(c) for c, kind in by_m.select(*SUMS).dtypes]
    parts = parts.union(by_s.select(*none, F.lit(0), F.lit(1), F.lit(0))).union(by_b.select(*none, F.lit(0), F.lit(0), F.lit(1)))
    overall = _added(parts, [], **{c: F.sum(c) for c in COUNTS})

    def level(df: DataFrame, keys: list[str], **known: Column) -> DataFrame:
        split = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in LEVEL_KEYS]
        counts = [known.get(c, F.col(c) if c in df.columns else one).cast("bigint").alias(c) for c in COUNTS]
        return df.select(*split, *SUMS, *counts)

    found = level(each, [s, b, m], n_days=days)
    for df, keys in ((by_sm, [s, m]), (by_bm, [b, m]), (by_m, [m])):
        found = found.union(level(df, keys, n_days=days))
    for df, keys in ((by_sb, [s, b]), (by_s, [s]), (by_b, [b]), (overall, [])):
        found = found.union(level(df, keys))
    return found
