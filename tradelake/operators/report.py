"""Daily broker profit-and-loss report.

For each stock, broker and day with a trusted quote:

* ``B``/``S`` shares bought/sold, ``C``/``R`` money paid/received, ``N = B - S``.
* Average prices ``C/B`` and ``R/S``, or 0 where undefined.
* Over-bought (``N > 0``): realized P&L is the gross proceeds ``R`` (the cost of
  shares sold is not deducted), the ``N`` shares left are marked to the close at
  the average buy price, and the return is the total over ``C``.
* Over-sold (``N < 0``): realized and total P&L are ``R - C``; the return is over
  ``S`` times the average buy price, and NULL unless that is positive.
* Day trade (``N = 0``): realized and total P&L are ``R - C``, return over ``C``.
* A NULL net position drops the row; division by zero or a NULL close gives NULL.

All classes are computed side by side rather than in three filtered branches and a
union, so the aggregate is evaluated once.  Every figure is formed as a single
exact quotient of decimals and rounded half away from zero at the very end; no
rounded average ever feeds another figure.  Trades are aggregated before they
meet the quotes, so the join sees one row per stock, broker and day.

Average prices need no quote and are worked out before that join, the other figures
after it.  All in one stage, their compiled code is too long for the JVM, which then
interprets it many times slower.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import estimated_quotient, rounded_quotient, to_money
from tradelake.operators.quotes import QUOTE_KEY, resolve_quotes
from tradelake.operators.spread import partitions_for
from tradelake.operators.totals import average_price, trade_sums
from tradelake.schemas import DAILY_REPORT_COLUMNS

# What the figures are the quotients of.
_QUOTIENTS = {
    "unrealized": ("unrealized_num", "cost_den"),
    "total": ("total_num", "cost_den"),
    "return": ("total_num", "return_den"),
}


def _zero() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def _quotients(priced: DataFrame) -> DataFrame:
    """Adds what each figure is the quotient of, and estimates of the quotients."""
    b, s = F.col("total_buy"), F.col("total_sell")
    c, r = F.col("total_cost"), F.col("total_proceeds")
    n, close = F.col("net_position"), F.col("close")

    # Average buy price as an exact fraction cost/shares, 0/1 where undefined.
    average = F.col("average_estimate")
    priced = priced.withColumn("average_estimate", estimated_quotient(c, b)).withColumns(
        {
            "cost_num": F.when(average.isNotNull(), c).otherwise(F.lit(0).cast("decimal(33,2)")),
            "cost_den": F.when(average.isNotNull(), b).otherwise(F.lit(1).cast("bigint")),
            "net_cash": r - c,
        }
    )
    cost_num, cost_den = F.col("cost_num"), F.col("cost_den")
    priced = priced.withColumn("unrealized_num", F.when(n > 0, n * (close * cost_den - cost_num)))
    # The over-sold divisor is S * C/B, of which an estimate has the right sign.
    priced = priced.withColumns(
        {
            "total_num": F.when(n > 0, r * cost_den + F.col("unrealized_num")).otherwise(F.col("net_cash") * cost_den),
            "return_den": F.when(n < 0, F.when(s * average > 0, s * cost_num)).otherwise(cost_den * c),
        }
    )
    return priced.withColumns({f"{name}_estimate": estimated_quotient(*map(F.col, q)) for name, q in _QUOTIENTS.items()})


def _quotient(name: str) -> Column:
    num, den = _QUOTIENTS[name]
    return rounded_quotient(F.col(num), F.col(den), estimate=F.col(f"{name}_estimate"))


def _pnl_columns() -> dict[str, Column]:
    over_bought, net_cash = F.col("net_position") > 0, F.col("net_cash")
    unrealized = F.when(over_bought, _quotient("unrealized")).otherwise(_zero())
    total = F.when(over_bought, _quotient("total")).otherwise(net_cash)
    return {
        "realized_pnl": to_money(F.when(over_bought, F.col("total_proceeds")).otherwise(net_cash)),
        "unrealized_pnl": to_money(unrealized),
        "total_pnl": to_money(total),
        "return_rate": to_money(_quotient("return")),
    }


def price_positions(sums: DataFrame, quotes: DataFrame) -> DataFrame:
    """Attach the trusted open and close to each position with a known net."""
    marks = resolve_quotes(quotes).select(*QUOTE_KEY, "open", "close")
    return sums.where(F.col("net_position").isNotNull()).join(marks, QUOTE_KEY, "inner")


def with_average_prices(sums: DataFrame) -> DataFrame:
    """Per-position sums with the average prices bought and sold at."""
    return sums.withColumns(
        {
            "avg_buy_price": average_price("total_cost", "total_buy"),
            "avg_sell_price": average_price("total_proceeds", "total_sell"),
        }
    )


def report_from_sums(priced: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Report rows from priced per-position sums, with ``carried`` columns last."""
    return report_from_averages(with_average_prices(priced), carried)


def report_from_averages(priced: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The report's last stage, for priced positions that have their average prices."""
    pnl = _pnl_columns()
    out = _quotients(priced).select(
        "stock_id",
        "broker_id",
        "trade_date",
        "open",
        "close",
        "total_buy",
        to_money(F.col("total_cost")).alias("total_cost"),
        "total_sell",
        to_money(F.col("total_proceeds")).alias("total_proceeds"),
        "net_position",
        "avg_buy_price",
        "avg_sell_price",
        *[expr.alias(name) for name, expr in pnl.items()],
        *carried,
    )
    return out.select(*DAILY_REPORT_COLUMNS, *carried)


def by_stock_day(trades: DataFrame) -> DataFrame:
    """The trades brought together by stock and day, for reports of many days.

    Brokers rarely trade a stock at many prices a day, so summing before the shuffle hardly
    shrinks it.  Gathered like this, trades are summed and joined by their quote without another.
    """
    return trades.repartition(partitions_for(trades), *QUOTE_KEY)


def averaged_positions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Priced positions with their average prices, for every date present in both inputs."""
    return price_positions(with_average_prices(trade_sums(trades)), quotes)


def daily_reports(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The report for every date present in both inputs, in one plan."""
    return report_from_averages(averaged_positions(trades, quotes))


def daily_report(trades: DataFrame, quotes: DataFrame, day: dt.date) -> DataFrame:
    """The report for one date; the date filter reaches both Parquet scans."""
    on_day = F.col("trade_date") == F.lit(day)
    return daily_reports(trades.where(on_day), quotes.where(on_day))


def export_daily(report: DataFrame) -> DataFrame:
    """The report in its original 16-column layout: original names, FLOAT money and INT shares.

    FLOAT keeps about seven significant digits, so large money values lose cents;
    the decimal report stays the system of record.
    """
    f, i = "float", "int"
    return report.select(
        F.col("stock_id").alias("sID"),
        F.col("broker_id").alias("bID"),
        F.col("trade_date").alias("Date"),
        F.col("open").cast(f).alias("open"),
        F.col("close").cast(f).alias("close"),
        F.col("total_buy").cast(i).alias("total_buy"),
        F.col("total_cost").cast(f).alias("total_cost"),
        F.col("total_sell").cast(i).alias("total_sell"),
        F.col("total_proceeds").cast(f).alias("total_recieve"),
        F.col("net_position").cast(i).alias("storage"),
        F.col("avg_buy_price").cast(f).alias("avg_buy_price"),
        F.col("avg_sell_price").cast(f).alias("avg_sell_price"),
        F.col("realized_pnl").cast(f).alias("realize_ProfitLoss"),
        F.col("unrealized_pnl").cast(f).alias("unrealize_ProfitLoss"),
        F.col("total_pnl").cast(f).alias("total_ProfitLoss"),
        F.col("return_rate").cast(f).alias("return_rate_%"),
    )
