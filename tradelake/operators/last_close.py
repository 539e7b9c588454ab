"""The broker report marked to each stock's last known close.

The daily report leaves out positions without a trusted quote.  Here each position is marked to
the stock's latest close on or before its day, with the age of that close beside it.

The last close is looked up once per stock and day, not per position: days with trades and days
with quotes are merged, and a window over a stock's days carries the close forward.  Such a window
is bounded by the calendar, and positions then find their close by a plain equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.quotes import QUOTE_KEY, resolve_quotes
from tradelake.operators.report import report_from_sums
from tradelake.operators.totals import trade_sums
from tradelake.schemas import DAILY_REPORT_COLUMNS

CLOSE_FACTS = ("close_date", "close_age_days")


def last_closes(stock_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each given stock and day: its own open, and the latest close up to then with its date.

    Stock-days with conflicting quotes count as having none, and so do quotes without a close.
    """
    wanted = stock_days.select(*QUOTE_KEY, F.lit(None).cast("decimal(12,2)").alias("open"), F.lit(None).cast("decimal(12,2)").alias("close"))
    quoted = resolve_quotes(quotes).select(*QUOTE_KEY, "open", "close")
    tagged = wanted.withColumn("wanted", F.lit(True)).unionByName(quoted.withColumn("wanted", F.lit(False)))
    days = tagged.groupBy(*QUOTE_KEY).agg(F.max("open").alias("open"), F.max("close").alias("close"), F.max("wanted").alias("wanted"))
    upto = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("close").isNotNull(), F.struct("close", "trade_date"))
    carried = days.withColumn("last", F.last(known, ignorenulls=True).over(upto)).where("wanted")
    return carried.select(*QUOTE_KEY, "open", F.col("last.close").alias("close"), F.col("last.trade_date").alias("close_date"))


def reports_at_last_close(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The report of every day with all positions, quoted or not.

    ``close_age_days`` is 0 where the day has a close of its own; such rows equal the daily
    report's.  A stock that was never quoted before has no close, which leaves NULL what
    depends on it.
    """
    marks = last_closes(trades.select(*QUOTE_KEY).distinct(), quotes)
    age = F.date_diff("trade_date", "close_date")
    priced = trade_sums(trades).where(F.col("net_position").isNotNull()).join(marks, QUOTE_KEY)
    report = report_from_sums(priced.withColumn("close_age_days", age), CLOSE_FACTS)
    at = DAILY_REPORT_COLUMNS.index("close") + 1
    return report.select(*DAILY_REPORT_COLUMNS[:at], *CLOSE_FACTS, *DAILY_REPORT_COLUMNS[at:])
