"""How much a late reload would restate the published daily report.

A day's report was published when both its inputs landed in the raw lake.
Rows the sources recorded after that moment were not part of it.  For every
date landed for both trades and quotes, the report is rebuilt twice -- from
the rows recorded up to each input's landing time, and from all rows -- and
the two versions are compared position by position: rows added, removed and
changed, and the day's total P&L before and after.

Both versions come from one pass over the trades of the landed dates (a join
against a per-date table): the earlier version's sums are conditional sums
of the same aggregation.  A position whose sums and quote no late row touched has
the same report row in both, so only its P&L is worked out, once.  The others go
through the report's P&L stage in both versions and are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.coverage import classify_listing
from tradelake.operators.quotes import QUOTE_KEY, resolve_quotes
from tradelake.operators.report import report_from_sums
from tradelake.operators.spread import partitions_for
from tradelake.schemas import DAILY_REPORT_COLUMNS, QUOTE_COLUMNS, RUNNING_MONEY

REPORT_KEY = ["stock_id", "broker_id", "trade_date"]
_SUMS = ["total_buy", "total_cost", "total_sell", "total_proceeds"]


def landing_times(listing: DataFrame, roots: dict[str, str], trades: str, quotes: str) -> DataFrame:
    """(trade_date, trades_landed_at, quotes_landed_at) for dates landed for both."""
    landed = (
        classify_listing(listing, roots)
        .where("counting")
        .groupBy("dataset", F.col("day").alias("trade_date"))
        .agg(F.max("modified_at").alias("landed_at"))
    )
    t = landed.where(F.col("dataset") == trades).select("trade_date", F.col("landed_at").alias("trades_landed_at"))
    q = landed.where(F.col("dataset") == quotes).select("trade_date", F.col("landed_at").alias("quotes_landed_at"))
    return t.join(q, "trade_date")


def _sums(counted: Column) -> list[Column]:
    """The report's sums over the trades that are ``counted``."""
    buy, sell, price = F.col("buy_qty"), F.col("sell_qty"), F.col("price")
    terms = [buy.cast("bigint"), buy * price, sell.cast("bigint"), sell * price]
    return [F.sum(F.when(counted, term)) for term in terms]


def _marks(quotes: DataFrame, name: str) -> DataFrame:
    """Each stock-day's trusted open and close, as one column."""
    return resolve_quotes(quotes.select(*QUOTE_COLUMNS)).select(*QUOTE_KEY, F.struct("open", "close").alias(name))


def _version(name: str) -> Column:
    """What one version of the report knows of a position."""
    sums = [F.col(f"{name}_{c}").alias(c) for c in _SUMS]
    return F.struct(*sums, F.col(f"{name}_quote").alias("quote"), F.lit(name == "old").alias("is_old"))


def _report(versions: DataFrame) -> DataFrame:
    """Report rows of the positions in ``version``, and whether they are the old ones."""
    rows = versions.select(*REPORT_KEY, "version.*").select("*", (F.col("total_buy") - F.col("total_sell")).alias("net_position"))
    priced = rows.where(F.col("net_position").isNotNull() & F.col("quote").isNotNull())
    return report_from_sums(priced.select("*", "quote.*"), carried=("is_old",))


def report_revisions(
    trades: DataFrame, quotes: DataFrame, listing: DataFrame, roots: dict[str, str],
    trades_dataset: str = "broker_trades", quotes_dataset: str = "daily_quotes",
) -> DataFrame:
    """Per landed date: report rows before and after late rows, and what changed."""
    # One row per calendar date at most.
    landed = F.broadcast(landing_times(listing, roots, trades_dataset, quotes_dataset))
    t = trades.join(landed, "trade_date")
    q = quotes.join(landed, "trade_date")
    # A version without rows of a position has NULL sums, which the report drops like an
    # absent position.  Trades meet by stock and day, where their quotes join them.
    old = _sums(F.col("recorded_at") <= F.col("trades_landed_at"))
    new = _sums(F.lit(True))
    sums = t.repartition(partitions_for(trades), *QUOTE_KEY).groupBy(*REPORT_KEY).agg(
        *[total.alias(f"old_{c}") for c, total in zip(_SUMS, old)],
        *[total.alias(f"new_{c}") for c, total in zip(_SUMS, new)],
    )
    marks = _marks(q.where(F.col("recorded_at") <= F.col("quotes_landed_at")), "old_quote").join(
        _marks(q, "new_quote"), QUOTE_KEY, "full_outer"
    )
    positions = sums.join(marks, QUOTE_KEY)
    same = F.lit(True)
    for c in [*_SUMS, "quote"]:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))

    untouched = _report(positions.where(same).select(*REPORT_KEY, _version("new").alias("version"))).select(
        "trade_date",
        F.lit(True).alias("in_old"),
        F.lit(True).alias("in_new"),
        F.lit(False).alias("differs"),
        F.col("total_pnl").alias("old_pnl"),
        F.col("total_pnl").alias("new_pnl"),
    )
    both = F.explode(F.array(_version("old"), _version("new"))).alias("version")
    row = F.struct(*[c for c in DAILY_REPORT_COLUMNS if c not in REPORT_KEY])
    touched = (
        _report(positions.where(~same).select(*REPORT_KEY, both))
        .groupBy(*REPORT_KEY)
        .agg(F.max(F.when(F.col("is_old"), row)).alias("old"), F.max(F.when(~F.col("is_old"), row)).alias("new"))
        .select(
            "trade_date",
            F.col("old").isNotNull().alias("in_old"),
            F.col("new").isNotNull().alias("in_new"),
            (~F.col("old").eqNullSafe(F.col("new"))).alias("differs"),
            F.col("old.total_pnl").alias("old_pnl"),
            F.col("new.total_pnl").alias("new_pnl"),
        )
    )
    return untouched.unionByName(touched).groupBy("trade_date").agg(
        F.count_if("in_old").alias("rows_before"),
        F.count_if("in_new").alias("rows_after"),
        F.count_if(~F.col("in_old")).alias("added"),
        F.count_if(~F.col("in_new")).alias("removed"),
        F.count_if(F.col("in_old") & F.col("in_new") & F.col("differs")).alias("changed"),
        F.sum("old_pnl").cast(RUNNING_MONEY).alias("pnl_before"),
        F.sum("new_pnl").cast(RUNNING_MONEY).alias("pnl_after"),
    )
