"""Data-quality checks on the raw trades and quotes.

Each check is a declarative aggregation or join keyed on the natural grain
(trade row, stock-day, trading day).  Trade-side checks aggregate per key first;
quote-side checks work on one row per stock-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import normalized_broker_code
from tradelake.functions.dates import business_date
from tradelake.operators.quotes import CONFLICT_REASON, QUOTE_KEY, quote_variants, resolve_quotes
from tradelake.operators.spread import partitions_for
from tradelake.operators.totals import trade_sums
from tradelake.schemas import TRADE_COLUMNS, TRADES


def trade_rejection_reason():
    """First broken rule of a trade row, or NULL for a valid row."""
    price, buy, sell = F.col("price"), F.col("buy_qty"), F.col("sell_qty")
    return (
        F.when(price.isNull(), "null_price")
        .when(price <= 0, "nonpositive_price")
        .when(buy.isNull() | sell.isNull(), "null_quantity")
        .when((buy < 0) | (sell < 0), "negative_quantity")
    )


def check_trade_schema(trades: DataFrame) -> DataFrame:
    """The trades with exactly the declared columns and types, or an error."""
    have = {f.name: f.dataType for f in trades.schema}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found {have[f.name].simpleString() if f.name in have else 'nothing'}"
        for f in TRADES
        if have.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError("trades do not match the declared schema: " + "; ".join(problems))
    return trades.select(*TRADE_COLUMNS)


def conform_trades(trades: DataFrame) -> DataFrame:
    """Trade rows that pass every value rule, unchanged (repeats stay repeated)."""
    return check_trade_schema(trades).where(trade_rejection_reason().isNull())


def trade_quality_issues(trades: DataFrame) -> DataFrame:
    """Rejected trade rows with the first rule each breaks."""
    checked = check_trade_schema(trades).withColumn("reason", trade_rejection_reason())
    return checked.where(F.col("reason").isNotNull())


def quote_quality_issues(quotes: DataFrame) -> DataFrame:
    """(stock_id, trade_date, reason, n_rows) for every quote problem found.

    All reasons are counted in the same single aggregation per stock-day.
    """
    hi, lo, close, vol = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    any_null = prices[0].isNull() | prices[1].isNull() | prices[2].isNull() | prices[3].isNull()
    any_set = prices[0].isNotNull() | prices[1].isNotNull() | prices[2].isNotNull() | prices[3].isNotNull()
    per_row = {
        "high_below_low": hi < lo,
        "close_outside_range": (hi >= lo) & ((close < lo) | (close > hi)),
        "missing_prices": (vol > 0) & any_null,
        "prices_without_volume": (vol == 0) & any_set,
    }
    flag_counts = {name: F.count_if(F.coalesce(cond, F.lit(False))) for name, cond in per_row.items()}
    counts = quote_variants(quotes, flag_counts).select(
        *QUOTE_KEY, F.col("n_rows").alias("n"), (~F.col("consistent")).alias("conflict"), *per_row
    )
    reasons = F.array(
        F.struct(F.lit(CONFLICT_REASON).alias("reason"), F.when(F.col("conflict"), F.col("n")).otherwise(0).alias("n_rows")),
        *[F.struct(F.lit(name).alias("reason"), F.col(name).alias("n_rows")) for name in per_row],
    )
    return (
        counts.select(*QUOTE_KEY, F.explode(reasons).alias("r"))
        .select(*QUOTE_KEY, "r.reason", "r.n_rows")
        .where(F.col("n_rows") > 0)
    )


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """Per trading day: rows, distinct rows (NULL equals NULL) and extra copies."""
    # Few rows repeat, so counting them before the shuffle would only hold each file's rows in memory.
    rows = trades.repartition(partitions_for(trades), *TRADE_COLUMNS)
    copies = rows.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("trade_date")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("extra_copies", F.col("n_rows") - F.col("n_distinct"))
    )


def late_trade_rows(trades: DataFrame, cutoff_hour: int = 15) -> DataFrame:
    """Per trading day: rows recorded before its business day began or after it ended."""
    recorded_day = business_date(F.col("recorded_at"), cutoff_hour)
    delay = F.datediff(recorded_day, F.col("trade_date"))
    return trades.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay < 0).alias("early_rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def broker_code_variants(trades: DataFrame) -> DataFrame:
    """Broker codes stored in several spellings (blanks or letter case).

    Rows are first counted per stored spelling, so the second stage only sees one
    row per distinct spelling, however many trades carry it.
    """
    spellings = trades.groupBy("broker_id").agg(F.count(F.lit(1)).alias("rows"))
    code = normalized_broker_code(F.col("broker_id"))
    return (
        spellings.withColumn("broker_code", code)
        .groupBy("broker_code")
        .agg(
            F.array_sort(F.collect_list("broker_id")).alias("variants"),
            F.sum(F.when(F.col("broker_id") != F.col("broker_code"), F.col("rows")).otherwise(0)).alias("odd_rows"),
        )
        .withColumn("n_variants", F.size("variants"))
        .where(F.col("n_variants") >= 2)
        .select("broker_code", "variants", "n_variants", "odd_rows")
    )


def quote_trade_reconciliation(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quoted volume against the shares brokers reported, per stock-day."""
    shares = trades.groupBy(*QUOTE_KEY).agg(
        F.sum(F.col("buy_qty").cast("bigint")).alias("bought"),
        F.sum(F.col("sell_qty").cast("bigint")).alias("sold"),
    )
    volume = resolve_quotes(quotes).select(*QUOTE_KEY, F.col("volume").alias("quote_volume"))
    return shares.join(volume, QUOTE_KEY, "full_outer").select(
        *QUOTE_KEY,
        "quote_volume",
        "bought",
        "sold",
        (F.col("bought") - F.col("quote_volume")).alias("buy_gap"),
        (F.col("sold") - F.col("quote_volume")).alias("sell_gap"),
    )


def off_range_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trade rows priced outside their stock-day's quoted low-high range.

    The check depends only on the price, so trades are first reduced to their
    distinct (stock, day, price) keys (combined map-side), those keys are checked
    against the quoted ranges, and only then are the raw rows matched to the
    few off-range keys.  Raw rows are never shuffled by stock-day, so a stock
    holding a large share of the rows does not land in one task.
    """
    price_key = [*QUOTE_KEY, "price"]
    ranges = (
        resolve_quotes(quotes)
        .where(F.col("low").isNotNull() & F.col("high").isNotNull() & (F.col("high") >= F.col("low")))
        .select(*QUOTE_KEY, "low", "high")
    )
    priced = trades.where(F.col("price").isNotNull())
    off_keys = (
        priced.select(*price_key)
        .distinct()
        .join(ranges, QUOTE_KEY, "inner")
        .where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
    )
    return priced.join(off_keys, price_key, "inner").select(*TRADE_COLUMNS, "low", "high")


def quote_change_check(quotes: DataFrame) -> DataFrame:
    """Quotes whose price change disagrees with close minus the previous close."""
    closes = resolve_quotes(quotes).where(F.col("close").isNotNull())
    by_stock = Window.partitionBy("stock_id").orderBy("trade_date")
    return (
        closes.withColumn("prev_close", F.lag("close").over(by_stock))
        .where(F.col("prev_close").isNotNull())
        .withColumn("expected_change", F.col("close") - F.col("prev_close"))
        .where(~F.col("price_change").eqNullSafe(F.col("expected_change")))
        .select("stock_id", "trade_date", "close", "prev_close", "price_change", "expected_change")
    )


def trading_day_index(days: DataFrame) -> DataFrame:
    """Number the distinct trading days 1, 2, ... in date order.

    The input holds one row per calendar date, so the single ordered window is
    bounded by the calendar, not by the data volume.
    """
    return days.select("trade_date").distinct().withColumn(
        "day_index", F.row_number().over(Window.orderBy("trade_date"))
    )


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """(stock_id, trade_date) trading days inside a stock's quoted span with no quote row."""
    present = quotes.select("stock_id", "trade_date").distinct()
    index = F.broadcast(trading_day_index(present))
    spans = (
        present.join(index, "trade_date")
        .groupBy("stock_id")
        .agg(F.min("day_index").alias("first"), F.max("day_index").alias("last"))
    )
    expected = spans.select("stock_id", F.explode(F.sequence("first", "last")).alias("day_index")).join(
        index, "day_index"
    )
    return expected.join(present, ["stock_id", "trade_date"], "left_anti").select("stock_id", "trade_date")


def report_coverage(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per trading day: broker positions that reach the report and why others do not.

    A position (stock, broker, day) is left out of the daily report when its
    stock-day has no quote, when its quotes conflict, or when its net position is
    NULL.  All positions are classified in one pass after a left join of the
    per-position sums with a per stock-day quote status.
    """
    sums = trade_sums(trades).select(*QUOTE_KEY, "net_position")
    status = quote_variants(quotes).select(*QUOTE_KEY, "consistent")
    joined = sums.join(status, QUOTE_KEY, "left")
    no_quote = F.col("consistent").isNull()
    conflict = F.col("consistent") == F.lit(False)
    null_net = F.col("net_position").isNull()
    return joined.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("consistent") & ~null_net).alias("reported"),
        F.count_if(no_quote).alias("without_quote"),
        F.count_if(conflict).alias("conflicting_quote"),
        F.count_if(F.col("consistent") & null_net).alias("null_net_position"),
    )


def trade_quarantine_summary(trades: DataFrame) -> DataFrame:
    """Per trading day and broken rule: rejected trade rows (repeats counted)."""
    return (
        trade_quality_issues(trades)
        .groupBy("trade_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("stock_id").alias("n_stocks"))
    )
