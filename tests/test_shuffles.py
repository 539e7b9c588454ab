"""How often the heavier jobs shuffle, aggregate and fold their trades, and how they compile."""

import contextlib
import io
import re
from tradelake import catalog
from tradelake.operators.report import by_stock_day, daily_reports
from tradelake.operators.spread import ROWS_PER_PARTITION, partitions_for
from tradelake.sources import tables


def _plan(df) -> str:
    """The physical plan before it runs, one node a line."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[-1]


def _count(df, node: str) -> int:
    return len(re.findall(rf"[-+:] {node}\b", _plan(df)))


def test_partitions_grow_with_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark.range(10)) == least
    assert partitions_for(spark.range(20 * ROWS_PER_PARTITION)) == 21


def test_landed_reports_shuffle_trades_once(spark, sf):
    report = daily_reports(by_stock_day(tables.trades(spark, sf)), tables.quotes(spark, sf))
    # Trades and quotes, once each.
    assert _count(report, "Exchange") == 2


def test_revisions_price_untouched_positions_once(spark, sf):
    # The P&L stage of both versions no longer ends in a join of two full reports.
    plan = _plan(catalog.report_restatements(spark, sf))
    assert "Union" in plan and "FullOuter" not in plan.split("Union")[0]


def test_average_cost_shuffles_trades_once(spark, sf):
    # Trades by pair; then positions and quotes by stock and day, where the quotes aren't broadcast.
    assert _count(catalog.carried_average_cost_pnl(spark, sf), "Exchange") <= 3


def test_holding_periods_fold_positions_once_and_need_no_quotes(spark, sf):
    job = catalog.broker_holding_periods(spark, sf)
    assert _count(job, "MapInPandas") == 1
    assert "daily_quotes" not in _plan(job)


def test_repeated_trades_are_counted_after_the_shuffle(spark, sf):
    scan_side = _plan(catalog.repeated_trade_rows(spark, sf)).split("Exchange")[-1]
    assert "HashAggregate" not in scan_side


def test_streaks_keep_no_table_of_runs(spark, sf):
    after_windows = _plan(catalog.accumulation_streaks(spark, sf)).split("Window")[0]
    assert "HashAggregate" not in after_windows
