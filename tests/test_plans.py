"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from tradelake import catalog
from tradelake.operators import history
from tradelake.operators.report import daily_report
from tradelake.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_one_day_report_prunes_both_scans_and_stays_in_the_jvm(spark, sf):
    plan = _plan(daily_report(tables.trades(spark, sf), tables.quotes(spark, sf), catalog.REPORT_DATE))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert len(pushed) == 2
    assert all("EqualTo(trade_date,2020-10-30)" in p for p in pushed)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = re.findall(r"ReadSchema: struct<(.*)>", plan)
    trade_schema = [s for s in read_schema if "buy_qty" in s][0]
    assert "seq_no" not in trade_schema and "recorded_at" not in trade_schema


def test_history_uses_one_window_for_all_running_sums(spark, sf):
    plan = _plan(history.history_report(catalog.all_daily_reports(spark, sf), "2020-10"))
    assert len(re.findall(r"^\s*\(\d+\) Window\b", plan, re.M)) == 1
    assert "trade_date,2020-10-01" in plan.replace(" ", "") or ">= 2020-10-01" in plan


def _exchange_inputs(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan, re.M)


def test_off_range_check_never_shuffles_raw_trade_rows(spark, sf):
    plan = _plan(catalog.trades_off_quoted_range(spark, sf))
    inputs = _exchange_inputs(plan)
    assert inputs, plan
    assert not [i for i in inputs if "buy_qty" in i], inputs


def test_late_reload_joins_per_date_table_by_broadcast(spark, sf):
    plan = _plan(catalog.dates_to_reload(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Only partial aggregates are shuffled, never the raw (trade_date, recorded_at) rows.
    assert not [i for i in _exchange_inputs(plan) if "recorded_at" in i]
