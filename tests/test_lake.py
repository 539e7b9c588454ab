"""Lake storage: day replacement, listings, restartable backfills, exports."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.golden import D29, D30, N02, quotes_df, trades_df
from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import report_sql
from tradelake.operators.report import daily_reports
from tradelake.schemas import ORIGINAL_TRADE_NAMES, TRADES
from tradelake.sources import tables
from tradelake.sources.listing import list_lake


def _root():
    return tempfile.mkdtemp(prefix="lake-test-")


def test_conform_casts_to_declared_types(spark):
    raw = trades_df(spark).select(*[F.col(c).cast("string").alias(c) for c in TRADES.fieldNames()]).withColumn("extra", F.lit(1))
    conformed = tables.conform(raw, TRADES)
    assert [(f.name, f.dataType) for f in conformed.schema] == [(f.name, f.dataType) for f in TRADES]
    assert sorted(map(tuple, conformed.collect())) == sorted(map(tuple, trades_df(spark).collect()))


def test_sql_views_answer_queries(spark, sf):
    tables.register_tables(spark, sf)
    n = spark.sql("SELECT count(*) AS n FROM broker_trades").first().n
    assert n == tables.trades(spark, sf).count()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_export_layout_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(catalog.daily_report_original_layout(spark, path), path, report_sql.DAILY_REPORT_EXPORT_SQL)


def test_golden_history_rows(spark):
    """History of the hand-made report (values worked out by hand)."""
    report = daily_reports(trades_df(spark), quotes_df(spark))
    from tradelake.operators.history import history_report

    oct_rows = {(r.stock_id, r.broker_id, r.trade_date): r for r in history_report(report, "2020-10").collect()}
    r = oct_rows[("2330", "B001", D30)]
    assert float(r.cum_cost) == 615990.0 and r.cum_buy == 6000 and r.avg_buy_price == pytest.approx(102.665)
    assert r.cum_position == 5000
    r = oct_rows[("2330", "B004", D29)]
    assert r.avg_buy_price is None and r.avg_sell_price == pytest.approx(101.5)
    year = {(r.stock_id, r.broker_id, r.trade_date): r for r in history_report(report, "2020").collect()}
    r = year[("2330", "B001", N02)]
    assert float(r.cum_proceeds) == 531000.0 and r.avg_sell_price == pytest.approx(106.2) and r.cum_position == 1000
    nov = history_report(report, "2020-11").collect()
    assert [(r.cum_buy, r.cum_sell, r.cum_position) for r in nov] == [(0, 4000, -4000)]


def test_an_empty_lake_folder_lists_no_files(spark, tmp_path):
    from tradelake.sources.listing import list_lake

    assert list_lake(spark, str(tmp_path)).isEmpty()


def test_floating_point_prices_are_rounded_or_null(spark):
    columns = "bID string, sID string, date date, sn int, PRICE float, buy int, sell int, note string"
    values = [0.125, -0.125, 123.45, 1e30, float("nan"), None]
    source = spark.createDataFrame([("1020", "2330", D29, i, v, 1, 0, "x") for i, v in enumerate(values)], columns)
    rows = tables.conform(source, TRADES, ORIGINAL_TRADE_NAMES).orderBy("seq_no").collect()
    assert [None if r.price is None else str(r.price) for r in rows] == ["0.13", "-0.13", "123.45", None, None, None]
    assert all(r.recorded_at is None and r.broker_id == "1020" for r in rows)
