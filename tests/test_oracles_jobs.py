import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import history_sql
from tradelake.operators import report_sql
from tradelake.plans import ingest_sql, scheduler_sql

CASES = [
    (catalog.published_daily_report, report_sql.DAILY_REPORT_SQL),
    (catalog.published_all_reports, report_sql.REBUILD_REPORTS_SQL),
    (catalog.published_period_history, history_sql.HISTORY_REPORT_SQL),
    (catalog.full_history, history_sql.HISTORY_REPORT_ALL_SQL),
    (catalog.period_history_export, history_sql.HISTORY_EXPORT_SQL),
    (catalog.history_after_day_upsert, history_sql.HISTORY_UPSERT_DAY_SQL),
    (catalog.positions_as_of, history_sql.LATEST_POSITIONS_SQL),
    (catalog.ingested_trade_day, ingest_sql.INGEST_TRADES_DAY_SQL),
    (catalog.ingested_quote_day, ingest_sql.INGEST_QUOTES_DAY_SQL),
    (catalog.backfilled_trades, ingest_sql.BACKFILL_TRADES_SQL),
    (catalog.backfilled_quotes, ingest_sql.BACKFILL_QUOTES_SQL),
    (catalog.request_business_dates, scheduler_sql.BUSINESS_DATES_SQL),
    (catalog.reports_from_lake, ingest_sql.LANDED_REPORTS_SQL),
    (catalog.request_trading_days, scheduler_sql.SCHEDULED_TRADING_DAYS_SQL),
    (catalog.request_work_items, scheduler_sql.SCHEDULED_WORK_ITEMS_SQL),
    (catalog.served_daily_report_requests, scheduler_sql.SCHEDULED_DAILY_REPORTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, query)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_preview_is_first_rows_in_byte_order(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(catalog.report_first_rows(spark, path), path, report_sql.REPORT_PREVIEW_SQL, ordered=True)
