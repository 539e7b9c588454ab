import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import coverage_sql as sql
from tradelake.operators import revisions_sql

CASES = [
    (catalog.lake_landed_dates, sql.LANDED_DATES_SQL),
    (catalog.trade_dates_to_backfill, sql.MISSING_TRADE_DATES_SQL),
    (catalog.quote_dates_to_backfill, sql.MISSING_QUOTE_DATES_SQL),
    (catalog.report_ready_dates, sql.READY_DATES_SQL),
    (catalog.lake_health_by_day, sql.LAKE_HEALTH_SQL),
    (catalog.dates_to_reload, sql.LATE_RELOAD_DATES_SQL),
    (catalog.source_table_dates, sql.SOURCE_DATES_SQL),
    (catalog.delivery_status_by_day, sql.TRADING_DAY_STATUS_SQL),
    (catalog.report_restatements, revisions_sql.REPORT_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, query)


def test_revisions_balance(spark, odd):
    rows = catalog.report_restatements(spark, odd).collect()
    assert rows
    assert all(r.rows_after - r.rows_before == r.added - r.removed for r in rows)
    assert any(r.added or r.changed or r.removed for r in rows)
