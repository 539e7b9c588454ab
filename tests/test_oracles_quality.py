import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import quality_sql as sql

CASES = [
    (catalog.valid_trades, sql.CONFORM_TRADES_SQL),
    (catalog.rejected_trades, sql.TRADE_QUALITY_ISSUES_SQL),
    (catalog.quote_problems, sql.QUOTE_QUALITY_ISSUES_SQL),
    (catalog.repeated_trade_rows, sql.DUPLICATE_TRADE_REPORT_SQL),
    (catalog.trades_outside_business_day, sql.LATE_TRADE_ROWS_SQL),
    (catalog.broker_spellings, sql.BROKER_CODE_VARIANTS_SQL),
    (catalog.volume_reconciliation, sql.QUOTE_TRADE_RECONCILIATION_SQL),
    (catalog.trades_off_quoted_range, sql.OFF_RANGE_TRADES_SQL),
    (catalog.price_change_mismatches, sql.QUOTE_CHANGE_CHECK_SQL),
    (catalog.missing_quote_days, sql.QUOTE_GAPS_SQL),
    (catalog.report_coverage_by_day, sql.REPORT_COVERAGE_SQL),
    (catalog.quarantine_by_day, sql.TRADE_QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, query)


def test_conform_and_quarantine_partition_the_input(spark, odd):
    total = catalog.valid_trades(spark, odd).count() + catalog.rejected_trades(spark, odd).count()
    assert total == catalog.tables.trades(spark, odd).count()


def test_report_coverage_accounts_for_every_position(spark, odd):
    rows = catalog.report_coverage_by_day(spark, odd).collect()
    assert all(r.positions == r.reported + r.without_quote + r.conflicting_quote + r.null_net_position for r in rows)
    assert sum(r.reported for r in rows) == catalog.all_daily_reports(spark, odd).count()
