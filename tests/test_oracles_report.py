import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import report_sql

CASES = [
    (catalog.daily_report_of_day, report_sql.DAILY_REPORT_SQL),
    (catalog.all_daily_reports, report_sql.REBUILD_REPORTS_SQL),
    (catalog.broker_day_totals, report_sql.BROKER_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
