"""Approximate statistics against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from tradelake import catalog
from tradelake.operators import approx_sql
from tradelake.operators.approx import approx_distinct_brokers


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_distinct_brokers_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.stock_id, r.month): r.est_brokers for r in catalog.distinct_brokers_estimate(spark, path).collect()}
    _, exact = duck_rows(
        path,
        "SELECT stock_id, strftime(trade_date, '%Y-%m'), count(DISTINCT broker_id) FROM broker_trades GROUP BY ALL",
    )
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= 0.05 * n, (s, m, got[(s, m)], n)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_quantiles_have_valid_ranks(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = catalog.trade_size_quantiles(spark, path).collect()
    _, sizes = duck_rows(
        path,
        "SELECT stock_id, list(CAST(buy_qty AS BIGINT) + sell_qty ORDER BY CAST(buy_qty AS BIGINT) + sell_qty) "
        "FROM broker_trades WHERE buy_qty IS NOT NULL AND sell_qty IS NOT NULL GROUP BY stock_id",
    )
    by_stock = dict(sizes)
    assert {r.stock_id for r in rows} == set(by_stock)
    for r in rows:
        values = by_stock[r.stock_id]
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.stock_id, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (r.stock_id, q, v)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_heavy_brokers_exact_shares(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(catalog.heavy_brokers_by_month(spark, path), path, approx_sql.HEAVY_BROKERS_SQL)


def test_small_groups_are_counted_exactly(spark, sf):
    trades = catalog.tables.trades(spark, sf)
    few = trades.select(*trades.columns).limit(1)
    for n in (1, 2, 5, 9, 10, 11, 19, 40, 100):
        named = F.explode(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.format_string("B%03d", i)))
        one = approx_distinct_brokers(few.withColumn("broker_id", named)).first()
        assert one.est_brokers == n
