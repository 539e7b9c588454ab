"""As-of reports, totals by level, deliveries, best brokers and leaders."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import deliveries_sql, last_close_sql, levels_sql, signals_sql
from tradelake.operators.direction import next_day_direction
from tradelake.operators.leaders import broker_leaders, link_scores
from tradelake.operators.last_close import reports_at_last_close
from tradelake.operators.levels import trading_totals_by_level
from tradelake.operators.surveillance import unusual_broker_activity

CASES = [
    (catalog.all_reports_at_last_close, last_close_sql.REPORTS_AT_LAST_CLOSE_SQL),
    (catalog.totals_by_level, levels_sql.TRADING_TOTALS_BY_LEVEL_SQL),
    (catalog.delivery_bursts, deliveries_sql.SOURCE_DELIVERY_BURSTS_SQL),
    (catalog.best_brokers_strategy, signals_sql.BEST_BROKERS_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_quoted_rows_equal_the_daily_report(spark, odd):
    ours = catalog.all_reports_at_last_close(spark, odd).where("close_age_days = 0").drop("close_date", "close_age_days")
    daily = catalog.all_daily_reports(spark, odd).where("close is not null")
    assert ours.exceptAll(daily).isEmpty() and daily.exceptAll(ours).isEmpty()


def test_leaders_equal_a_walk_over_all_pairs(spark):
    rng = random.Random(2)
    days = [dt.date(2020, 1, d) for d in range(1, 13)]
    # Made-up trading in which B often buys what A bought the day before.
    net = {(s, b, d): rng.choice([-5, 0, 5]) for s in "xyz" for b in "ACDE" for d in days}
    for s in "xyz":
        for d, after in zip(days, days[1:]):
            net[s, "B", after] = net[s, "A", d]
    rows = [(*k, n) for k, n in net.items()]
    totals = spark.createDataFrame(rows, "stock_id string, broker_id string, trade_date date, net_position long").repartition(6)
    got = {r.broker_id: r for r in broker_leaders(totals, totals).collect()}

    buys = {k for k, n in net.items() if n > 0}
    enters = {(s, b, d) for s, b, d in buys if d > days[0] and (s, b, d - dt.timedelta(1)) not in buys}
    count, chance = defaultdict(int), defaultdict(float)
    for f in "ABCDE":
        for leader in set("ABCDE") - {f}:
            count[f, leader] = sum((s, leader, d - dt.timedelta(1)) in buys for s, b, d in enters if b == f)
            for s in "xyz":
                bought = sum((s, leader, d) in buys for d in days[:-1])
                chance[f, leader] += bought * sum((s, f, d) in enters for d in days) / (len(days) - 1)
    assert {b: r.times_followed for b, r in got.items()} == {b: sum(count[f, b] for f in "ABCDE") for b in "ABCDE"}
    weight = {k: max(n - chance[k], 0) for k, n in count.items()}
    given = {f: sum(weight.get((f, x), 0) for x in "ABCDE") for f in "ABCDE"}
    idle = sum(got[f].score for f in "ABCDE" if not given[f])
    for b in "ABCDE":
        share = sum(got[f].score * weight.get((f, b), 0) / given[f] for f in "ABCDE" if given[f])
        assert got[b].score == pytest.approx(0.15 / 5 + 0.85 * (idle / 5 + share), abs=1e-12)
    assert sum(r.score for r in got.values()) == pytest.approx(1)


def test_scores_without_links_are_equal():
    assert link_scores(np.zeros((4, 4))) == pytest.approx([0.25] * 4) and len(link_scores(np.zeros((0, 0)))) == 0


def test_a_nearly_steady_history_is_no_cause_for_alarm(spark):
    shares = [1000] * 9 + [1001, 1002, 9000]
    rows = [("x", "A", dt.date(2020, 1, i + 1), n, 0, n) for i, n in enumerate(shares)]
    totals = spark.createDataFrame(rows, "stock_id string, broker_id string, trade_date date, total_buy long, total_sell long, net_position long")
    assert [r.net_position for r in unusual_broker_activity(totals, min_history=5).collect()] == [9000]
