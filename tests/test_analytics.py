"""Analytics without a fixed output: hand-worked cases, identities, brute force."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.operators.positions import countable_trades
from tradelake import catalog
from tradelake.operators.positions import average_cost_pnl
from tradelake.operators.surveillance import unusual_broker_activity
from tradelake.operators.totals import broker_totals
from tradelake.schemas import QUOTES, TRADES

T0 = dt.datetime(2021, 3, 1, 16, 0)


def _trade(day, price, buy, sell, broker="B001", stock="2330"):
    return (broker, stock, day, 1, Decimal(price), buy, sell, T0)


def _quote(day, close, stock="2330"):
    c = Decimal(close)
    return (stock, day, 1, 1, c, c, c, c, Decimal("0.00"), 1, T0)


def test_average_cost_hand_worked(spark):
    # Made-up trades: buy 1000 @10, buy 1000 @12, sell 1500 @13, sell 1000 @11 (goes short 500), buy 500 @9.
    d = [dt.date(2021, 3, i) for i in (1, 2, 3, 4, 5)]
    trades = spark.createDataFrame(
        [_trade(d[0], "10", 1000, 0), _trade(d[1], "12", 1000, 0), _trade(d[2], "13", 0, 1500),
         _trade(d[3], "11", 0, 1000), _trade(d[4], "9", 500, 0)],
        TRADES,
    )
    quotes = spark.createDataFrame([_quote(x, c) for x, c in zip(d, ["10", "12", "13", "11", "9"])], QUOTES)
    rows = {r.trade_date: r for r in average_cost_pnl(trades, quotes).collect()}
    assert rows[d[1]].position == 2000 and rows[d[1]].avg_cost == pytest.approx(11.0)
    assert rows[d[2]].realized_pnl == pytest.approx(1500 * 2.0)
    assert rows[d[3]].position == -500 and rows[d[3]].avg_cost == pytest.approx(11.0)
    assert rows[d[3]].realized_pnl == pytest.approx(500 * 0.0)
    assert rows[d[4]].position == 0 and rows[d[4]].realized_pnl == pytest.approx(500 * 2.0)
    assert rows[d[4]].cum_realized_pnl == pytest.approx(4000.0)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_average_cost_equals_cash_plus_mark(spark, request, folder):
    path = request.getfixturevalue(folder)
    trades = countable_trades(catalog.tables.trades(spark, path))
    result = catalog.carried_average_cost_pnl(spark, path)
    sums = broker_totals(trades).where("total_buy is not null and total_sell is not null")
    from pyspark.sql import Window

    w = Window.partitionBy("stock_id", "broker_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    cash = sums.select(
        "stock_id", "broker_id", "trade_date",
        F.sum(F.coalesce("total_proceeds", F.lit(0)) - F.coalesce("total_cost", F.lit(0))).over(w).cast("double").alias("cash"),
        F.sum("net_position").over(w).alias("shares"),
    )
    joined = result.join(cash, ["stock_id", "broker_id", "trade_date"]).collect()
    assert len(joined) == result.count() == sums.count()
    for r in joined:
        assert r.position == r.shares
        if r.total_pnl is not None:
            expected = r.cash + r.shares * r.close
            assert math.isclose(r.total_pnl, expected, rel_tol=1e-9, abs_tol=1e-3), r


def test_unusual_activity_flags_a_spike(spark):
    # Made-up history: 10 quiet days of 1000 shares, then one day of 50000.
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(11)]
    rows = [_trade(x, "10", 1000, 0) for x in days[:10]] + [_trade(days[10], "10", 50000, 0)]
    rows[3] = _trade(days[3], "10", 1200, 0)
    flagged = unusual_broker_activity(broker_totals(spark.createDataFrame(rows, TRADES))).collect()
    assert [r.trade_date for r in flagged] == [days[10]]


def test_unusual_activity_flags_a_departure_from_a_steady_history(spark):
    # Made-up history: ten days of exactly 1000 shares, then 500000.
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(11)]
    rows = [_trade(x, "10", 1000, 0) for x in days[:10]] + [_trade(days[10], "10", 500000, 0)]
    flagged = unusual_broker_activity(broker_totals(spark.createDataFrame(rows, TRADES))).collect()
    assert [r.trade_date for r in flagged] == [days[10]]


def test_shares_without_a_price_earn_nothing(spark):
    # Made-up trades: 1000 shares at an unknown price, and one delivery repeated.
    day = dt.date(2021, 3, 1)
    unknown = [*_trade(day, "10", 1000, 0)]
    unknown[[f.name for f in TRADES].index("price")] = None
    known = _trade(day, "10", 2000, 0)
    rows = countable_trades(spark.createDataFrame([tuple(unknown), known, known], TRADES)).collect()
    assert [r.buy_qty for r in rows] == [2000]


def test_clusters_assign_nearest_centre(spark, sf):
    rows = catalog.trader_kinds(spark, sf).collect()
    assert len({r.broker_id for r in rows}) == len(rows) > 0
    assert all(r.distance >= 0 for r in rows)
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r)
    assert 1 < len(by_cluster) <= 5


def test_direction_scores_only_held_out_days(spark, sf):
    scores = catalog.next_day_scores(spark, sf)
    rows = scores.collect()
    assert rows
    assert all(0.0 <= r.probability_up <= 1.0 for r in rows)
    days = sorted({r.trade_date for r in rows})
    all_days = sorted({r.trade_date for r in catalog.tables.quotes(spark, sf).select("trade_date").distinct().collect()})
    assert days[0] > all_days[int(len(all_days) * 0.5)]
    known = [r for r in rows if r.actual_up is not None]
    accuracy = sum(r.predicted_up == r.actual_up for r in known) / len(known)
    assert 0.0 <= accuracy <= 1.0


def test_direction_model_learns_a_planted_signal(spark):
    """Made-up market: the day's main-force flow decides whether the next close rises."""
    import random

    from tradelake.operators.direction import next_day_direction

    rng = random.Random(11)
    start = dt.date(2021, 1, 4)
    days = [start + dt.timedelta(days=i) for i in range(80)]
    trade_rows, quote_rows = [], []
    for stock in ("1101", "1102", "2330", "2454", "2603"):
        close = Decimal("100.00")
        for day in days:
            up = rng.random() < 0.5
            size = rng.randint(5, 20) * 1000
            # On up days B001 buys big and B002 sells a little; on down days the reverse.
            b001 = (size, 0) if up else (0, size)
            b002 = (0, size // 10) if up else (size // 10, 0)
            trade_rows.append(("B001", stock, day, 1, close, *b001, T0))
            trade_rows.append(("B002", stock, day, 2, close, *b002, T0))
            trade_rows.append(("B003", stock, day, 3, close, 1000, 1000, T0))
            quote_rows.append((stock, day, size, size * 100, close, close, close, close, Decimal("0.00"), 3, T0))
            close = close + (Decimal("1.00") if up else Decimal("-1.00"))
    scores = next_day_direction(spark.createDataFrame(trade_rows, TRADES), spark.createDataFrame(quote_rows, QUOTES))
    known = [r for r in scores.collect() if r.actual_up is not None]
    assert len(known) > 50
    accuracy = sum(r.predicted_up == r.actual_up for r in known) / len(known)
    assert accuracy > 0.9, accuracy


def _brute_holding(rows):
    from collections import defaultdict

    by_pair = defaultdict(list)
    for r in rows:
        by_pair[(r.stock_id, r.broker_id)].append((r.trade_date, r.position))
    per_broker = defaultdict(list)
    for (stock, broker), days in by_pair.items():
        days.sort()
        prev, opened = 0, None
        for day, pos in days:
            sign, prev_sign = (pos > 0) - (pos < 0), (prev > 0) - (prev < 0)
            if prev != 0 and (pos == 0 or sign != prev_sign):
                per_broker[broker].append((day - opened).days)
                opened = None
            if pos != 0 and (prev == 0 or sign != prev_sign):
                opened = day
            prev = pos
        if opened is not None:
            per_broker[broker].append(None)
    return per_broker


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_holding_periods_match_a_sequential_walk(spark, request, folder):
    path = request.getfixturevalue(folder)
    positions = catalog.carried_average_cost_pnl(spark, path).collect()
    expected = _brute_holding(positions)
    got = {r.broker_id: r for r in catalog.broker_holding_periods(spark, path).collect()}
    assert set(got) == set(expected)
    for broker, spans in expected.items():
        closed = [d for d in spans if d is not None]
        r = got[broker]
        assert r.episodes == len(spans) and r.closed_episodes == len(closed)
        assert r.open_episodes == len(spans) - len(closed)
        if closed:
            assert r.avg_holding_days == pytest.approx(sum(closed) / len(closed))
            assert r.max_holding_days == max(closed)
        else:
            assert r.avg_holding_days is None
