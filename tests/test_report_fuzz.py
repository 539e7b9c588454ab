"""The daily report against a brute-force version of its rules in exact fractions.

Inputs are generated (made up for the test): small codes, NULLs, zero and
negative quantities, repeated and conflicting quotes.
"""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelake.operators.report import daily_reports
from tradelake.schemas import QUOTES, TRADES

DAYS = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
T0 = dt.datetime(2021, 3, 2, 16, 0)
CENTS = Decimal("0.01")

prices = st.one_of(st.none(), st.integers(1, 200_000).map(lambda c: Decimal(c) / 100))
qty = st.one_of(st.none(), st.integers(-500, 20_000))
trade = st.tuples(st.sampled_from(["B1", "B2", "B3"]), st.sampled_from(["S1", "S2"]), st.sampled_from(DAYS), prices, qty, qty)
quote = st.tuples(st.sampled_from(["S1", "S2"]), st.sampled_from(DAYS), prices)


def _round(x: Fraction) -> Decimal:
    sign = -1 if x < 0 else 1
    scaled = abs(x) * 100
    whole = scaled.numerator // scaled.denominator
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) * CENTS).quantize(CENTS, rounding=ROUND_HALF_UP)


def _expected(trade_rows, quote_rows):
    sums = defaultdict(lambda: [None, None, None, None])
    for b, s, d, p, buy, sell in trade_rows:
        acc = sums[(s, b, d)]
        if buy is not None:
            acc[0] = (acc[0] or 0) + buy
            if p is not None:
                acc[2] = (acc[2] or Fraction(0)) + buy * Fraction(p)
        if sell is not None:
            acc[1] = (acc[1] or 0) + sell
            if p is not None:
                acc[3] = (acc[3] or Fraction(0)) + sell * Fraction(p)
    variants = defaultdict(set)
    for s, d, close in quote_rows:
        variants[(s, d)].add(close)
    out = {}
    for (s, b, d), (B, S, C, R) in sums.items():
        if len(variants.get((s, d), ())) != 1 or B is None or S is None:
            continue
        close = next(iter(variants[(s, d)]))
        N = B - S
        avg_b = C / B if B != 0 and C is not None else Fraction(0)
        avg_s = R / S if S != 0 and R is not None else Fraction(0)
        if N > 0:
            realized = R
            unrealized = N * (Fraction(close) - avg_b) if close is not None else None
            total = realized + unrealized if realized is not None and unrealized is not None else None
            ret = total / C if total is not None and C not in (None, 0) else None
        else:
            realized = R - C if R is not None and C is not None else None
            unrealized = Fraction(0)
            total = realized
            if N < 0:
                div = S * avg_b
                ret = total / div if total is not None and div > 0 else None
            else:
                ret = total / C if total is not None and C not in (None, 0) else None
        r = lambda x: None if x is None else _round(x)
        out[(s, b, d)] = (B, S, N, r(avg_b), r(avg_s), r(realized), r(unrealized), r(total), r(ret))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=25), st.lists(quote, min_size=1, max_size=6))
def test_report_matches_exact_rules(spark, trade_rows, quote_rows):
    trades = spark.createDataFrame(
        [(b, s, d, 1, p, buy, sell, T0) for b, s, d, p, buy, sell in trade_rows], TRADES
    )
    quotes = spark.createDataFrame(
        [(s, d, 1, 1, c, c, c, c, Decimal("0.00"), 1, T0) for s, d, c in quote_rows], QUOTES
    )
    got = {
        (r.stock_id, r.broker_id, r.trade_date): (
            r.total_buy, r.total_sell, r.net_position, r.avg_buy_price, r.avg_sell_price,
            r.realized_pnl, r.unrealized_pnl, r.total_pnl, r.return_rate,
        )
        for r in daily_reports(trades, quotes).collect()
    }
    assert got == _expected(trade_rows, quote_rows)
