"""Quote resolution against a brute-force set of distinct rows per stock-day.

Quote rows are generated (made up for the test) from tiny value domains with
NULLs, so repeats, near-repeats and conflicts are frequent.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelake.operators.quotes import resolve_quotes
from tradelake.schemas import QUOTES

DAYS = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
T0 = dt.datetime(2021, 3, 2, 16, 0)

small_int = st.one_of(st.none(), st.integers(0, 2))
price = st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("2.50")]))
row = st.tuples(
    st.sampled_from(["S1", "S2"]), st.sampled_from(DAYS), small_int, small_int, price, price, price, price,
    st.sampled_from([Decimal("0.00"), Decimal("1.00")]), st.integers(0, 1), st.sampled_from([T0, None]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_resolution_keeps_exactly_the_single_variant_keys(spark, rows):
    variants = {}
    for r in rows:
        variants.setdefault((r[0], r[1]), set()).add(r)
    expected = sorted((next(iter(v)) for v in variants.values() if len(v) == 1), key=repr)
    got = sorted((tuple(r) for r in resolve_quotes(spark.createDataFrame(rows, QUOTES)).collect()), key=repr)
    assert got == expected
