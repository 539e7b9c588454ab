"""Brokers' results day by day: against reference SQL, and unchanged by what comes later."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import quotes_df, trades_df
from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators.equity import broker_equity_curve
from tradelake.operators.equity_sql import BROKER_EQUITY_CURVE_SQL
from tradelake.sources import tables


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(catalog.broker_results_by_day(spark, path), path, BROKER_EQUITY_CURVE_SQL)


def test_later_rows_never_change_a_day(spark, odd):
    trades, quotes = tables.trades(spark, odd), tables.quotes(spark, odd)
    known = F.col("trade_date") <= F.lit(dt.date(2020, 9, 30))
    whole = broker_equity_curve(trades, quotes).where(known).collect()
    early = broker_equity_curve(trades.where(known), quotes.where(known)).collect()
    assert sorted(whole) == sorted(early) and early


def test_a_broker_that_owes_shares_falls_as_they_rise(spark):
    # Invented: one sale of 100 shares at 10, whose close then rises from 10 to 12.
    first, second = dt.date(2021, 1, 4), dt.date(2021, 1, 5)
    day = trades_df(spark).limit(1)
    sale = day.select(
        *[{"trade_date": F.lit(first), "price": F.lit(Decimal("10.00")), "buy_qty": F.lit(0), "sell_qty": F.lit(100),
           "broker_id": F.lit("A"), "stock_id": F.lit("1")}.get(c, F.col(c)).alias(c) for c in day.columns]
    )
    unpriced = sale.withColumns({"trade_date": F.lit(second), "price": F.lit(None).cast("decimal(12,2)")})
    quote = quotes_df(spark).limit(1).withColumn("stock_id", F.lit("1"))
    quotes = [quote.withColumns({"trade_date": F.lit(d), "close": F.lit(Decimal(c))}) for d, c in ((first, "10.00"), (second, "12.00"))]
    rows = broker_equity_curve(sale.unionByName(unpriced), quotes[0].unionByName(quotes[1])).orderBy("trade_date").collect()
    assert [tuple(map(int, r[2:])) for r in rows] == [(1000, -1000, 0, 0), (1000, -1200, -200, 200)]


def test_no_trades_no_rows(spark):
    assert broker_equity_curve(trades_df(spark).limit(0), quotes_df(spark)).count() == 0
