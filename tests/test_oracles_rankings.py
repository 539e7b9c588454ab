import pytest

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import rankings_sql as sql
from tradelake.operators import signals_sql

CASES = [
    (catalog.leading_net_buyers, sql.TOP_NET_BUYERS_SQL),
    (catalog.leading_net_sellers, sql.TOP_NET_SELLERS_SQL),
    (catalog.main_force_balance, sql.MAIN_FORCE_NET_SQL),
    (catalog.trading_concentration, sql.BROKER_CONCENTRATION_SQL),
    (catalog.broker_daily_money_flow, sql.BROKER_MONEY_FLOW_SQL),
    (catalog.price_volume_profile, sql.VOLUME_AT_PRICE_SQL),
    (catalog.accumulation_streaks, sql.NET_BUY_STREAKS_SQL),
    (catalog.daily_pnl_leaders, sql.BROKER_PNL_LEADERBOARD_SQL),
    (catalog.monthly_broker_pnl, sql.BROKER_MONTHLY_PNL_SQL),
    (catalog.broker_hit_rate, sql.BROKER_WIN_RATE_SQL),
    (catalog.stock_position_summary, sql.STOCK_DAILY_SUMMARY_SQL),
    (catalog.monthly_candles, sql.STOCK_MONTHLY_OHLC_SQL),
    (catalog.buy_vwap_against_close, sql.MARKET_VWAP_SQL),
    (catalog.returns_after_purchases, signals_sql.BROKER_SIGNAL_RETURNS_SQL),
    (catalog.main_force_strategy, signals_sql.MAIN_FORCE_BACKTEST_SQL),
    (catalog.overnight_flips, signals_sql.OVERNIGHT_FLIP_PRESSURE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, query)
