"""Reference SQL (DuckDB dialect) for broker rankings, flows and summaries."""

from tradelake.operators.report_sql import BROKER_TOTALS_SQL, REBUILD_REPORTS_SQL, RESOLVED_QUOTES_SQL

_TOTALS = f"WITH totals AS ({BROKER_TOTALS_SQL})"
_REPORT = f"WITH report_rows AS ({REBUILD_REPORTS_SQL})"
_RESOLVED = f"resolved_quotes AS ({RESOLVED_QUOTES_SQL}\n)"

TOP_NET_BUYERS_SQL = _TOTALS + """
SELECT * FROM (
    SELECT stock_id, trade_date,
           CAST(row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY net_position DESC, encode(broker_id)) AS INTEGER) AS rank,
           broker_id, net_position, avg_buy_price
    FROM totals WHERE net_position > 0) r
WHERE rank <= 15"""

TOP_NET_SELLERS_SQL = _TOTALS + """
SELECT * FROM (
    SELECT stock_id, trade_date,
           CAST(row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY net_position ASC, encode(broker_id)) AS INTEGER) AS rank,
           broker_id, net_position, avg_sell_price
    FROM totals WHERE net_position < 0) r
WHERE rank <= 15"""

MAIN_FORCE_NET_SQL = _TOTALS + """,
b AS (SELECT stock_id, trade_date, net_position,
             row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY net_position DESC, encode(broker_id)) AS rk
      FROM totals WHERE net_position > 0),
s AS (SELECT stock_id, trade_date, net_position,
             row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY net_position ASC, encode(broker_id)) AS rk
      FROM totals WHERE net_position < 0),
keys AS (SELECT stock_id, trade_date, count(*) FILTER (WHERE net_position > 0) AS n_net_buyers,
                count(*) FILTER (WHERE net_position < 0) AS n_net_sellers
         FROM totals GROUP BY stock_id, trade_date)
SELECT k.stock_id, k.trade_date,
       CAST(coalesce(bs.v, 0) AS BIGINT) AS top_buy_shares,
       CAST(coalesce(ss.v, 0) AS BIGINT) AS top_sell_shares,
       CAST(coalesce(bs.v, 0) + coalesce(ss.v, 0) AS BIGINT) AS main_force_net,
       n_net_buyers, n_net_sellers
FROM keys k
LEFT JOIN (SELECT stock_id, trade_date, sum(net_position) AS v FROM b WHERE rk <= 15 GROUP BY ALL) bs
  ON bs.stock_id = k.stock_id AND bs.trade_date = k.trade_date
LEFT JOIN (SELECT stock_id, trade_date, sum(net_position) AS v FROM s WHERE rk <= 15 GROUP BY ALL) ss
  ON ss.stock_id = k.stock_id AND ss.trade_date = k.trade_date"""

BROKER_CONCENTRATION_SQL = _TOTALS + """,
g AS (SELECT stock_id, trade_date, broker_id, coalesce(total_buy, 0) + coalesce(total_sell, 0) AS gross FROM totals),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY gross DESC) AS rk,
             sum(gross) OVER (PARTITION BY stock_id, trade_date) AS tot FROM g)
SELECT stock_id, trade_date, CAST(any_value(tot) AS BIGINT) AS gross_shares, count(DISTINCT broker_id) AS n_brokers,
       CASE WHEN any_value(tot) <> 0 THEN sum(gross) FILTER (WHERE rk <= 5) / any_value(tot) END AS top5_share,
       CASE WHEN any_value(tot) <> 0 THEN sum((gross / tot) * (gross / tot)) END AS hhi
FROM r GROUP BY stock_id, trade_date"""

BROKER_MONEY_FLOW_SQL = _TOTALS + """
SELECT broker_id, trade_date,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(coalesce(sum(total_proceeds), 0) AS DECIMAL(38,2)) AS sold_value,
       CAST(coalesce(sum(total_cost), 0) - coalesce(sum(total_proceeds), 0) AS DECIMAL(38,2)) AS net_flow,
       count(DISTINCT stock_id) AS n_stocks
FROM totals GROUP BY broker_id, trade_date"""

VOLUME_AT_PRICE_SQL = """
SELECT stock_id, trade_date, price,
       CAST(coalesce(sum(buy_qty), 0) AS BIGINT) AS bought, CAST(coalesce(sum(sell_qty), 0) AS BIGINT) AS sold,
       count(DISTINCT broker_id) AS n_brokers, count(*) AS n_rows
FROM broker_trades WHERE price IS NOT NULL GROUP BY stock_id, trade_date, price"""

NET_BUY_STREAKS_SQL = _TOTALS + """,
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx FROM (SELECT DISTINCT trade_date FROM broker_trades)),
buys AS (SELECT t.stock_id, t.broker_id, t.trade_date, t.net_position, d.idx,
                d.idx - row_number() OVER (PARTITION BY t.stock_id, t.broker_id ORDER BY d.idx) AS grp
         FROM totals t JOIN days d USING (trade_date) WHERE t.net_position > 0)
SELECT stock_id, broker_id, min(trade_date) AS start_date, max(trade_date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days, CAST(sum(net_position) AS BIGINT) AS shares
FROM buys GROUP BY stock_id, broker_id, grp HAVING count(*) >= 3"""

BROKER_PNL_LEADERBOARD_SQL = _REPORT + """,
per AS (SELECT trade_date, broker_id, CAST(sum(total_pnl) AS DECIMAL(38,2)) AS total_pnl, count(*) AS n_stocks
        FROM report_rows WHERE total_pnl IS NOT NULL GROUP BY trade_date, broker_id)
SELECT * FROM (
    SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY total_pnl DESC, encode(broker_id)) AS INTEGER) AS rank,
           broker_id, total_pnl, n_stocks FROM per) r
WHERE rank <= 10"""

BROKER_MONTHLY_PNL_SQL = _REPORT + """
SELECT broker_id, strftime(trade_date, '%Y-%m') AS month,
       CAST(sum(realized_pnl) AS DECIMAL(38,2)) AS realized_pnl, CAST(sum(total_pnl) AS DECIMAL(38,2)) AS total_pnl,
       count(DISTINCT trade_date) AS days_active, count(DISTINCT stock_id) AS stocks_traded, count(*) AS report_rows
FROM report_rows GROUP BY ALL"""

BROKER_WIN_RATE_SQL = _REPORT + """
SELECT broker_id, count(*) AS n_rows, count(*) FILTER (WHERE total_pnl > 0) AS n_wins,
       count(*) FILTER (WHERE total_pnl < 0) AS n_losses,
       (count(*) FILTER (WHERE total_pnl > 0)) / count(*) AS win_rate
FROM report_rows WHERE total_pnl IS NOT NULL GROUP BY broker_id"""

STOCK_DAILY_SUMMARY_SQL = _REPORT + """
SELECT stock_id, trade_date, count(*) AS n_brokers,
       count(*) FILTER (WHERE net_position > 0) AS n_over_bought,
       count(*) FILTER (WHERE net_position < 0) AS n_over_sold,
       count(*) FILTER (WHERE net_position = 0) AS n_day_trade,
       CAST(sum(total_buy) AS BIGINT) AS total_buy, CAST(sum(total_sell) AS BIGINT) AS total_sell,
       CAST(sum(realized_pnl) AS DECIMAL(38,2)) AS realized_pnl, CAST(sum(total_pnl) AS DECIMAL(38,2)) AS total_pnl
FROM report_rows GROUP BY stock_id, trade_date"""

STOCK_MONTHLY_OHLC_SQL = f"""
WITH {_RESOLVED}
SELECT stock_id, strftime(trade_date, '%Y-%m') AS month,
       arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(turnover) AS BIGINT) AS turnover,
       count(*) FILTER (WHERE volume > 0) AS trading_days
FROM resolved_quotes GROUP BY ALL"""

MARKET_VWAP_SQL = f"""
WITH {_RESOLVED},
s AS (SELECT stock_id, trade_date,
             CAST(coalesce(sum(buy_qty) FILTER (WHERE buy_qty > 0 AND price IS NOT NULL), 0) AS BIGINT) AS bought,
             sum(buy_qty * price) FILTER (WHERE buy_qty > 0 AND price IS NOT NULL) AS value
      FROM broker_trades GROUP BY stock_id, trade_date)
SELECT s.stock_id, s.trade_date, s.bought,
       CASE WHEN s.bought <> 0 THEN CAST(s.value AS DOUBLE) / s.bought END AS vwap, q.close,
       CASE WHEN q.close <> 0 THEN (CAST(s.value AS DOUBLE) / s.bought) / CAST(q.close AS DOUBLE) - 1 END AS premium
FROM s LEFT JOIN resolved_quotes q ON s.stock_id = q.stock_id AND s.trade_date = q.trade_date"""
