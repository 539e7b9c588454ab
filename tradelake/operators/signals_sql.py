"""Reference SQL (DuckDB dialect) for returns after purchases and overnight flips."""

from tradelake.operators.rankings_sql import MAIN_FORCE_NET_SQL
from tradelake.operators.report_sql import BROKER_TOTALS_SQL, RESOLVED_QUOTES_SQL

_QUOTED = f"""WITH totals AS ({BROKER_TOTALS_SQL}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx
         FROM (SELECT DISTINCT trade_date FROM daily_quotes WHERE trade_date IS NOT NULL)),
quoted AS (SELECT q.stock_id, q.trade_date, d.idx, q.open, q.close FROM ({RESOLVED_QUOTES_SQL}) q JOIN days d USING (trade_date))"""

BROKER_SIGNAL_RETURNS_SQL = _QUOTED + """,
fwd AS (SELECT a.stock_id, a.trade_date, CAST(b.close AS DOUBLE) / CAST(a.close AS DOUBLE) - 1 AS r
        FROM quoted a JOIN quoted b ON a.stock_id = b.stock_id AND b.idx = a.idx + 5 WHERE a.close > 0 AND b.close > 0),
market AS (SELECT trade_date, avg(r) AS m FROM fwd GROUP BY trade_date)
SELECT broker_id, count(*) AS n_signals, count(*) FILTER (WHERE r > 0) AS n_up, avg(r) AS avg_return, avg(m) AS avg_market_return
FROM totals JOIN fwd USING (stock_id, trade_date) JOIN market USING (trade_date)
WHERE net_position > 0 GROUP BY broker_id"""

BEST_BROKERS_BACKTEST_SQL = _QUOTED + """,
fwd AS (SELECT a.stock_id, a.trade_date, a.idx, CAST(b.close AS DOUBLE) / CAST(a.close AS DOUBLE) - 1 AS r
        FROM quoted a JOIN quoted b ON a.stock_id = b.stock_id AND b.idx = a.idx + 5 WHERE a.close > 0 AND b.close > 0),
market AS (SELECT trade_date, avg(r) AS m FROM fwd GROUP BY trade_date),
followed AS (SELECT broker_id, trade_date, idx, r, m FROM totals JOIN fwd USING (stock_id, trade_date) JOIN market USING (trade_date)
             WHERE net_position > 0),
months AS (SELECT strftime(trade_date, '%Y-%m') AS month, min(idx) AS first_idx FROM days GROUP BY 1),
record AS (SELECT month, broker_id, count(*) AS past_signals, avg(r - m) AS past_excess
           FROM followed JOIN months ON idx + 5 < first_idx GROUP BY month, broker_id HAVING count(*) >= 30),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(past_excess, 9) DESC, encode(broker_id)) AS rank FROM record)
SELECT p.month, CAST(p.rank AS INTEGER) AS rank, p.broker_id, p.past_signals, p.past_excess, count(f.r) AS n_signals,
       avg(f.r) AS avg_return, avg(f.m) AS avg_market_return
FROM ranked p LEFT JOIN followed f ON f.broker_id = p.broker_id AND strftime(f.trade_date, '%Y-%m') = p.month
WHERE p.rank <= 10 GROUP BY ALL"""

MAIN_FORCE_BACKTEST_SQL = _QUOTED + f""",
traded AS (SELECT d.trade_date, x.stock_id, CAST(x.close AS DOUBLE) / CAST(e.open AS DOUBLE) - 1 AS r
           FROM days d JOIN quoted e ON e.idx = d.idx + 1 JOIN quoted x ON x.idx = d.idx + 5 AND x.stock_id = e.stock_id
           WHERE e.open > 0 AND x.close > 0),
ranked AS (SELECT f.stock_id, f.trade_date,
                  row_number() OVER (PARTITION BY f.trade_date ORDER BY f.main_force_net DESC, encode(f.stock_id)) AS rk
           FROM ({MAIN_FORCE_NET_SQL}) f JOIN days d USING (trade_date)
           WHERE f.main_force_net > 0 AND d.idx + 5 <= (SELECT max(idx) FROM days))
SELECT p.trade_date, CAST(count(*) AS INTEGER) AS n_picks, CAST(count(t.r) AS INTEGER) AS n_priced, avg(t.r) AS avg_return,
       (SELECT avg(m.r) FROM traded m WHERE m.trade_date = p.trade_date) AS market_return
FROM ranked p LEFT JOIN traded t ON t.stock_id = p.stock_id AND t.trade_date = p.trade_date
WHERE p.rk <= 10 GROUP BY p.trade_date"""

OVERNIGHT_FLIP_PRESSURE_SQL = f"""WITH totals AS ({BROKER_TOTALS_SQL}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx
         FROM (SELECT DISTINCT trade_date FROM broker_trades WHERE trade_date IS NOT NULL)),
moves AS (SELECT t.*, d.idx FROM totals t JOIN days d USING (trade_date)),
buys AS (SELECT a.stock_id, a.broker_id, a.trade_date, a.idx, a.net_position AS net,
                CASE WHEN b.net_position < 0 THEN least(a.net_position, -b.net_position) ELSE 0 END AS flipped
         FROM moves a LEFT JOIN moves b ON b.idx = a.idx + 1 AND a.stock_id IS NOT DISTINCT FROM b.stock_id
                                       AND a.broker_id IS NOT DISTINCT FROM b.broker_id
         WHERE a.net_position > 0),
daily AS (SELECT broker_id, idx, sum(flipped) AS f, sum(net) AS n FROM buys GROUP BY broker_id, idx),
rates AS (SELECT a.broker_id, a.idx, coalesce(sum(b.f) / sum(b.n), 0) AS rate
          FROM daily a LEFT JOIN daily b ON a.broker_id IS NOT DISTINCT FROM b.broker_id AND b.idx < a.idx
          GROUP BY a.broker_id, a.idx)
SELECT stock_id, trade_date, CAST(sum(net) AS BIGINT) AS bought, sum(net * rate) AS expected_flip,
       CASE WHEN b.idx < (SELECT max(idx) FROM days) THEN CAST(sum(flipped) AS BIGINT) END AS actual_flip
FROM buys b JOIN rates r ON r.idx = b.idx AND r.broker_id IS NOT DISTINCT FROM b.broker_id
GROUP BY stock_id, trade_date, b.idx"""
