"""Reference SQL (DuckDB dialect) for brokers' results day by day."""

from tradelake.operators.report_sql import RESOLVED_QUOTES_SQL

BROKER_EQUITY_CURVE_SQL = f"""
WITH trusted AS (SELECT * FROM ({RESOLVED_QUOTES_SQL}) WHERE close IS NOT NULL),
days AS (SELECT DISTINCT trade_date FROM broker_trades),
moves AS (
    SELECT broker_id, stock_id, trade_date,
           sum(coalesce(buy_qty, 0) - coalesce(sell_qty, 0)) AS shares,
           sum((coalesce(sell_qty, 0) - coalesce(buy_qty, 0)) * price) AS cash
    FROM broker_trades WHERE price IS NOT NULL GROUP BY ALL
),
marks AS (
    SELECT s.stock_id, s.trade_date, c.close
    FROM (SELECT * FROM (SELECT DISTINCT stock_id FROM broker_trades), days) s
    ASOF JOIN trusted c ON c.stock_id = s.stock_id AND s.trade_date >= c.trade_date
),
brokers AS (SELECT broker_id, min(trade_date) AS first FROM moves GROUP BY broker_id),
money AS (
    SELECT b.broker_id, d.trade_date, sum(m.cash) AS cash
    FROM brokers b JOIN days d ON d.trade_date >= b.first
    JOIN moves m ON m.broker_id = b.broker_id AND m.trade_date <= d.trade_date GROUP BY ALL
),
shares AS (
    SELECT m.broker_id, k.trade_date, sum(m.shares * k.close) AS value
    FROM moves m JOIN marks k ON k.stock_id = m.stock_id AND m.trade_date <= k.trade_date GROUP BY ALL
),
curve AS (
    SELECT broker_id, trade_date, CAST(cash AS DECIMAL(38,2)) AS cash,
           CAST(coalesce(value, 0) AS DECIMAL(38,2)) AS holdings_value,
           CAST(cash + coalesce(value, 0) AS DECIMAL(38,2)) AS equity
    FROM money LEFT JOIN shares USING (broker_id, trade_date)
)
SELECT *, CAST(greatest(0, max(equity) OVER (PARTITION BY broker_id ORDER BY trade_date)) - equity AS DECIMAL(38,2)) AS drawdown
FROM curve"""
