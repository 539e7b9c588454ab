"""Reference SQL (DuckDB dialect) for the heavy-broker shares (computed exactly)."""

HEAVY_BROKERS_SQL = """
WITH g AS (SELECT strftime(trade_date, '%Y-%m') AS month, broker_id,
                  sum(coalesce(buy_qty, 0) + coalesce(sell_qty, 0)) AS gross
           FROM broker_trades GROUP BY ALL),
s AS (SELECT month, broker_id, CASE WHEN sum(gross) OVER (PARTITION BY month) <> 0
             THEN CAST(gross AS DOUBLE) / sum(gross) OVER (PARTITION BY month) END AS share FROM g)
SELECT month, broker_id, share FROM s WHERE share >= 0.01"""
