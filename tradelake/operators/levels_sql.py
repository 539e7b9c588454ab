"""Reference SQL (DuckDB dialect) for totals at every level."""

TRADING_TOTALS_BY_LEVEL_SQL = """
SELECT stock_id, broker_id, month, CAST(coalesce(sum(buy_qty), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(sell_qty), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(buy_qty * price), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(coalesce(sum(sell_qty * price), 0) AS DECIMAL(38,2)) AS sold_value,
       count(DISTINCT trade_date) AS n_days, count(DISTINCT stock) AS n_stocks, count(DISTINCT broker) AS n_brokers
FROM (SELECT *, stock_id AS stock, broker_id AS broker, strftime(trade_date, '%Y-%m') AS month FROM broker_trades)
GROUP BY CUBE (stock_id, broker_id, month) HAVING count(*) > 0"""
