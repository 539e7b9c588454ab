"""Reference SQL (DuckDB dialect) for delivery bursts: every row in order of time."""

SOURCE_DELIVERY_BURSTS_SQL = """
WITH arrivals AS (SELECT 'broker_trades' AS dataset, recorded_at, trade_date FROM broker_trades
                  UNION ALL SELECT 'daily_quotes', recorded_at, trade_date FROM daily_quotes),
marked AS (SELECT *, CASE WHEN recorded_at <= lag(recorded_at) OVER (PARTITION BY dataset ORDER BY recorded_at)
                               + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM arrivals),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY dataset ORDER BY recorded_at) AS burst FROM marked),
bursts AS (SELECT dataset, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_rows,
                  count(DISTINCT trade_date) AS n_dates FROM numbered GROUP BY dataset, burst)
SELECT b.*, (SELECT count(*) FROM run_requests r
             WHERE r.requested_at >= b.started_at AND r.requested_at < b.ended_at
               AND r.job IN (CASE b.dataset WHEN 'broker_trades' THEN 'ingest_trades' ELSE 'ingest_quotes' END,
                             CASE b.dataset WHEN 'broker_trades' THEN 'backfill_trades' ELSE 'backfill_quotes' END)) AS runs_inside
FROM bursts b"""
