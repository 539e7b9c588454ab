"""Reference SQL (DuckDB dialect) for scheduler request handling."""

from tradelake.operators.coverage_sql import READY_DATES_SQL
from tradelake.operators.report_sql import REBUILD_REPORTS_SQL

_TARGET = "coalesce(requested_date, CAST(requested_at - INTERVAL 15 HOUR AS DATE))"

BUSINESS_DATES_SQL = """
SELECT run_id, requested_at, CAST(requested_at - INTERVAL 15 HOUR AS DATE) AS business_date,
       CAST(requested_at AS DATE) AS calendar_date
FROM run_requests"""

SCHEDULED_TRADING_DAYS_SQL = f"""
SELECT run_id, job, target_date,
       CASE WHEN target_date <= (SELECT max(trade_date) FROM trading_calendar)
            THEN (SELECT max(c.trade_date) FROM trading_calendar c WHERE c.is_trading_day AND c.trade_date <= target_date)
       END AS trading_day
FROM (SELECT run_id, job, {_TARGET} AS target_date FROM run_requests
      WHERE job IN ('ingest_trades', 'ingest_quotes', 'daily_report')) r"""

SCHEDULED_WORK_ITEMS_SQL = f"""
SELECT job, {_TARGET} AS target_date, count(*) AS n_requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM run_requests WHERE job IN ('ingest_trades', 'ingest_quotes', 'daily_report')
GROUP BY ALL"""

SCHEDULED_DAILY_REPORTS_SQL = f"""
WITH asked AS (SELECT run_id, {_TARGET} AS target_date FROM run_requests WHERE job = 'daily_report'),
ready AS ({READY_DATES_SQL}),
sizes AS (SELECT trade_date, count(*) AS n FROM ({REBUILD_REPORTS_SQL}) r GROUP BY trade_date)
SELECT a.run_id, a.target_date, a.target_date IN (SELECT ready_date FROM ready) AS inputs_ready,
       coalesce(s.n, 0) AS report_rows
FROM asked a LEFT JOIN sizes s ON s.trade_date = a.target_date"""
