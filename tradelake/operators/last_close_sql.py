"""Reference SQL (DuckDB dialect) for the report at the last known close."""

from tradelake.operators.report_sql import RESOLVED_QUOTES_SQL, report_body

REPORTS_AT_LAST_CLOSE_SQL = f"""
WITH trusted AS ({RESOLVED_QUOTES_SQL}),
days AS (SELECT DISTINCT stock_id, trade_date FROM broker_trades),
marks AS (
    SELECT d.stock_id, d.trade_date, o.open, c.close, c.trade_date AS close_date
    FROM days d
    LEFT JOIN trusted o ON o.stock_id = d.stock_id AND o.trade_date = d.trade_date
    ASOF LEFT JOIN (SELECT * FROM trusted WHERE close IS NOT NULL) c
      ON c.stock_id = d.stock_id AND d.trade_date >= c.trade_date
),
{report_body("", "broker_trades", "marks").strip()}
SELECT r.stock_id, r.broker_id, r.trade_date, r.open, r.close, m.close_date,
       CAST(r.trade_date - m.close_date AS INTEGER) AS close_age_days,
       r.* EXCLUDE (stock_id, broker_id, trade_date, open, close)
FROM report r JOIN marks m USING (stock_id, trade_date)"""
