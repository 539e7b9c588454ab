"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from tradelake.operators.report_sql import RESOLVED_QUOTES_SQL

_RESOLVED = f"resolved_quotes AS ({RESOLVED_QUOTES_SQL}\n)"

_REASON = """CASE WHEN price IS NULL THEN 'null_price'
            WHEN price <= 0 THEN 'nonpositive_price'
            WHEN buy_qty IS NULL OR sell_qty IS NULL THEN 'null_quantity'
            WHEN buy_qty < 0 OR sell_qty < 0 THEN 'negative_quantity' END"""

CONFORM_TRADES_SQL = f"""
SELECT broker_id, stock_id, trade_date, seq_no, price, buy_qty, sell_qty, recorded_at
FROM broker_trades WHERE ({_REASON}) IS NULL"""

TRADE_QUALITY_ISSUES_SQL = f"""
SELECT * FROM (
    SELECT broker_id, stock_id, trade_date, seq_no, price, buy_qty, sell_qty, recorded_at, {_REASON} AS reason
    FROM broker_trades) t
WHERE reason IS NOT NULL"""

QUOTE_QUALITY_ISSUES_SQL = """
WITH conflicts AS (
    SELECT stock_id, trade_date FROM (SELECT DISTINCT * FROM daily_quotes) d
    GROUP BY stock_id, trade_date HAVING count(*) > 1
),
tagged AS (
    SELECT q.stock_id, q.trade_date, 'conflicting_duplicate' AS reason
    FROM daily_quotes q JOIN conflicts c ON q.stock_id = c.stock_id AND q.trade_date = c.trade_date
    UNION ALL SELECT stock_id, trade_date, 'high_below_low' FROM daily_quotes WHERE high < low
    UNION ALL SELECT stock_id, trade_date, 'close_outside_range' FROM daily_quotes
        WHERE high >= low AND (close < low OR close > high)
    UNION ALL SELECT stock_id, trade_date, 'missing_prices' FROM daily_quotes
        WHERE volume > 0 AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)
    UNION ALL SELECT stock_id, trade_date, 'prices_without_volume' FROM daily_quotes
        WHERE volume = 0 AND (open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL)
)
SELECT stock_id, trade_date, reason, count(*) AS n_rows FROM tagged GROUP BY ALL"""

DUPLICATE_TRADE_REPORT_SQL = """
WITH d AS (SELECT trade_date, count(*) AS copies FROM broker_trades
           GROUP BY broker_id, stock_id, trade_date, seq_no, price, buy_qty, sell_qty, recorded_at)
SELECT trade_date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM d GROUP BY trade_date"""

LATE_TRADE_ROWS_SQL = """
WITH r AS (SELECT trade_date, CAST(recorded_at - INTERVAL 15 HOUR AS DATE) - trade_date AS delay FROM broker_trades)
SELECT trade_date, count(*) AS n_rows, count(*) FILTER (WHERE delay < 0) AS early_rows,
       count(*) FILTER (WHERE delay > 0) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY trade_date"""

BROKER_CODE_VARIANTS_SQL = """
WITH s AS (SELECT broker_id, count(*) AS n,
                  upper(regexp_replace(broker_id, '^\\s+|\\s+$', '', 'g')) AS broker_code
           FROM broker_trades GROUP BY broker_id)
SELECT broker_code, list_sort(list(broker_id)) AS variants, CAST(count(*) AS INTEGER) AS n_variants,
       CAST(sum(CASE WHEN broker_id <> broker_code THEN n ELSE 0 END) AS BIGINT) AS odd_rows
FROM s GROUP BY broker_code HAVING count(*) >= 2"""

QUOTE_TRADE_RECONCILIATION_SQL = f"""
WITH {_RESOLVED},
shares AS (SELECT stock_id, trade_date, CAST(sum(buy_qty) AS BIGINT) AS bought, CAST(sum(sell_qty) AS BIGINT) AS sold
           FROM broker_trades GROUP BY stock_id, trade_date)
SELECT coalesce(s.stock_id, q.stock_id) AS stock_id, coalesce(s.trade_date, q.trade_date) AS trade_date,
       q.volume AS quote_volume, s.bought, s.sold, s.bought - q.volume AS buy_gap, s.sold - q.volume AS sell_gap
FROM shares s FULL OUTER JOIN resolved_quotes q ON s.stock_id = q.stock_id AND s.trade_date = q.trade_date"""

OFF_RANGE_TRADES_SQL = f"""
WITH {_RESOLVED}
SELECT t.*, q.low, q.high
FROM broker_trades t JOIN resolved_quotes q ON t.stock_id = q.stock_id AND t.trade_date = q.trade_date
WHERE q.low IS NOT NULL AND q.high IS NOT NULL AND q.high >= q.low AND t.price IS NOT NULL
  AND (t.price < q.low OR t.price > q.high)"""

QUOTE_CHANGE_CHECK_SQL = f"""
WITH {_RESOLVED},
c AS (SELECT stock_id, trade_date, close, price_change,
             lag(close) OVER (PARTITION BY stock_id ORDER BY trade_date) AS prev_close
      FROM resolved_quotes WHERE close IS NOT NULL)
SELECT stock_id, trade_date, close, prev_close, price_change, close - prev_close AS expected_change
FROM c WHERE prev_close IS NOT NULL AND price_change IS DISTINCT FROM close - prev_close"""

QUOTE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM daily_quotes),
spans AS (SELECT stock_id, min(trade_date) AS first_day, max(trade_date) AS last_day FROM daily_quotes GROUP BY stock_id)
SELECT s.stock_id, d.trade_date
FROM spans s JOIN days d ON d.trade_date BETWEEN s.first_day AND s.last_day
WHERE NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.stock_id = s.stock_id AND q.trade_date = d.trade_date)"""

REPORT_COVERAGE_SQL = """
WITH sums AS (SELECT stock_id, trade_date, broker_id, sum(buy_qty) - sum(sell_qty) AS net
              FROM broker_trades GROUP BY stock_id, trade_date, broker_id),
status AS (SELECT stock_id, trade_date, count(*) = 1 AS consistent
           FROM (SELECT DISTINCT * FROM daily_quotes) d GROUP BY stock_id, trade_date)
SELECT s.trade_date, count(*) AS positions,
       count(*) FILTER (WHERE q.consistent AND s.net IS NOT NULL) AS reported,
       count(*) FILTER (WHERE q.consistent IS NULL) AS without_quote,
       count(*) FILTER (WHERE q.consistent = false) AS conflicting_quote,
       count(*) FILTER (WHERE q.consistent AND s.net IS NULL) AS null_net_position
FROM sums s LEFT JOIN status q ON s.stock_id = q.stock_id AND s.trade_date = q.trade_date
GROUP BY s.trade_date"""

TRADE_QUARANTINE_SUMMARY_SQL = f"""
SELECT trade_date, reason, count(*) AS n_rows, count(DISTINCT stock_id) AS n_stocks
FROM ({TRADE_QUALITY_ISSUES_SQL}) q GROUP BY trade_date, reason"""
