"""Reference SQL (DuckDB dialect) for the lake-coverage operators."""

LANDED_CTES = r"""
rel AS (
    SELECT *,
        CASE WHEN starts_with(path, '/lake/raw/broker_trades/') THEN 'broker_trades'
             WHEN starts_with(path, '/lake/raw/daily_quotes/') THEN 'daily_quotes' END AS dataset,
        CASE WHEN starts_with(path, '/lake/raw/broker_trades/') THEN substr(path, length('/lake/raw/broker_trades/') + 1)
             WHEN starts_with(path, '/lake/raw/daily_quotes/') THEN substr(path, length('/lake/raw/daily_quotes/') + 1) END AS below
    FROM lake_files
),
cls AS (
    SELECT dataset, path, is_dir, modified_at, n_rows, below,
        try_cast(nullif(regexp_extract(below, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE) AS day,
        string_split(below, '/') AS parts
    FROM rel WHERE dataset IS NOT NULL AND below <> ''
),
flags AS (
    SELECT *, parts[len(parts)] AS fname,
        len(list_filter(parts, lambda c: starts_with(c, '.'))) > 0 AS hidden,
        len(list_filter(parts, lambda c: starts_with(c, '.') OR starts_with(c, '_'))) > 0 AS private,
        list_contains(parts, '_temporary') AS in_tmp
    FROM cls WHERE day IS NOT NULL
),
files AS (
    SELECT *,
        (NOT is_dir AND ends_with(fname, '.parquet') AND NOT private AND coalesce(n_rows > 0, false)) AS counting,
        (NOT is_dir AND ends_with(fname, '.parquet') AND in_tmp) AS uncommitted,
        (NOT is_dir AND ends_with(fname, '.parquet') AND NOT in_tmp AND coalesce(n_rows = 0, false)) AS zero_rows,
        (NOT is_dir AND fname = '_SUCCESS') AS success
    FROM flags
),
landed AS (
    SELECT dataset, day AS landed_date, count(*) AS n_files, CAST(sum(n_rows) AS BIGINT) AS n_rows,
           max(modified_at) AS landed_at
    FROM files WHERE counting GROUP BY dataset, day
)"""

WITH_LANDED = "WITH " + LANDED_CTES.strip()

LANDED_DATES_SQL = WITH_LANDED + "\nSELECT dataset, landed_date, n_files, n_rows FROM landed"

READY_DATES_SQL = WITH_LANDED + """
SELECT landed_date AS ready_date FROM landed WHERE dataset = 'broker_trades'
INTERSECT
SELECT landed_date FROM landed WHERE dataset = 'daily_quotes'"""

MISSING_TRADE_DATES_SQL = WITH_LANDED + """
SELECT DISTINCT trade_date FROM broker_trades
WHERE trade_date NOT IN (SELECT landed_date FROM landed WHERE dataset = 'broker_trades')"""

MISSING_QUOTE_DATES_SQL = WITH_LANDED + """
SELECT DISTINCT trade_date FROM daily_quotes
WHERE trade_date > DATE '2020-05-22'
  AND trade_date NOT IN (SELECT landed_date FROM landed WHERE dataset = 'daily_quotes')"""

LAKE_HEALTH_SQL = WITH_LANDED + """
SELECT dataset, day,
       count(*) FILTER (WHERE counting) AS committed_files,
       CAST(coalesce(sum(n_rows) FILTER (WHERE counting), 0) AS BIGINT) AS committed_rows,
       count(*) FILTER (WHERE uncommitted) AS uncommitted_files,
       count(*) FILTER (WHERE zero_rows) AS zero_row_files,
       bool_or(success) AS has_success,
       CASE WHEN count(*) FILTER (WHERE counting) > 0 THEN 'landed'
            WHEN count(*) FILTER (WHERE uncommitted) > 0 THEN 'uncommitted' ELSE 'empty' END AS status
FROM files WHERE NOT hidden
GROUP BY dataset, day"""

SOURCE_DATES_SQL = """
SELECT 'broker_trades' AS dataset, trade_date, count(*) AS n_rows, max(recorded_at) AS last_recorded_at
FROM broker_trades GROUP BY trade_date
UNION ALL
SELECT 'daily_quotes', trade_date, count(*), max(recorded_at) FROM daily_quotes GROUP BY trade_date"""

LATE_RELOAD_DATES_SQL = WITH_LANDED + """,
src AS (
    SELECT 'broker_trades' AS dataset, trade_date, recorded_at FROM broker_trades
    UNION ALL
    SELECT 'daily_quotes', trade_date, recorded_at FROM daily_quotes
)
SELECT l.dataset, l.landed_date AS trade_date, l.landed_at, max(s.recorded_at) AS last_recorded_at,
       count(*) FILTER (WHERE s.recorded_at > l.landed_at) AS late_rows
FROM landed l JOIN src s ON s.dataset = l.dataset AND s.trade_date = l.landed_date
GROUP BY l.dataset, l.landed_date, l.landed_at
HAVING count(*) FILTER (WHERE s.recorded_at > l.landed_at) > 0"""

TRADING_DAY_STATUS_SQL = WITH_LANDED + """,
src AS (
    SELECT 'broker_trades' AS dataset, trade_date, count(*) AS n FROM broker_trades GROUP BY trade_date
    UNION ALL
    SELECT 'daily_quotes', trade_date, count(*) FROM daily_quotes GROUP BY trade_date
),
keys AS (
    SELECT dataset, trade_date FROM src WHERE trade_date IS NOT NULL
    UNION
    SELECT dataset, landed_date FROM landed
    UNION
    SELECT unnest(['broker_trades', 'daily_quotes']), trade_date FROM trading_calendar
    WHERE is_trading_day AND trade_date BETWEEN (SELECT min(trade_date) FROM src) AND (SELECT max(trade_date) FROM src)
)
SELECT k.dataset, k.trade_date,
       k.trade_date IN (SELECT trade_date FROM trading_calendar WHERE is_trading_day) AS is_trading_day,
       coalesce(s.n, 0) AS source_rows, l.landed_date IS NOT NULL AS landed,
       CASE WHEN l.landed_date IS NOT NULL THEN 'landed' WHEN s.n > 0 THEN 'not_landed' ELSE 'not_delivered' END AS status
FROM keys k LEFT JOIN src s ON s.dataset = k.dataset AND s.trade_date = k.trade_date
LEFT JOIN landed l ON l.dataset = k.dataset AND l.landed_date = k.trade_date"""
