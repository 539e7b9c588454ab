"""Reference SQL (DuckDB dialect) for the daily report and the views built on it.

The tables are registered as views under their own names.  Money is carried in
integer cents (HUGEINT) and every figure is one integer quotient rounded half
away from zero, mirroring the exact decimal path of the Spark operators.  The
report is written the long way, as three filtered classes and a UNION ALL, so it
also checks the single-projection rewrite.
"""

REPORT_DATE_LITERAL = "DATE '2020-10-30'"


def _round(p: str, q: str) -> str:
    """SQL for p/q rounded half away from zero to an integer; NULL when q = 0."""
    return (
        f"(CASE WHEN ({q}) <> 0 THEN sign({p}) * sign({q}) * "
        f"((2 * abs({p}) + abs({q})) // (2 * abs({q}))) END)"
    )


def _money(cents: str) -> str:
    return f"CAST(({cents}) / 100.0 AS DECIMAL(20,2))"


# Quotes with exact repeats collapsed and conflicting stock-days removed.
RESOLVED_QUOTES_SQL = """
    SELECT d.* FROM (SELECT DISTINCT * FROM daily_quotes) d
    JOIN (SELECT stock_id, trade_date FROM (SELECT DISTINCT * FROM daily_quotes) x
          GROUP BY stock_id, trade_date HAVING count(*) = 1) k
      ON d.stock_id = k.stock_id AND d.trade_date = k.trade_date"""

def report_body(prefix: str = "", trades: str = "broker_trades", quotes: str = "daily_quotes") -> str:
    """CTE definitions (no WITH) ending in ``<prefix>report``, over the given sources.

    ``trades`` and ``quotes`` are table names or parenthesised queries; the
    prefix keeps several instances apart in one statement.
    """
    p = prefix
    return f"""
{p}distinct_quotes AS (SELECT DISTINCT * FROM {quotes} q0),
{p}resolved_quotes AS (
    SELECT d.* FROM {p}distinct_quotes d
    JOIN (SELECT stock_id, trade_date FROM {p}distinct_quotes
          GROUP BY stock_id, trade_date HAVING count(*) = 1) k
      ON d.stock_id = k.stock_id AND d.trade_date = k.trade_date
),
{p}sums AS (
    SELECT stock_id, broker_id, trade_date,
           CAST(sum(buy_qty) AS BIGINT) AS b,
           CAST(sum(sell_qty) AS BIGINT) AS s,
           CAST(sum(buy_qty * price) * 100 AS HUGEINT) AS c,
           CAST(sum(sell_qty * price) * 100 AS HUGEINT) AS r
    FROM {trades} t0
    GROUP BY stock_id, broker_id, trade_date
),
{p}priced AS (
    SELECT x.*, q.open, q.close, CAST(q.close * 100 AS HUGEINT) AS close_c,
           x.b - x.s AS n,
           CASE WHEN x.b <> 0 AND x.c IS NOT NULL THEN x.c ELSE 0 END AS cd,
           CASE WHEN x.b <> 0 AND x.c IS NOT NULL THEN x.b ELSE 1 END AS bd
    FROM {p}sums x JOIN {p}resolved_quotes q USING (stock_id, trade_date)
    WHERE x.b - x.s IS NOT NULL
),
{p}terms AS (
    SELECT *, n * (close_c * bd - cd) AS u, r * bd + n * (close_c * bd - cd) AS t FROM {p}priced
),
{p}over_bought AS (
    SELECT *, r AS realized_c, {_round('u', 'bd')} AS unrealized_c, {_round('t', 'bd')} AS total_c,
           {_round('100 * t', 'bd * c')} AS return_c
    FROM {p}terms WHERE n > 0
),
{p}over_sold AS (
    SELECT *, r - c AS realized_c, 0 AS unrealized_c, r - c AS total_c,
           CASE WHEN sign(s) * sign(cd) * sign(bd) > 0 THEN {_round('100 * (r - c) * bd', 's * cd')} END AS return_c
    FROM {p}terms WHERE n < 0
),
{p}day_trade AS (
    SELECT *, r - c AS realized_c, 0 AS unrealized_c, r - c AS total_c, {_round('100 * (r - c)', 'c')} AS return_c
    FROM {p}terms WHERE n = 0
),
{p}classes AS (
    SELECT * FROM {p}over_bought UNION ALL SELECT * FROM {p}over_sold UNION ALL SELECT * FROM {p}day_trade
),
{p}report AS (
    SELECT stock_id, broker_id, trade_date, open, close,
           b AS total_buy, {_money('c')} AS total_cost, s AS total_sell, {_money('r')} AS total_proceeds,
           n AS net_position,
           coalesce({_money(_round('c', 'b'))}, 0) AS avg_buy_price,
           coalesce({_money(_round('r', 's'))}, 0) AS avg_sell_price,
           {_money('realized_c')} AS realized_pnl, {_money('unrealized_c')} AS unrealized_pnl,
           {_money('total_c')} AS total_pnl, {_money('return_c')} AS return_rate
    FROM {p}classes
)"""


def report_ctes(where: str = "") -> str:
    """``WITH`` clause ending in ``report``: the daily report over the filtered inputs."""
    body = report_body("", f"(SELECT * FROM broker_trades {where})", f"(SELECT * FROM daily_quotes {where})")
    return "WITH " + body.strip()


DAILY_REPORT_SQL = report_ctes(f"WHERE trade_date = {REPORT_DATE_LITERAL}") + "\nSELECT * FROM report"

REBUILD_REPORTS_SQL = report_ctes() + "\nSELECT * FROM report"

BROKER_TOTALS_SQL = f"""
WITH sums AS (
    SELECT stock_id, broker_id, trade_date,
           CAST(sum(buy_qty) AS BIGINT) AS b,
           CAST(sum(sell_qty) AS BIGINT) AS s,
           CAST(sum(buy_qty * price) * 100 AS HUGEINT) AS c,
           CAST(sum(sell_qty * price) * 100 AS HUGEINT) AS r
    FROM broker_trades GROUP BY stock_id, broker_id, trade_date
)
SELECT stock_id, broker_id, trade_date, b AS total_buy, {_money('c')} AS total_cost,
       s AS total_sell, {_money('r')} AS total_proceeds, b - s AS net_position,
       coalesce({_money(_round('c', 'b'))}, 0) AS avg_buy_price,
       coalesce({_money(_round('r', 's'))}, 0) AS avg_sell_price
FROM sums
"""

REPORT_PREVIEW_SQL = (
    report_ctes(f"WHERE trade_date = {REPORT_DATE_LITERAL}")
    + "\nSELECT * FROM report ORDER BY encode(stock_id), encode(broker_id) LIMIT 10"
)

DAILY_REPORT_EXPORT_SQL = (
    report_ctes(f"WHERE trade_date = {REPORT_DATE_LITERAL}")
    + """
SELECT stock_id AS sID, broker_id AS bID, trade_date AS Date, CAST(open AS FLOAT) AS open,
       CAST(close AS FLOAT) AS close, CAST(total_buy AS INTEGER) AS total_buy,
       CAST(total_cost AS FLOAT) AS total_cost, CAST(total_sell AS INTEGER) AS total_sell,
       CAST(total_proceeds AS FLOAT) AS total_recieve, CAST(net_position AS INTEGER) AS storage,
       CAST(avg_buy_price AS FLOAT) AS avg_buy_price, CAST(avg_sell_price AS FLOAT) AS avg_sell_price,
       CAST(realized_pnl AS FLOAT) AS realize_ProfitLoss, CAST(unrealized_pnl AS FLOAT) AS unrealize_ProfitLoss,
       CAST(total_pnl AS FLOAT) AS total_ProfitLoss, CAST(return_rate AS FLOAT) AS "return_rate_%"
FROM report"""
)
