"""Reference SQL (DuckDB dialect) for report revisions after late rows."""

from tradelake.operators.coverage_sql import LANDED_CTES
from tradelake.operators.report_sql import report_body

REPORT_REVISIONS_SQL = (
    "WITH "
    + LANDED_CTES.strip()
    + """,
dates AS (
    SELECT t.landed_date AS trade_date, t.landed_at AS tl, q.landed_at AS ql
    FROM landed t JOIN landed q ON t.landed_date = q.landed_date
    WHERE t.dataset = 'broker_trades' AND q.dataset = 'daily_quotes'
),
tr_all AS (SELECT b.* FROM broker_trades b JOIN dates d ON b.trade_date = d.trade_date),
tr_old AS (SELECT b.* FROM broker_trades b JOIN dates d ON b.trade_date = d.trade_date WHERE b.recorded_at <= d.tl),
q_all AS (SELECT x.* FROM daily_quotes x JOIN dates d ON x.trade_date = d.trade_date),
q_old AS (SELECT x.* FROM daily_quotes x JOIN dates d ON x.trade_date = d.trade_date WHERE x.recorded_at <= d.ql),"""
    + report_body("new_", "tr_all", "q_all")
    + ","
    + report_body("old_", "tr_old", "q_old")
    + """
SELECT coalesce(o.trade_date, n.trade_date) AS trade_date,
       count(o.stock_id) AS rows_before, count(n.stock_id) AS rows_after,
       count(*) FILTER (WHERE o.stock_id IS NULL) AS added,
       count(*) FILTER (WHERE n.stock_id IS NULL) AS removed,
       count(*) FILTER (WHERE o.stock_id IS NOT NULL AND n.stock_id IS NOT NULL AND (o.open IS DISTINCT FROM n.open OR o.close IS DISTINCT FROM n.close OR o.total_buy IS DISTINCT FROM n.total_buy OR o.total_cost IS DISTINCT FROM n.total_cost OR o.total_sell IS DISTINCT FROM n.total_sell OR o.total_proceeds IS DISTINCT FROM n.total_proceeds OR o.net_position IS DISTINCT FROM n.net_position OR o.avg_buy_price IS DISTINCT FROM n.avg_buy_price OR o.avg_sell_price IS DISTINCT FROM n.avg_sell_price OR o.realized_pnl IS DISTINCT FROM n.realized_pnl OR o.unrealized_pnl IS DISTINCT FROM n.unrealized_pnl OR o.total_pnl IS DISTINCT FROM n.total_pnl OR o.return_rate IS DISTINCT FROM n.return_rate)) AS changed,
       CAST(sum(o.total_pnl) AS DECIMAL(38,2)) AS pnl_before, CAST(sum(n.total_pnl) AS DECIMAL(38,2)) AS pnl_after
FROM old_report o FULL OUTER JOIN new_report n
  ON o.stock_id = n.stock_id AND o.broker_id = n.broker_id AND o.trade_date = n.trade_date
GROUP BY 1"""
)
