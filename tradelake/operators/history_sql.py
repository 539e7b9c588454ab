"""Reference SQL (DuckDB dialect) for running histories and latest positions."""

from tradelake.operators.report_sql import REBUILD_REPORTS_SQL

PERIOD_PREFIX = "2020-10"
AS_OF_LITERAL = "DATE '2020-10-30'"


def history_sql(where: str = "", restart: str = "1") -> str:
    """Running history over report rows filtered by ``where``, anew for each value of ``restart``."""
    return f"""
WITH report_rows AS ({REBUILD_REPORTS_SQL}),
daily AS (
    SELECT stock_id, broker_id, trade_date, close, net_position, total_buy, total_sell,
           CAST(total_buy * avg_buy_price AS DECIMAL(38,2)) AS cost,
           CAST(total_sell * avg_sell_price AS DECIMAL(38,2)) AS proceeds
    FROM report_rows {where}
),
cum AS (
    SELECT stock_id, broker_id, trade_date, close,
           CAST(sum(cost) OVER w AS DECIMAL(38,2)) AS cum_cost,
           CAST(sum(total_buy) OVER w AS BIGINT) AS cum_buy,
           CAST(sum(proceeds) OVER w AS DECIMAL(38,2)) AS cum_proceeds,
           CAST(sum(total_sell) OVER w AS BIGINT) AS cum_sell,
           CAST(sum(net_position) OVER w AS BIGINT) AS cum_position
    FROM daily
    WINDOW w AS (PARTITION BY stock_id, broker_id, {restart} ORDER BY trade_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT stock_id, broker_id, trade_date, cum_cost, cum_buy, cum_proceeds, cum_sell,
       CASE WHEN cum_buy <> 0 THEN CAST(cum_cost AS DOUBLE) / cum_buy END AS avg_buy_price,
       CASE WHEN cum_sell <> 0 THEN CAST(cum_proceeds AS DOUBLE) / cum_sell END AS avg_sell_price,
       close, cum_position
FROM cum"""


HISTORY_REPORT_SQL = history_sql(f"WHERE starts_with(CAST(trade_date AS VARCHAR), '{PERIOD_PREFIX}')")

HISTORY_REPORT_ALL_SQL = history_sql()

HISTORY_UPSERT_DAY_SQL = f"SELECT * FROM ({HISTORY_REPORT_SQL}) h WHERE trade_date = {AS_OF_LITERAL}"

HISTORY_EXPORT_SQL = f"""
SELECT stock_id AS sID, broker_id AS bID, trade_date AS Date,
       CAST(cum_cost AS DOUBLE) AS cumsum_cost, cum_buy AS cumsum_buy,
       CAST(cum_proceeds AS DOUBLE) AS cumsum_recieve, cum_sell AS cumsum_sell,
       CAST(avg_buy_price AS FLOAT) AS avg_buy_price, CAST(avg_sell_price AS FLOAT) AS avg_sell_price,
       CAST(close AS FLOAT) AS close, CAST(cum_position AS FLOAT) AS cumsum_storage
FROM ({HISTORY_REPORT_SQL}) h"""

LATEST_POSITIONS_SQL = f"""
SELECT stock_id, broker_id, trade_date AS as_of, cum_position, cum_buy, cum_sell,
       avg_buy_price, avg_sell_price, close
FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, broker_id ORDER BY trade_date DESC) AS rk
      FROM ({HISTORY_REPORT_ALL_SQL}) h WHERE trade_date <= {AS_OF_LITERAL}) r
WHERE rk = 1"""
