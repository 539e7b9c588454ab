"""Reference SQL (DuckDB dialect) for what the streams leave once all input is read."""

from tradelake.operators.quality_sql import LATE_TRADE_ROWS_SQL
from tradelake.operators.report_sql import REBUILD_REPORTS_SQL, RESOLVED_QUOTES_SQL

STREAMED_TRADES_SQL = "SELECT * FROM broker_trades"

STREAMED_QUOTES_SQL = RESOLVED_QUOTES_SQL

STREAMED_REPORTS_SQL = REBUILD_REPORTS_SQL

STREAMED_LATE_ROWS_SQL = LATE_TRADE_ROWS_SQL
