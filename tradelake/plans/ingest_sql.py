"""Reference SQL (DuckDB dialect) for what ingest and backfill jobs land."""

from tradelake.operators.coverage_sql import (
    LATE_RELOAD_DATES_SQL,
    MISSING_QUOTE_DATES_SQL,
    MISSING_TRADE_DATES_SQL,
    READY_DATES_SQL,
)
from tradelake.operators.report_sql import REBUILD_REPORTS_SQL, RESOLVED_QUOTES_SQL

DAY_LITERAL = "DATE '2020-10-30'"

_RESOLVED = RESOLVED_QUOTES_SQL

INGEST_TRADES_DAY_SQL = f"SELECT * FROM broker_trades WHERE trade_date = {DAY_LITERAL}"

INGEST_QUOTES_DAY_SQL = f"SELECT * FROM ({_RESOLVED}) q WHERE trade_date = {DAY_LITERAL}"

BACKFILL_TRADES_SQL = f"SELECT * FROM broker_trades WHERE trade_date IN (SELECT trade_date FROM ({MISSING_TRADE_DATES_SQL}) m)"

BACKFILL_QUOTES_SQL = f"SELECT * FROM ({_RESOLVED}) q WHERE trade_date IN (SELECT trade_date FROM ({MISSING_QUOTE_DATES_SQL}) m)"

LANDED_REPORTS_SQL = f"SELECT * FROM ({REBUILD_REPORTS_SQL}) r WHERE trade_date IN (SELECT ready_date FROM ({READY_DATES_SQL}) d)"

REFRESHED_REPORTS_SQL = f"{LANDED_REPORTS_SQL} AND trade_date IN (SELECT trade_date FROM ({LATE_RELOAD_DATES_SQL}) l)"
