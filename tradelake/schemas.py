"""Declared schemas of the raw inputs and of the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
MONEY = T.DecimalType(20, 2)
RUNNING_MONEY = T.DecimalType(38, 2)

TRADES = T.StructType(
    [
        T.StructField("broker_id", T.StringType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq_no", T.IntegerType()),
        T.StructField("price", PRICE),
        T.StructField("buy_qty", T.IntegerType()),
        T.StructField("sell_qty", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("turnover", T.LongType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("price_change", PRICE),
        T.StructField("trade_count", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

TRADING_CALENDAR = T.StructType(
    [T.StructField("trade_date", T.DateType()), T.StructField("is_trading_day", T.BooleanType())]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_date", T.DateType()),
        T.StructField("period", T.StringType()),
    ]
)

DAILY_REPORT = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("broker_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("close", PRICE),
        T.StructField("total_buy", T.LongType()),
        T.StructField("total_cost", MONEY),
        T.StructField("total_sell", T.LongType()),
        T.StructField("total_proceeds", MONEY),
        T.StructField("net_position", T.LongType()),
        T.StructField("avg_buy_price", MONEY),
        T.StructField("avg_sell_price", MONEY),
        T.StructField("realized_pnl", MONEY),
        T.StructField("unrealized_pnl", MONEY),
        T.StructField("total_pnl", MONEY),
        T.StructField("return_rate", MONEY),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("broker_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("cum_cost", RUNNING_MONEY),
        T.StructField("cum_buy", T.LongType()),
        T.StructField("cum_proceeds", RUNNING_MONEY),
        T.StructField("cum_sell", T.LongType()),
        T.StructField("avg_buy_price", T.DoubleType()),
        T.StructField("avg_sell_price", T.DoubleType()),
        T.StructField("close", PRICE),
        T.StructField("cum_position", T.LongType()),
    ]
)

LATE_ROWS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("early_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_delay_days", T.IntegerType()),
    ]
)

TRADE_COLUMNS = TRADES.fieldNames()
QUOTE_COLUMNS = QUOTES.fieldNames()
DAILY_REPORT_COLUMNS = DAILY_REPORT.fieldNames()
HISTORY_COLUMNS = HISTORY.fieldNames()

# What source tables in the original layout call these columns; they record no arrival time.
ORIGINAL_TRADE_NAMES = {
    "broker_id": "bID",
    "stock_id": "sID",
    "trade_date": "Date",
    "seq_no": "sn",
    "buy_qty": "buy",
    "sell_qty": "sell",
}
ORIGINAL_QUOTE_NAMES = {
    "stock_id": "sID",
    "trade_date": "Date",
    "volume": "capacity",
    "price_change": "change",
    "trade_count": "transaction",
}

# Table name -> declared schema, for the inputs read by name from a folder.
TABLES = {
    "broker_trades": TRADES,
    "daily_quotes": QUOTES,
    "lake_files": LAKE_FILES,
    "run_requests": RUN_REQUESTS,
    "trading_calendar": TRADING_CALENDAR,
}
