"""Running positions kept current while trades and quotes arrive, in any order.

Trades and quotes are kept as they arrive, by month and batch; a replayed batch replaces its
own.  A batch changes running totals from its earliest day on, so the months from there are
computed anew and replaced, continuing from each pair's last row before them.  A batch of today's
rows thus costs a month's work, and a backlog is taken up in one pass over it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.history import PAIR, accumulate, history_inputs
from tradelake.operators.report import price_positions
from tradelake.operators.totals import average_price, trade_sums
from tradelake.schemas import HISTORY, QUOTE_COLUMNS, QUOTES, TRADE_COLUMNS, TRADES
from tradelake.sources.lake import overwrite_days, read_lake
from tradelake.streaming.jobs import BATCH, DEFAULT_INTERVAL, set_trigger

KIND, MONTH = "kind", "month"
_MONTH_FIELD = T.StructField(MONTH, T.DateType())
# What the folders of stored arrivals are named by.
_ARRIVAL = T.StructType([T.StructField(KIND, T.StringType()), _MONTH_FIELD, T.StructField(BATCH, T.LongType())])


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.trunc("trade_date", "month"))


def _arrivals(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Both inputs as one stream, each with its own columns."""
    inputs = {"trade": trades.select(*TRADE_COLUMNS), "quote": quotes.select(*QUOTE_COLUMNS)}
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [_by_month(rows).withColumn(KIND, F.lit(kind)) for kind, rows in inputs.items()]
    )


def _months(rows: DataFrame) -> list[dt.date]:
    """The months of stored rows, read from their folders' names; the calendar bounds them."""
    return sorted(r[0] for r in rows.select(MONTH).distinct().collect() if r[0] is not None)


def _balances(history: DataFrame) -> DataFrame:
    """Each pair's last running totals, as if they were the amounts of that day."""
    last = history.groupBy(*PAIR).agg(F.max_by(F.struct(*[c for c in HISTORY.names if c not in PAIR]), "trade_date").alias("last"))
    return last.select(
        *PAIR,
        "last.trade_date",
        F.col("last.cum_buy").alias("total_buy"),
        F.col("last.cum_sell").alias("total_sell"),
        F.col("last.cum_position").alias("net_position"),
        "last.close",
        F.col("last.cum_cost").alias("cost"),
        F.col("last.cum_proceeds").alias("proceeds"),
    )


def maintain_histories(
    trades: DataFrame, quotes: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Keep the running history below ``root`` current with each batch of trades and quotes."""
    arrivals_root, history_root = f"{root.rstrip('/')}/arrivals", f"{root.rstrip('/')}/history"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        kept.partitionBy(KIND, MONTH, BATCH).parquet(arrivals_root)
        touched = _months(read_lake(spark, arrivals_root, _ARRIVAL).where(F.col(BATCH) == batch_id))
        if not touched:
            return
        since = F.lit(touched[0])

        def seen(kind: str, schema: T.StructType) -> DataFrame:
            rows = read_lake(spark, arrivals_root, T.StructType([*schema, *_ARRIVAL]))
            return rows.where((F.col(KIND) == kind) & (F.col(MONTH) >= since)).select(*schema.names)

        priced = price_positions(trade_sums(seen("trade", TRADES)), seen("quote", QUOTES)).withColumns(
            {
                "avg_buy_price": average_price("total_cost", "total_buy"),
                "avg_sell_price": average_price("total_proceeds", "total_sell"),
            }
        )
        stored = read_lake(spark, history_root, T.StructType([*HISTORY, _MONTH_FIELD]))
        amounts = history_inputs(priced).unionByName(_balances(stored.where(F.col(MONTH) < since)))
        rows = _by_month(accumulate(amounts)).where(F.col(MONTH) >= since)
        overwrite_days(rows, history_root, MONTH, rearrange=False, days=_months(stored.where(F.col(MONTH) >= since)))

    writer = _arrivals(trades, quotes).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return set_trigger(writer, available_now, interval).start()


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """The running history as of the last batch."""
    return read_lake(spark, f"{root.rstrip('/')}/history", HISTORY)
