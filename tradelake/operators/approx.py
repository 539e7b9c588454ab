"""Cheap whole-history statistics: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog sketches, exact for small groups, and quantiles Spark's Greenwald-Khanna
summaries; both merge map-side partial states, so a stock that carries a large
share of all rows never brings its rows together in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import month_of

# Base-2 logarithm of the sketch's buckets; at 14 the standard error is about 0.8%, and
# groups of a few hundred values or fewer are counted exactly.
SKETCH_SIZE = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_brokers(trades: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct brokers per stock and month."""
    return (
        trades.withColumn("month", month_of(F.col("trade_date")))
        .groupBy("stock_id", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("broker_id", sketch_size)).cast("double").alias("est_brokers"))
    )


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shares per trade row per stock."""
    sized = trades.where(F.col("buy_qty").isNotNull() & F.col("sell_qty").isNotNull()).withColumn(
        "size", F.col("buy_qty").cast("bigint") + F.col("sell_qty").cast("bigint")
    )
    agg = sized.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "stock_id",
        "n_rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_brokers(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per month, brokers carrying at least ``min_share`` of all shares traded.

    Gross shares are summed per (month, broker) with map-side combining; the
    month total is a window over that small result (one row per broker), so
    the shares are exact.
    """
    gross = F.coalesce(F.col("buy_qty").cast("bigint"), F.lit(0)) + F.coalesce(F.col("sell_qty").cast("bigint"), F.lit(0))
    per_broker = (
        trades.withColumn("month", month_of(F.col("trade_date")))
        .groupBy("month", "broker_id")
        .agg(F.sum(gross).alias("gross"))
    )
    month_total = F.sum("gross").over(Window.partitionBy("month"))
    shares = per_broker.withColumn("total", month_total).withColumn(
        "share", F.when(F.col("total") != 0, F.col("gross").cast("double") / F.col("total").cast("double"))
    )
    return shares.where(F.col("share") >= min_share).select("month", "broker_id", "share")
