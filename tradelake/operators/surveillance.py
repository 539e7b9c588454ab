"""Surveillance: broker-stock-days that depart sharply from the pair's own history.

For each (stock_id, broker_id), a day's gross shares (bought plus sold) and net
position are compared with the same pair's previous ``lookback`` active days:
the z-score against their mean and standard deviation.  A day is flagged when
the pair has at least ``min_history`` earlier days and either z-score reaches
``threshold`` in absolute value.  Each window holds one pair's days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK = 20
MIN_HISTORY = 5
THRESHOLD = 3.0


def unusual_broker_activity(
    totals: DataFrame, lookback: int = LOOKBACK, min_history: int = MIN_HISTORY, threshold: float = THRESHOLD
) -> DataFrame:
    gross = (F.coalesce("total_buy", F.lit(0)) + F.coalesce("total_sell", F.lit(0))).cast("double")
    net = F.col("net_position").cast("double")
    days = totals.where(F.col("net_position").isNotNull()).select(
        "stock_id", "broker_id", "trade_date", gross.alias("gross"), net.alias("net")
    )
    past = Window.partitionBy("stock_id", "broker_id").orderBy("trade_date").rowsBetween(-lookback, -1)
    stats = days.select(
        "*",
        F.count("gross").over(past).alias("n_history"),
        F.avg("gross").over(past).alias("gross_mean"),
        F.stddev_pop("gross").over(past).alias("gross_std"),
        F.avg("net").over(past).alias("net_mean"),
        F.stddev_pop("net").over(past).alias("net_std"),
    )

    def z(value: str, mean: str, std: str):
        # A steady history has little spread or none; a tenth of its level is the least that counts.
        spread = F.greatest(F.col(std), F.abs(F.col(mean)) / 10, F.lit(1.0))
        return (F.col(value) - F.col(mean)) / spread

    scored = stats.withColumn("gross_z", z("gross", "gross_mean", "gross_std")).withColumn(
        "net_z", z("net", "net_mean", "net_std")
    )
    flagged = (F.col("n_history") >= min_history) & (
        (F.abs(F.col("gross_z")) >= threshold) | (F.abs(F.col("net_z")) >= threshold)
    )
    return scored.where(flagged).select(
        "stock_id",
        "broker_id",
        "trade_date",
        F.col("gross").cast("bigint").alias("gross_shares"),
        F.col("net").cast("bigint").alias("net_position"),
        "n_history",
        "gross_mean",
        "gross_z",
        "net_mean",
        "net_z",
    )
