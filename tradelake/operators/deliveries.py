"""When the source delivers its rows, and which scheduled loads ran into a delivery.

Rows recorded within ``gap`` of each other form a burst.  Sorting all rows by time would put a
whole table into one task.  Instead time is cut into slots as long as the gap: rows of one slot
are never further apart than that, so they belong to one burst and are combined where they are
read.  Only the slots, as many as the calendar allows, are then chained into bursts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = "30 minutes"

# The scheduler's jobs that load each dataset.
LOADS = {
    "broker_trades": ("ingest_trades", "backfill_trades"),
    "daily_quotes": ("ingest_quotes", "backfill_quotes"),
}


def _slots(df: DataFrame, dataset: str, gap: str) -> DataFrame:
    """The rows of a table per slot of time: first, last, count and trade dates."""
    slot = F.window("recorded_at", gap)["start"].alias("slot")
    per_date = df.groupBy(slot, "trade_date").agg(
        F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    return per_date.groupBy("slot").agg(
        F.lit(dataset).alias("dataset"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.collect_set("trade_date").alias("dates"),
    )


def source_delivery_bursts(tables: dict[str, DataFrame], requests: DataFrame, gap: str = GAP) -> DataFrame:
    """Per dataset and burst: its span, rows, trade dates, and loads requested while it ran.

    ``tables`` maps each dataset to its rows.  A load asked for at the moment a burst ends no
    longer runs into it.
    """
    slots = reduce(DataFrame.unionByName, [_slots(df, name, gap) for name, df in tables.items()])
    in_time = Window.partitionBy("dataset").orderBy("slot")
    begins = F.col("first") > F.lag("last").over(in_time) + F.expr(f"INTERVAL {gap}")
    starts = F.when(F.coalesce(begins, F.lit(True)), F.col("first"))
    chained = slots.withColumn("starts", starts).withColumn("started_at", F.last("starts", ignorenulls=True).over(in_time))
    bursts = chained.groupBy("dataset", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("n").alias("n_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("bigint").alias("n_dates"),
    )
    # A load and the burst it runs into share a slot, which holds rows of no other burst.
    jobs = [F.when(F.col("job").isin(*LOADS[name]), F.lit(name)) for name in tables]
    loads = requests.select(F.coalesce(*jobs).alias("dataset"), "requested_at", F.window("requested_at", gap)["start"].alias("slot"))
    met = loads.join(chained.select("dataset", "slot", "started_at"), ["dataset", "slot"]).join(
        bursts.select("dataset", "started_at", "ended_at"), ["dataset", "started_at"]
    )
    inside = met.where((F.col("requested_at") >= F.col("started_at")) & (F.col("requested_at") < F.col("ended_at")))
    counted = inside.groupBy("dataset", "started_at").agg(F.count(F.lit(1)).alias("runs"))
    return bursts.join(counted, ["dataset", "started_at"], "left").select(
        "dataset", "started_at", "ended_at", "n_rows", "n_dates", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs_inside")
    )
