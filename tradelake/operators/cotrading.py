"""Groups of brokers that keep accumulating the same stocks on the same days.

Two brokers are linked when they were both net buyers of the same stock on at
least ``k`` distinct days; the groups are the connected parts of that graph,
named by their smallest broker code.

Counting shared days is a sparse matrix product.  Events (stock-days with their
net buyers, at most one row per broker) are hash-partitioned by stock-day and
sorted; each Arrow batch turns its events into broker-pair counts with numpy
and emits one row per distinct pair with its count, so pairs are combined
before they are shuffled and no event's pairs ever travel as rows.  A final
aggregation sums the partial counts per pair.

Components are found by iterative minimum-label propagation over the link
table: every broker takes the smallest label among itself and its neighbours
until nothing changes.  Each round is cut from its lineage with a reliable
checkpoint, so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import shared_dir

# The batch functions below run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_DAYS = 20


def _pair_counts(batches):
    """(a, b, n): broker-id pairs (a < b) sharing events, counted per batch."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        if batch.empty:
            continue
        event = batch["event"].to_numpy()
        ids = batch["bid"].to_numpy()
        starts = np.flatnonzero(np.r_[True, event[1:] != event[:-1]])
        ends = np.r_[starts[1:], len(batch)]
        # The last event may continue in the next batch.
        pending = batch.iloc[starts[-1]:]
        firsts, seconds = [], []
        for s, e in zip(starts[:-1], ends[:-1]):
            if e - s > 1:
                members = ids[s:e]
                i, j = np.triu_indices(e - s, 1)
                firsts.append(members[i])
                seconds.append(members[j])
        yield _counted(firsts, seconds)
    if pending is not None and len(pending) > 1:
        members = pending["bid"].to_numpy()
        i, j = np.triu_indices(len(members), 1)
        yield _counted([members[i]], [members[j]])


def _counted(firsts, seconds) -> pd.DataFrame:
    if not firsts:
        return pd.DataFrame({"a": pd.Series([], dtype="int64"), "b": pd.Series([], dtype="int64"), "n": pd.Series([], dtype="int64")})
    pairs = np.stack([np.concatenate(firsts), np.concatenate(seconds)], axis=1)
    unique, counts = np.unique(pairs, axis=0, return_counts=True)
    return pd.DataFrame({"a": unique[:, 0], "b": unique[:, 1], "n": counts.astype("int64")})


def cotrading_links(totals: DataFrame, k: int = MIN_SHARED_DAYS) -> DataFrame:
    """(broker_a, broker_b, shared_days) for linked brokers, broker_a < broker_b."""
    # Broker totals hold one row per stock, broker and day.
    buys = totals.where(F.col("net_position") > 0).select("stock_id", "trade_date", "broker_id")
    # Numeric ids keep the per-event pair arrays compact; names are restored after counting.
    # Generated ids are not stable under recomputation, so the id table (one row
    # per broker) is materialised once and every use reads the same ids.
    shared_dir(totals.sparkSession)
    ids = buys.select("broker_id").distinct().withColumn("bid", F.monotonically_increasing_id()).checkpoint(eager=True)
    events = (
        buys.join(ids, "broker_id")
        .select(F.concat_ws("|", "stock_id", F.col("trade_date").cast("string")).alias("event"), "bid")
        .repartition("event")
        .sortWithinPartitions("event", "bid")
    )
    partial = events.mapInPandas(_pair_counts, "a long, b long, n long")
    counted = partial.groupBy("a", "b").agg(F.sum("n").alias("shared_days")).where(F.col("shared_days") >= k)
    named_a = ids.select(F.col("bid").alias("a"), F.col("broker_id").alias("broker_a"))
    named_b = ids.select(F.col("bid").alias("b"), F.col("broker_id").alias("broker_b"))
    named = counted.join(named_a, "a").join(named_b, "b")
    return named.select(
        F.least("broker_a", "broker_b").alias("broker_a"),
        F.greatest("broker_a", "broker_b").alias("broker_b"),
        "shared_days",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(broker_id, component, component_size) by minimum-label propagation.

    Labels only decrease, so the rounds end after at most the longest shortest
    path of a component; there is no round limit that could cut a result short.
    """
    spark = links.sparkSession
    shared_dir(spark)
    edges = links.select(F.col("broker_a").alias("src"), F.col("broker_b").alias("dst"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint(eager=True)
    labels = edges.select(F.col("src").alias("broker_id")).distinct().withColumn("label", F.col("broker_id"))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = edges.join(labels.withColumnRenamed("broker_id", "src"), "src").select(
            F.col("dst").alias("broker_id"), "label"
        )
        updated = (
            labels.unionByName(offered)
            .groupBy("broker_id")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "broker_id").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("broker_id", F.col("label").alias("component"), "component_size")


def broker_cotrading_components(totals: DataFrame, k: int = MIN_SHARED_DAYS) -> DataFrame:
    return connected_components(cotrading_links(totals, k))
