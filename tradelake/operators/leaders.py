"""Brokers whose purchases others follow on the next trading day.

A follower enters a stock the day after a leader bought it.  What chance would bring, from how
often both buy that stock at all, is taken off.  The links that remain form a directed graph in
which a broker ranks high if it is followed by brokers who are followed themselves.

Every purchase is read once: a stock's purchases form a table of days by brokers, and products
of such tables count all pairs of brokers at a time.  Tasks add up the counts of their stocks, so
what leaves a task is bounded by the number of pairs of brokers, whatever the trading.  An
exchange's brokers are some thousands at most and new data brings none, so the ranking itself is
computed on the finished table of pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The function below runs in Python workers; shipping this module by value means that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85
PAIRS = "follower int, leader int, n long, chance double"


def _pair_counter(brokers: int, days: int):
    """Counts, over a task's stocks, how often each broker entered after each other one bought.

    ``chance`` is the number of such pairs expected, times the number of days but one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, chance = np.zeros((brokers, brokers)), np.zeros((brokers, brokers))

        def add(stock: pd.DataFrame) -> None:
            who, at = np.unique(stock["broker"].to_numpy(), return_inverse=True)
            bought = np.zeros((days, len(who)))
            bought[stock["day"].to_numpy() - 1, at] = 1
            entered, before = bought[1:] * (1 - bought[:-1]), bought[:-1]
            pairs = np.ix_(who, who)
            n[pairs] += entered.T @ before
            chance[pairs] += np.outer(entered.sum(0), before.sum(0))

        pending: list[pd.DataFrame] = []
        for batch in batches:
            for stock, rows in batch.groupby("stock_id", sort=False):
                if pending and pending[0]["stock_id"].iloc[0] != stock:
                    add(pd.concat(pending))
                    pending = []
                pending.append(rows)
        if pending:
            add(pd.concat(pending))
        follower, leader = np.nonzero(n + chance)
        found = {"follower": follower, "leader": leader, "n": n[follower, leader], "chance": chance[follower, leader]}
        yield pd.DataFrame(found).astype({"n": "int64"})

    return count


def link_scores(weights: np.ndarray) -> np.ndarray:
    """PageRank of a dense table of link weights, from row to column, by power iteration.

    Rows without links give their score to all alike.  Scores add up to 1.
    """
    size = len(weights)
    given = weights.sum(1)
    shares = np.divide(weights, given[:, None], out=np.zeros_like(weights), where=given[:, None] > 0)
    scores = np.full(size, 1 / max(size, 1))
    while True:
        spread = scores @ shares + scores[given == 0].sum() / max(size, 1)
        updated = (1 - DAMPING) / max(size, 1) + DAMPING * spread
        if np.abs(updated - scores).sum() < 1e-15 * max(size, 1):
            return updated
        scores = updated


def broker_leaders(totals: DataFrame, trades: DataFrame) -> DataFrame:
    """Every broker that ever bought, its rank score, and how often others followed it.

    ``totals`` has a row per stock, broker and day with ``net_position``; trading days are
    those of ``trades``.  Without purchases there are no rows.
    """
    spark = totals.sparkSession
    days = [r["trade_date"] for r in trades.select("trade_date").distinct().orderBy("trade_date").collect()]
    buys = totals.where(F.col("net_position") > 0).select("stock_id", "broker_id", "trade_date")
    brokers = [r["broker_id"] for r in buys.select("broker_id").distinct().orderBy("broker_id").collect()]
    day_numbers = spark.createDataFrame([(d, i) for i, d in enumerate(days, 1)], "trade_date date, day int")
    broker_numbers = spark.createDataFrame([(b, i) for i, b in enumerate(brokers)], "broker_id string, broker int")
    numbered = buys.join(F.broadcast(day_numbers), "trade_date").join(F.broadcast(broker_numbers), "broker_id")
    by_stock = numbered.select("stock_id", "broker", "day").repartition("stock_id").sortWithinPartitions("stock_id")
    counted = by_stock.mapInPandas(_pair_counter(len(brokers), len(days)), PAIRS)
    pairs = counted.groupBy("follower", "leader").agg(F.sum("n").alias("n"), F.sum("chance").alias("chance"))
    links = pairs.where("follower <> leader").toPandas()
    follower, leader = links["follower"].to_numpy(int), links["leader"].to_numpy(int)
    weights = np.zeros((len(brokers), len(brokers)))
    weights[follower, leader] = np.maximum(links["n"].to_numpy(float) - links["chance"].to_numpy(float) / max(len(days) - 1, 1), 0)
    followed = np.bincount(leader, links["n"].to_numpy(float), len(brokers)).astype(int)
    rows = zip(brokers, link_scores(weights).tolist(), followed.tolist())
    return spark.createDataFrame(list(rows), "broker_id string, score double, times_followed long")
