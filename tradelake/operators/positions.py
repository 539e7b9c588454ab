"""Average-cost profit and loss carried across days.

The daily report looks at each day alone.  This view carries each
(stock_id, broker_id) position from day to day and values it with the average
cost method:

* A negative quantity is a correction: a negative purchase counts as a sale at
  its price and a negative sale as a purchase.
* Shares bought and sold on the same day first offset each other at that day's
  average buy and sell prices (a day trade, realized at once).
* The remaining net purchase adds to a long position at the day's average buy
  price (re-averaging the cost), or first covers a short position, realizing
  the difference to the short's average price.
* The remaining net sale closes a long position at the day's average sell
  price, realizing the difference to the average cost, or adds to a short.
* The open position is marked to the day's close.

By construction ``cum_realized_pnl + unrealized_pnl`` equals the cash received
minus the cash paid so far plus the position valued at the close.

The recursion depends on the sign of the running position, which window sums
cannot express.  Trades are hash-partitioned by pair once; there they are freed of
repeats, summed per day and sorted, then each Arrow batch is folded in one
pass, carrying a pair's state across batch boundaries.  No group is ever
gathered in one place, and a pair holds at most one row per trading day.  Closes
play no part in the recursion, so they join its result.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import normalized_broker_code
from tradelake.operators.quotes import QUOTE_KEY, resolve_quotes
from tradelake.operators.spread import partitions_for
from tradelake.operators.totals import trade_sums

# The batch functions below run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARRIED_SCHEMA = (
    "stock_id string, broker_id string, trade_date date, position long, avg_cost double, "
    "realized_pnl double, cum_realized_pnl double"
)


def _legs(bought: int, sold: int, cost: float, proceeds: float) -> tuple[int, int, float, float]:
    """Non-negative buy and sell legs of a day; a negative quantity is a correction.

    A negative purchase is a sale at its price and a negative sale a purchase, so
    net shares and net cash of the day are unchanged.
    """
    buy_qty, buy_cash, sell_qty, sell_cash = 0, 0.0, 0, 0.0
    if bought >= 0:
        buy_qty, buy_cash = bought, float(cost)
    else:
        sell_qty, sell_cash = -bought, -float(cost)
    if sold >= 0:
        sell_qty, sell_cash = sell_qty + sold, sell_cash + float(proceeds)
    else:
        buy_qty, buy_cash = buy_qty - sold, buy_cash - float(proceeds)
    return buy_qty, sell_qty, buy_cash, sell_cash


class _PairFolder:
    """Folds the days of consecutive pairs; state survives batch boundaries."""

    def __init__(self) -> None:
        self.pair = None
        self.position = 0
        self.avg_cost = 0.0
        self.cum_realized = 0.0

    def fold(self, batch: pd.DataFrame) -> pd.DataFrame:
        stocks = batch["stock_id"].to_numpy()
        brokers = batch["broker_id"].to_numpy()
        bought_all = batch["total_buy"].to_numpy()
        sold_all = batch["total_sell"].to_numpy()
        cost_all = batch["total_cost"].to_numpy()
        proceeds_all = batch["total_proceeds"].to_numpy()
        n = len(batch)
        position_out = [0] * n
        avg_out = [None] * n
        realized_out = [0.0] * n
        cum_out = [0.0] * n
        for i in range(n):
            pair = (stocks[i], brokers[i])
            if pair != self.pair:
                self.pair, self.position, self.avg_cost, self.cum_realized = pair, 0, 0.0, 0.0
            bought, sold, cost, proceeds = _legs(int(bought_all[i]), int(sold_all[i]), cost_all[i], proceeds_all[i])
            realized = self._step(bought, sold, cost, proceeds)
            self.cum_realized += realized
            position_out[i] = self.position
            avg_out[i] = self.avg_cost if self.position else None
            realized_out[i] = realized
            cum_out[i] = self.cum_realized
        return pd.DataFrame(
            {
                "stock_id": stocks,
                "broker_id": brokers,
                "trade_date": batch["trade_date"].to_numpy(),
                "position": position_out,
                "avg_cost": avg_out,
                "realized_pnl": realized_out,
                "cum_realized_pnl": cum_out,
            }
        )

    def _step(self, bought: int, sold: int, cost: float, proceeds: float) -> float:
        buy_px = cost / bought if bought else 0.0
        sell_px = proceeds / sold if sold else 0.0
        matched = min(bought, sold)
        realized = matched * (sell_px - buy_px)
        net = bought - sold
        position, avg_cost = self.position, self.avg_cost
        if net > 0:
            cover = min(net, -position) if position < 0 else 0
            realized += cover * (avg_cost - buy_px)
            position += cover
            rest = net - cover
            if rest:
                avg_cost = (position * avg_cost + rest * buy_px) / (position + rest) if position > 0 else buy_px
                position += rest
        elif net < 0:
            qty = -net
            close_out = min(qty, position) if position > 0 else 0
            realized += close_out * (sell_px - avg_cost)
            position -= close_out
            rest = qty - close_out
            if rest:
                avg_cost = (-position * avg_cost + rest * sell_px) / (-position + rest) if position < 0 else sell_px
                position -= rest
        self.position = position
        self.avg_cost = avg_cost if position else 0.0
        return realized


def _fold_partition(batches):
    folder = _PairFolder()
    for batch in batches:
        yield folder.fold(batch)


def countable_trades(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """Trades a carried position can rest on: priced, delivered once, under one broker code.

    A position carries every error forward, so shares bought at an unknown price would
    later count as pure profit, and repeated deliveries would stay for good.
    A pair's trades come in one partition, so what follows by pair needs no further shuffle.
    """
    code = normalized_broker_code(F.col("broker_id"))
    priced = trades.where(F.col("price").isNotNull()).withColumn("broker_code", code)
    once = priced.repartition(partitions or partitions_for(trades), "stock_id", "broker_code").distinct()
    return once.drop("broker_id").withColumnRenamed("broker_code", "broker_id")


def average_cost_pnl(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per stock, broker and day: carried position, average cost and P&L.

    Days with a NULL total on either side are skipped (they carry no known net);
    days without a trusted quote get no mark (NULL unrealized and total).
    """
    partitions = partitions_for(trades)
    sums = trade_sums(countable_trades(trades, partitions))
    sums = sums.where(F.col("total_buy").isNotNull() & F.col("total_sell").isNotNull())
    sums = sums.withColumn("total_cost", F.coalesce("total_cost", F.lit(0))).withColumn(
        "total_proceeds", F.coalesce("total_proceeds", F.lit(0))
    )
    days = sums.select(
        "stock_id",
        "broker_id",
        "trade_date",
        "total_buy",
        "total_sell",
        F.col("total_cost").cast("double").alias("total_cost"),
        F.col("total_proceeds").cast("double").alias("total_proceeds"),
    )
    # Spark leaves this shuffle out where the pairs are together already.
    ordered = days.repartition(partitions, "stock_id", "broker_id").sortWithinPartitions("stock_id", "broker_id", "trade_date")
    carried = ordered.mapInPandas(_fold_partition, CARRIED_SCHEMA)
    closes = resolve_quotes(quotes).select(*QUOTE_KEY, F.col("close").cast("double").alias("close"))
    unrealized = F.col("position") * (F.col("close") - F.coalesce("avg_cost", F.lit(0.0)))
    return carried.join(closes, QUOTE_KEY, "left").select(
        *carried.columns,
        "close",
        unrealized.alias("unrealized_pnl"),
        (F.col("cum_realized_pnl") + unrealized).alias("total_pnl"),
    )


def holding_periods(positions: DataFrame) -> DataFrame:
    """Per broker: how long carried positions stay open.

    An episode of a (stock_id, broker_id) pair opens on the day its position
    leaves zero and closes on the day it returns to zero or flips from long to
    short (a flip also opens the next episode).  Holding days are calendar
    days from opening to closing; episodes still open have none.  Windows run
    per pair over its trading days only, all on one sort.
    """
    pair = Window.partitionBy("stock_id", "broker_id").orderBy("trade_date")
    earlier = pair.rowsBetween(Window.unboundedPreceding, -1)
    pos, prev = F.col("position"), F.col("prev")
    turned = F.signum(pos) != F.signum(prev)
    days = positions.select(
        "stock_id", "broker_id", "trade_date", "position", F.lag("position", 1, 0).over(pair).alias("prev")
    ).select("*", ((pos != 0) & turned).alias("opens"), ((prev != 0) & turned).alias("closes"))
    # The episode that a day closes is the last one opened before.
    opened = F.last(F.when(F.col("opens"), F.col("trade_date")), ignorenulls=True).over(earlier)
    held = days.select("broker_id", "opens", "closes", F.datediff("trade_date", opened).alias("days"))
    closed_days = F.when(F.col("closes"), F.col("days"))
    return (
        held.groupBy("broker_id")
        .agg(
            F.count_if("opens").alias("episodes"),
            F.count_if("closes").alias("closed_episodes"),
            (F.count_if("opens") - F.count_if("closes")).alias("open_episodes"),
            F.avg(closed_days).alias("avg_holding_days"),
            F.max(closed_days).alias("max_holding_days"),
        )
        .where("episodes > 0")
    )
