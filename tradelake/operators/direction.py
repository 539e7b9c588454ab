"""Does today's broker flow say where a stock closes tomorrow?

Per stock and day, features from the brokers' activity:

* main-force net (top-15 net buyers against top-15 net sellers) over volume;
* net buyers minus net sellers over all brokers with a position;
* share of the five biggest brokers and the concentration index;
* the brokers' buy VWAP against the close;
* the day's close-to-close return.

The label is whether the stock's next quoted close is higher.  A logistic
regression is trained on the earlier share of trading days and scores every
later day, so the reported accuracy is out of sample.  Everything runs on Spark
(features by joins and windows per stock, training with Spark ML).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.quality import trading_day_index
from tradelake.session import shared_dir
from tradelake.operators.quotes import resolve_quotes
from tradelake.operators.rankings import broker_concentration, main_force_net, market_vwap
from tradelake.operators.totals import broker_totals

FEATURES = ["main_force_ratio", "breadth", "top5_share", "hhi", "vwap_premium", "day_return"]
TRAIN_SHARE = 0.7


def direction_features(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per stock-day with a close: features and the next-day label."""
    totals = broker_totals(trades)
    key = ["stock_id", "trade_date"]
    flow = main_force_net(totals)
    conc = broker_concentration(totals)
    vwap = market_vwap(trades, quotes).select(*key, "premium")
    closes = resolve_quotes(quotes).where(F.col("close").isNotNull()).select(*key, "close", "volume")
    by_stock = Window.partitionBy("stock_id").orderBy("trade_date")
    closes = closes.withColumn("prev_close", F.lag("close").over(by_stock)).withColumn(
        "next_close", F.lead("close").over(by_stock)
    )
    joined = closes.join(flow, key).join(conc, key, "left").join(vwap, key, "left")
    n_pos = F.col("n_net_buyers") + F.col("n_net_sellers")
    return joined.select(
        *key,
        F.coalesce(F.col("main_force_net") / F.greatest(F.col("volume").cast("double"), F.lit(1.0)), F.lit(0.0)).alias(
            "main_force_ratio"
        ),
        F.coalesce((F.col("n_net_buyers") - F.col("n_net_sellers")) / F.when(n_pos > 0, n_pos), F.lit(0.0)).alias(
            "breadth"
        ),
        F.coalesce("top5_share", F.lit(0.0)).alias("top5_share"),
        F.coalesce("hhi", F.lit(0.0)).alias("hhi"),
        F.coalesce("premium", F.lit(0.0)).alias("vwap_premium"),
        F.coalesce(F.col("close") / F.col("prev_close") - 1, F.lit(0.0)).cast("double").alias("day_return"),
        F.when(F.col("next_close").isNotNull(), (F.col("next_close") > F.col("close")).cast("double")).alias("label"),
    )


def next_day_direction(trades: DataFrame, quotes: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Scores for every stock-day after the training period.

    Columns: stock_id, trade_date, probability_up, predicted_up, actual_up
    (NULL when the next close is not known yet).
    """
    # Materialised once: training, the split and scoring all read it.
    shared_dir(trades.sparkSession)
    data = direction_features(trades, quotes).checkpoint(eager=True)
    days = trading_day_index(data)
    n_days = days.agg(F.max("day_index")).first()[0] or 0
    split = int(n_days * train_share)
    data = data.join(F.broadcast(days), "trade_date")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(data.where((F.col("day_index") <= split) & F.col("label").isNotNull()))
    if train.isEmpty():
        nothing = data.where(F.lit(False))
        verdicts = [F.lit(None).cast("boolean").alias(c) for c in ("predicted_up", "actual_up")]
        return nothing.select("stock_id", "trade_date", F.lit(0.0).alias("probability_up"), *verdicts)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(data.where(F.col("day_index") > split)))
    return scored.select(
        "stock_id",
        "trade_date",
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )
