"""Laws the jobs must keep whatever the data: unions, order, running totals."""

from functools import reduce

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelake.operators.history import running_history
from tradelake.operators.quality import conform_trades, trade_quality_issues
from tradelake.operators.report import daily_report, daily_reports
from tradelake.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_equals_union_of_single_days(spark, odd):
    trades, quotes = tables.trades(spark, odd), tables.quotes(spark, odd)
    days = [r.trade_date for r in trades.select("trade_date").distinct().orderBy("trade_date").collect()][:12]
    singles = reduce(lambda a, b: a.unionByName(b), [daily_report(trades, quotes, d) for d in days])
    whole = daily_reports(trades, quotes).where(F.col("trade_date").isin(days))
    assert whole.count() > 0
    assert _same(whole, singles)


def test_order_and_partitioning_do_not_matter(spark, odd):
    trades, quotes = tables.trades(spark, odd), tables.quotes(spark, odd)
    shuffled_trades = trades.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    shuffled_quotes = quotes.repartition(3, F.rand(1))
    assert _same(daily_reports(trades, quotes), daily_reports(shuffled_trades, shuffled_quotes))


def test_running_position_law(spark, odd):
    report = daily_reports(tables.trades(spark, odd), tables.quotes(spark, odd))
    hist = running_history(report)
    assert hist.where(F.col("cum_position") != F.col("cum_buy") - F.col("cum_sell")).count() == 0
    last = hist.withColumn(
        "rk", F.row_number().over(Window.partitionBy("stock_id", "broker_id").orderBy(F.desc("trade_date")))
    ).where("rk = 1")
    totals = report.groupBy("stock_id", "broker_id").agg(F.sum("total_buy").alias("bought"))
    joined = last.join(totals, ["stock_id", "broker_id"])
    assert joined.count() == totals.count()
    assert joined.where(F.col("cum_buy") != F.col("bought")).count() == 0


def test_validation_partitions_the_input(spark, odd):
    trades = tables.trades(spark, odd)
    assert _same(conform_trades(trades).unionByName(trade_quality_issues(trades).drop("reason")), trades)
