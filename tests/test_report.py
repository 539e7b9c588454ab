
from pyspark.sql import functions as F

from tests.golden import D29, expected_report, quotes_df, trades_df
from tradelake.operators.report import daily_report, daily_reports
from tradelake.operators.totals import broker_totals
from tradelake.schemas import DAILY_REPORT


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_report_all_dates(spark):
    report = daily_reports(trades_df(spark), quotes_df(spark))
    assert [(f.name, f.dataType) for f in report.schema] == [(f.name, f.dataType) for f in DAILY_REPORT]
    assert _rows(report) == sorted(expected_report())


def test_single_day_is_a_filter_of_all_days(spark):
    one = daily_report(trades_df(spark), quotes_df(spark), D29)
    assert _rows(one) == sorted(r for r in expected_report() if r[2] == D29)


def test_conflicting_quote_rejects_the_stock_day(spark):
    q = quotes_df(spark)
    conflicting = q.where("stock_id = '0050'").withColumn("close", F.lit(48).cast("decimal(12,2)"))
    repeated = q.where("stock_id = '2330'")
    report = daily_reports(trades_df(spark), q.unionByName(conflicting).unionByName(repeated))
    stocks = {(r.stock_id, r.trade_date) for r in report.collect()}
    assert ("0050", D29) not in stocks
    assert ("2330", D29) in stocks
    assert report.count() == len(expected_report()) - 1


def test_classes_cover_all_known_positions(spark):
    totals = broker_totals(trades_df(spark))
    known = totals.where("net_position is not null").count()
    assert totals.count() == known + 1  # B006 has a NULL position


def test_rounding_is_half_away_from_zero_and_exact(spark):
    # 1.005 per share in money that doubles would misround; made up for the test.
    from tests.golden import T0
    from decimal import Decimal
    from tradelake.schemas import TRADES

    rows = [("X001", "1234", D29, 1, Decimal("1.00"), 200, 0, T0), ("X001", "1234", D29, 2, Decimal("1.01"), 200, 0, T0),
            ("X002", "1234", D29, 3, Decimal("-1.01"), 200, 0, T0), ("X002", "1234", D29, 4, Decimal("-1.00"), 200, 0, T0)]
    t = spark.createDataFrame(rows, TRADES)
    got = {r.broker_id: r.avg_buy_price for r in broker_totals(t).collect()}
    assert got == {"X001": Decimal("1.01"), "X002": Decimal("-1.01")}


def test_report_arithmetic_compiles_to_methods_the_jvm_optimises(spark, capsys):
    """The JVM only ever interprets methods of more than 8000 bytes, which makes every row several times dearer."""
    import re

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        daily_reports(trades_df(spark), quotes_df(spark)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
