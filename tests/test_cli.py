"""The command line runs the scheduled jobs end to end on a small table set."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelake import cli
from tradelake.schemas import DAILY_REPORT, HISTORY, QUOTES, TRADES
from tradelake.sources import tables
from tradelake.sources.lake import read_lake


def test_backfill_then_report_then_history(spark, sf, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    lake = tempfile.mkdtemp(prefix="cli-")
    base = ["--tables", sf, "--lake", lake]
    cli.run(["backfill-trades", *base])
    cli.run(["backfill-quotes", *base, "--floor", "2019-12-31"])
    assert read_lake(spark, f"{lake}/raw/broker_trades", TRADES).count() == tables.trades(spark, sf).count()
    landed_quotes = read_lake(spark, f"{lake}/raw/daily_quotes", QUOTES).count()
    cli.run(["backfill-trades", *base])  # nothing left to load: the lake is unchanged
    assert read_lake(spark, f"{lake}/raw/broker_trades", TRADES).count() == tables.trades(spark, sf).count()
    assert landed_quotes > 0
    cli.run(["report", *base, "--date", "2020-10-30"])
    day = read_lake(spark, f"{lake}/reports/daily", DAILY_REPORT)
    assert day.count() > 0 and day.select("trade_date").distinct().collect()[0][0] == dt.date(2020, 10, 30)
    cli.run(["history", *base, "--period", "2020-10"])
    hist = read_lake(spark, f"{lake}/reports/history/period=2020-10", HISTORY)
    assert hist.count() > 0
    assert hist.where(F.col("cum_position") != F.col("cum_buy") - F.col("cum_sell")).count() == 0
    assert os.path.isdir(f"{lake}/reports/history/period=2020-10")
    first = sorted(map(tuple, hist.collect()))
    cli.run(["report", *base, "--all"])
    cli.run(["history", "--lake", lake, "--period", "2020-10", "--from-published"])
    again = read_lake(spark, f"{lake}/reports/history/period=2020-10", HISTORY)
    assert sorted(map(tuple, again.collect())) == first


def test_ingest_one_day_from_tables(spark, sf, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    lake = tempfile.mkdtemp(prefix="cli-")
    cli.run(["ingest-trades", "--tables", sf, "--lake", lake, "--date", "2020-10-30"])
    cli.run(["ingest-quotes", "--tables", sf, "--lake", lake, "--date", "2020-10-30"])
    day = F.col("trade_date") == dt.date(2020, 10, 30)
    assert read_lake(spark, f"{lake}/raw/broker_trades", TRADES).count() == tables.trades(spark, sf).where(day).count()
    assert read_lake(spark, f"{lake}/raw/daily_quotes", QUOTES).count() > 0


def test_stream_command_keeps_reports_current(spark, sf, monkeypatch):
    import shutil

    monkeypatch.setattr(spark, "stop", lambda: None)
    inbox = tempfile.mkdtemp(prefix="cli-inbox-")
    lake = tempfile.mkdtemp(prefix="cli-")
    for name in ("broker_trades", "daily_quotes"):
        shutil.copy(os.path.join(sf, f"{name}.parquet"), os.path.join(inbox, f"{name}-0001.parquet"))
    cli.run(["stream", "--inbox", inbox, "--lake", lake, "--job", "reports", "--once"])
    from tradelake.operators.report import daily_reports

    stored = read_lake(spark, f"{lake}/streamed/reports/daily", DAILY_REPORT)
    expected = daily_reports(tables.trades(spark, sf), tables.quotes(spark, sf))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_stream_command_lands_trades_and_counts_late_rows(spark, sf, monkeypatch):
    import shutil

    from tradelake.operators.quality import late_trade_rows
    from tradelake.schemas import LATE_ROWS

    monkeypatch.setattr(spark, "stop", lambda: None)
    inbox = tempfile.mkdtemp(prefix="cli-inbox-")
    lake = tempfile.mkdtemp(prefix="cli-")
    shutil.copy(os.path.join(sf, "broker_trades.parquet"), os.path.join(inbox, "broker_trades-0001.parquet"))
    cli.run(["stream", "--inbox", inbox, "--lake", lake, "--job", "trades", "--once"])
    cli.run(["stream", "--inbox", inbox, "--lake", lake, "--job", "late-rows", "--once"])
    trades = tables.trades(spark, sf)
    landed = read_lake(spark, f"{lake}/streamed/broker_trades", TRADES)
    assert landed.exceptAll(trades).count() == 0 and trades.exceptAll(landed).count() == 0
    counts = read_lake(spark, f"{lake}/reports/late_rows", LATE_ROWS)
    expected = late_trade_rows(trades)
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0


def test_report_for_a_date_range(spark, sf, monkeypatch):
    from tradelake.operators.report import daily_reports

    monkeypatch.setattr(spark, "stop", lambda: None)
    lake = tempfile.mkdtemp(prefix="cli-")
    cli.run(["report", "--tables", sf, "--lake", lake, "--from", "2020-10-01", "--to", "2020-10-31"])
    stored = read_lake(spark, f"{lake}/reports/daily", DAILY_REPORT)
    month = F.col("trade_date").between(dt.date(2020, 10, 1), dt.date(2020, 10, 31))
    expected = daily_reports(tables.trades(spark, sf), tables.quotes(spark, sf)).where(month)
    assert stored.count() > 0
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_report_from_the_landed_lake(spark, sf, monkeypatch):
    from tradelake.operators.report import daily_report

    monkeypatch.setattr(spark, "stop", lambda: None)
    lake = tempfile.mkdtemp(prefix="cli-")
    day = ["--date", "2020-10-30"]
    cli.run(["ingest-trades", "--tables", sf, "--lake", lake, *day])
    cli.run(["report", "--lake", lake, *day])  # no quotes yet
    assert read_lake(spark, f"{lake}/reports/daily", DAILY_REPORT).isEmpty()
    cli.run(["ingest-quotes", "--tables", sf, "--lake", lake, *day])
    cli.run(["report", "--lake", lake, *day])
    stored = read_lake(spark, f"{lake}/reports/daily", DAILY_REPORT)
    expected = daily_report(tables.trades(spark, sf), tables.quotes(spark, sf), dt.date(2020, 10, 30))
    assert stored.count() > 0
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_source_columns_with_other_names_conform(spark):
    # Made-up rows in a database's own layout, without a recording time.
    source = spark.createDataFrame(
        [("9200", "2330", "2020-10-30", 1, 430.5, 1000, 0)], "bID string, sID string, Date string, sn int, price double, buy int, sell int"
    )
    names = {"broker_id": "bID", "stock_id": "sID", "trade_date": "Date", "seq_no": "sn", "buy_qty": "buy", "sell_qty": "sell"}
    rows = tables.conform(source, TRADES, names)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in TRADES]
    row = rows.first()
    assert (row.broker_id, row.stock_id, row.trade_date, row.buy_qty) == ("9200", "2330", dt.date(2020, 10, 30), 1000)
    assert row.recorded_at is None


def test_emptied_days_lose_their_reports(spark, sf, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    days = [dt.date(2020, 10, d) for d in (28, 29, 30)]
    source = tempfile.mkdtemp(prefix="cli-tables-")
    tables.quotes(spark, sf).write.parquet(f"{source}/daily_quotes.parquet")
    for form, emptied in ((["--all"], days[:1]), (["--from", "2020-10-29"], days[1:2])):
        lake = tempfile.mkdtemp(prefix="cli-")
        for gone in ([], emptied):
            kept = tables.trades(spark, sf).where(F.col("trade_date").isin([d for d in days if d not in gone]))
            kept.write.mode("overwrite").parquet(f"{source}/broker_trades.parquet")
            cli.run(["report", "--tables", source, "--lake", lake, *(form if gone else ["--all"])])
        found = {r[0] for r in read_lake(spark, f"{lake}/reports/daily", DAILY_REPORT).select("trade_date").distinct().collect()}
        assert found == set(days) - set(emptied)
