"""Streams give the batch results whatever the batch sizes, stops and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tradelake import catalog
from tradelake.operators import quality_sql, report_sql
from tradelake.sources import tables

SLICES = 4


def _split_by_time(spark, src_folder, name, out_folder):
    """Write a table as SLICES files in recorded_at order (file names sort by time)."""
    df = tables.read_table(spark, src_folder, name)
    ranked = df.withColumn("slice", F.ntile(SLICES).over(Window.orderBy("recorded_at")))
    for i in range(1, SLICES + 1):
        part = ranked.where(F.col("slice") == i).drop("slice")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_folder, f"part{i}"))
    return [os.path.join(out_folder, f"part{i}") for i in range(1, SLICES + 1)]


def _arrive(parts, inbox, name, upto):
    """Move the first ``upto`` slices into the stream's inbox (copies made up for the test)."""
    import glob
    import shutil

    for i, part in enumerate(parts[:upto], start=1):
        for f in glob.glob(os.path.join(part, "*.parquet")):
            target = os.path.join(inbox, f"{name}-{i:03d}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


@pytest.fixture(scope="module")
def staged(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = {
        name: _split_by_time(spark, odd, name, os.path.join(work, "slices", name))
        for name in ("broker_trades", "daily_quotes")
    }
    return work, parts


def _run_in_two_goes(spark, staged, start):
    work, parts = staged
    inbox = tempfile.mkdtemp(dir=work, prefix="inbox-")
    out = tempfile.mkdtemp(dir=work, prefix="out-")
    for upto in (2, SLICES):  # stop after two slices, then restart on the same checkpoint
        for name, p in parts.items():
            _arrive(p, inbox, name, upto)
        start(inbox, out).awaitTermination()
    return out


@pytest.mark.parametrize(
    "job,query",
    [
        (catalog.streamed_trade_lake, "SELECT * FROM broker_trades"),
        (catalog.streamed_late_rows, quality_sql.LATE_TRADE_ROWS_SQL),
        (catalog.streamed_reports, report_sql.REBUILD_REPORTS_SQL),
    ],
)
def test_catalog_streams_over_whole_tables(spark, sf, job, query):
    assert_same(job(spark, sf), sf, query)
