"""What has landed in the raw lake, and what is still missing.

A lake listing (one row per file or directory, with the Parquet row count read
from each file's footer) is classified against the dataset roots.  A date has
*landed* for a dataset when at least one committed Parquet file with rows sits
under it: markers, side files, hidden or ``_``-prefixed folders (such as the
``_temporary`` folder of an uncommitted attempt), empty directories and zero-row
files never count.  The date of a file is the first ``yyyy-mm-dd`` in its path
below the root, which covers both ``<root>/<date>.parquet/`` and
``<root>/trade_date=<date>/`` layouts.

Everything here is a small aggregation over the listing or over per-date
summaries, joined on the date; per-date tables are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import date_in_path


def _dataset_of(path: Column, roots: dict[str, str]) -> tuple[Column, Column]:
    """(dataset, path below its root) for paths strictly below one of the roots."""
    dataset = F.lit(None).cast("string")
    below = F.lit(None).cast("string")
    for name, root in reversed(list(roots.items())):
        prefix = root.rstrip("/") + "/"
        hit = path.startswith(prefix)
        dataset = F.when(hit, F.lit(name)).otherwise(dataset)
        below = F.when(hit, F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(below)
    return dataset, below


def classify_listing(listing: DataFrame, roots: dict[str, str]) -> DataFrame:
    """Listing rows below a root, with their dataset, date and file classes."""
    dataset, below = _dataset_of(F.col("path"), roots)
    parts = F.split(F.col("below"), "/")
    name = F.element_at(parts, -1)
    is_file = ~F.col("is_dir")
    is_parquet = is_file & name.endswith(".parquet")
    hidden = F.exists(parts, lambda c: c.startswith("."))
    private = F.exists(parts, lambda c: c.startswith("_") | c.startswith("."))
    in_temporary = F.array_contains(parts, "_temporary")
    return (
        listing.select("path", "is_dir", "modified_at", "n_rows", dataset.alias("dataset"), below.alias("below"))
        .where(F.col("dataset").isNotNull() & (F.col("below") != ""))
        .select(
            "dataset",
            date_in_path(F.col("below")).alias("day"),
            "is_dir",
            "modified_at",
            "n_rows",
            hidden.alias("hidden"),
            (is_parquet & ~private & (F.col("n_rows") > 0)).alias("counting"),
            (is_parquet & in_temporary).alias("uncommitted"),
            (is_parquet & ~in_temporary & (F.col("n_rows") == 0)).alias("zero_rows"),
            (is_file & (name == "_SUCCESS")).alias("success_marker"),
        )
        .where(F.col("day").isNotNull())
    )


def landed_dates(listing: DataFrame, roots: dict[str, str]) -> DataFrame:
    """(dataset, landed_date, n_files, n_rows) for dates with committed rows."""
    files = classify_listing(listing, roots).where("counting")
    return files.groupBy("dataset", F.col("day").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


def landed_days(listing: DataFrame, roots: dict[str, str], dataset: str) -> DataFrame:
    """Landed dates of one dataset as a single ``trade_date`` column."""
    return (
        landed_dates(listing, roots)
        .where(F.col("dataset") == dataset)
        .select(F.col("landed_date").alias("trade_date"))
    )


def lake_health(listing: DataFrame, roots: dict[str, str]) -> DataFrame:
    """Per dataset and date: file counts by state and a landed/uncommitted/empty status."""
    rows = classify_listing(listing, roots).where(~F.col("hidden"))
    summary = rows.groupBy("dataset", "day").agg(
        F.count_if("counting").alias("committed_files"),
        F.coalesce(F.sum(F.when(F.col("counting"), F.col("n_rows"))), F.lit(0).cast("bigint")).alias("committed_rows"),
        F.count_if("uncommitted").alias("uncommitted_files"),
        F.count_if("zero_rows").alias("zero_row_files"),
        F.max("success_marker").alias("has_success"),
    )
    status = (
        F.when(F.col("committed_files") > 0, "landed")
        .when(F.col("uncommitted_files") > 0, "uncommitted")
        .otherwise("empty")
    )
    return summary.withColumn("status", status)


def source_dates(sources: dict[str, DataFrame]) -> DataFrame:
    """(dataset, trade_date, n_rows, last_recorded_at) for each source table."""
    parts = [
        df.groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("recorded_at").alias("last_recorded_at"))
        .select(F.lit(name).alias("dataset"), "trade_date", "n_rows", "last_recorded_at")
        for name, df in sources.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missing_dates(
    source: DataFrame, listing: DataFrame, roots: dict[str, str], dataset: str, after: dt.date | None = None
) -> DataFrame:
    """Distinct source dates (strictly after ``after``, if given) not landed for ``dataset``."""
    days = source.select("trade_date").distinct()
    if after is not None:
        days = days.where(F.col("trade_date") > F.lit(after))
    # One row per calendar date at most, so the landed side is small by construction.
    landed = F.broadcast(landed_days(listing, roots, dataset))
    return days.join(landed, "trade_date", "left_anti")


def ready_dates(listing: DataFrame, roots: dict[str, str], trades: str, quotes: str) -> DataFrame:
    """Dates landed for both the trade and the quote dataset."""
    return (
        landed_days(listing, roots, trades)
        .join(landed_days(listing, roots, quotes), "trade_date", "left_semi")
        .select(F.col("trade_date").alias("ready_date"))
    )


def late_reload_dates(listing: DataFrame, roots: dict[str, str], sources: dict[str, DataFrame]) -> DataFrame:
    """Landed dates whose source holds rows recorded after the date landed."""
    files = classify_listing(listing, roots).where("counting")
    landed = files.groupBy("dataset", F.col("day").alias("trade_date")).agg(F.max("modified_at").alias("landed_at"))
    parts = []
    for name, src in sources.items():
        # Per-date table of one dataset: bounded by the calendar, safe to broadcast.
        marks = F.broadcast(landed.where(F.col("dataset") == name).drop("dataset"))
        late = (
            src.select("trade_date", "recorded_at")
            .join(marks, "trade_date", "inner")
            .groupBy("trade_date", "landed_at")
            .agg(
                F.max("recorded_at").alias("last_recorded_at"),
                F.count_if(F.col("recorded_at") > F.col("landed_at")).alias("late_rows"),
            )
            .where(F.col("late_rows") > 0)
        )
        parts.append(late.select(F.lit(name).alias("dataset"), "trade_date", "landed_at", "last_recorded_at", "late_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def trading_day_status(
    calendar: DataFrame, listing: DataFrame, roots: dict[str, str], sources: dict[str, DataFrame]
) -> DataFrame:
    """Per dataset and date: whether the exchange was open, the source delivered and the day landed.

    Covers the trading days between the first and last date of any source, and every
    other date with source rows or landed data.
    """
    delivered = source_dates(sources).select("dataset", "trade_date", F.col("n_rows").alias("source_rows"))
    landed = landed_dates(listing, roots).where(F.col("dataset").isin(*sources))
    landed = landed.select("dataset", F.col("landed_date").alias("trade_date"), F.lit(True).alias("landed"))
    days = calendar.groupBy("trade_date").agg(F.max("is_trading_day").alias("open"))
    opened = days.where("open").select(
        F.explode(F.array(*map(F.lit, sources))).alias("dataset"), "trade_date", F.lit(True).alias("is_trading_day")
    )
    rows = delivered.unionByName(landed, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True)
    per_day = rows.where(F.col("trade_date").isNotNull()).groupBy("dataset", "trade_date").agg(
        F.coalesce(F.max("is_trading_day"), F.lit(False)).alias("is_trading_day"),
        F.coalesce(F.max("source_rows"), F.lit(0).cast("bigint")).alias("source_rows"),
        F.coalesce(F.max("landed"), F.lit(False)).alias("landed"),
    )
    # One row per dataset and date, so a window over all of them is small.
    everywhere = Window.partitionBy()
    source_day = F.when(F.col("source_rows") > 0, F.col("trade_date"))
    spanned = per_day.select(
        "*", F.min(source_day).over(everywhere).alias("first"), F.max(source_day).over(everywhere).alias("last")
    )
    in_span = F.col("trade_date").between(F.col("first"), F.col("last"))
    status = F.when(F.col("landed"), "landed").when(F.col("source_rows") > 0, "not_landed").otherwise("not_delivered")
    return spanned.where(F.col("landed") | (F.col("source_rows") > 0) | in_span).select(
        "dataset", "trade_date", "is_trading_day", "source_rows", "landed", status.alias("status")
    )
