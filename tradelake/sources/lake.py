"""The date-partitioned Parquet lake: replace whole days, read them back.

Writes use Spark's dynamic partition overwrite, so only the dates present in
the written DataFrame are replaced and every other date is left untouched.
Reports are hash-partitioned by date first, so each date is written by one
task as one file while different dates are written in parallel; raw data is
rebalanced by date instead, so an unusually large day is split over writers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_COLUMN = "trade_date"


def has_stream_log(spark: SparkSession, root: str) -> bool:
    """Whether a file stream writes to ``root``; its log then decides what readers see there."""
    try:
        spark.read.text(f"{root.rstrip('/')}/_spark_metadata")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False
    return True


def _refuse_stream_output(spark: SparkSession, root: str) -> None:
    if has_stream_log(spark, root):
        raise ValueError(f"{root} is written by a stream; batch jobs need a folder of their own")


def _stored_files(df: DataFrame, root: str, column: str, days: list[dt.date]) -> set[tuple[dt.date, str]]:
    """The files below ``root`` with rows of ``days``, each with its day; the calendar bounds them."""
    if not days:
        return set()
    stored = read_lake(df.sparkSession, root, df.schema).where(F.col(column).isin(days))
    return {tuple(r) for r in stored.select(column, F.input_file_name()).distinct().collect()}


def overwrite_days(
    df: DataFrame,
    root: str,
    column: str = DATE_COLUMN,
    sort_by: tuple[str, ...] = (),
    one_file_per_day: bool = True,
    days: Iterable[dt.date] = (),
    rearrange: bool = True,
) -> None:
    """Replace the lake partitions of the dates present in ``df``.

    With ``one_file_per_day`` each date is written by one task as one file.
    Otherwise rows are rebalanced by date: adaptive execution splits a date
    that is much larger than the others over several writers and packs small
    dates together, so raw data of any skew is written in parallel.
    With ``rearrange=False`` each task writes the rows it has, which suits few large partitions.
    A date with no rows in ``df`` is not written, so it gets no partition.  Name
    the ``days`` that ``df`` holds in full: where it has no rows for one of them,
    rows stored for that day are replaced by none.  ``df`` is computed once; such days
    are those whose files are still there after the write.
    """
    _refuse_stream_output(df.sparkSession, root)
    days = list(days)
    before = _stored_files(df, root, column, days)
    by_day = df
    if rearrange:
        by_day = df.repartition(column) if one_file_per_day else df.hint("rebalance", column)
    if sort_by:
        by_day = by_day.sortWithinPartitions(column, *sort_by)
    (
        by_day.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )
    kept = before & _stored_files(df, root, column, sorted({day for day, _ in before}))
    for day in sorted({day for day, _ in kept}):
        nothing = df.sparkSession.createDataFrame([], df.drop(column).schema)
        nothing.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={day.isoformat()}")


def append_rows(df: DataFrame, root: str, column: str = DATE_COLUMN) -> None:
    """Append rows to the lake, partitioned by date (never removes rows)."""
    _refuse_stream_output(df.sparkSession, root)
    df.write.mode("append").partitionBy(column).parquet(root)


def replace_folder(df: DataFrame, root: str, column: str = DATE_COLUMN) -> None:
    """Replace everything below ``root`` with ``df``, partitioned by date."""
    df.repartition(column).write.mode("overwrite").partitionBy(column).parquet(root)


def read_lake(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The lake below ``root`` with the declared schema; empty if nothing was written."""
    try:
        df = spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def read_days(
    spark: SparkSession, root: str, schema: T.StructType, first: dt.date, last: dt.date | None = None
) -> DataFrame:
    """Lake rows of one date or a closed date range; partition pruning applies."""
    last = first if last is None else last
    return read_lake(spark, root, schema).where(F.col(DATE_COLUMN).between(F.lit(first), F.lit(last)))
