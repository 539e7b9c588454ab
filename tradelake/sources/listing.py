"""Listing a lake folder in the same shape as a lake listing table.

``list_lake(spark, root)`` lists the visible data files below ``root`` with Spark's
binary-file source (file contents are pruned, only metadata is read) and counts
each Parquet file's rows from its footers.  The result has the columns of a lake
listing: path, is_dir, size_bytes, modified_at, n_rows.  Hidden and
``_``-prefixed entries are skipped by Spark's file index; they never mark a date
as landed anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schemas import LAKE_FILES


def strip_scheme(path_col):
    """``file:/x`` or ``hdfs://host/x`` -> ``/x``."""
    return F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def list_lake(spark: SparkSession, root: str) -> DataFrame:
    """Visible files below ``root`` with Parquet row counts, paths without scheme."""
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select(strip_scheme(F.col("path")).alias("path"), F.col("length"), F.col("modificationTime"))
        )
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LAKE_FILES)
    # Only rows are counted.  Naming a column keeps folders without any Parquet file readable.
    parquet_rows = (
        spark.read.schema("trade_date date").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
        .select(strip_scheme(F.input_file_name()).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return files.join(parquet_rows, "path", "left").select(
        "path",
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.when(F.col("path").endswith(".parquet"), F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))).alias(
            "n_rows"
        ),
    )
