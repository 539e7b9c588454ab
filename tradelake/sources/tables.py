"""Read the raw input tables by name from a folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` read with the declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_trades")


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_quotes")


def lake_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_files")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trading_calendar")


def conform(df: DataFrame, schema: T.StructType, names: dict[str, str] | None = None) -> DataFrame:
    """Exactly the declared columns, each cast to its declared type (one projection).

    For sources whose types drift from the declaration, such as database reads;
    extra source columns are dropped.  A value that cannot be cast fails the job, except
    that prices kept as floating-point numbers are rounded to their declared places and
    become null where they don't fit.
    ``names`` gives the source's name of each declared column that is called otherwise.
    A source without a recording time gets null there: when its rows arrived is unknown.
    """
    names = names or {}
    have = {f.name.lower(): f.dataType for f in df.schema}

    def column(field: T.StructField) -> Column:
        source = names.get(field.name, field.name)
        if field.name == "recorded_at" and field.name not in names and source not in have:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(f"`{source}`")
        if isinstance(field.dataType, T.DecimalType) and isinstance(have.get(source.lower()), T.FractionalType):
            return value.try_cast(field.dataType).alias(field.name)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(column, schema))


def register_tables(spark: SparkSession, folder: str) -> list[str]:
    """Register the raw tables of ``folder`` as temporary views for ``spark.sql``."""
    names = []
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        names.append(name)
    return names
