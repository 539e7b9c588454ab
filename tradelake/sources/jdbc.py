"""Relational sources and sinks over JDBC; connection details come from the caller.

``options`` carries everything the driver needs (``user``, ``password``,
``driver``, ...).  Reads pin Spark types with ``customSchema`` so the declared
schemas hold whatever the database reports, and dates are passed as typed
literals, never spliced from free text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema)


def read_table(
    spark: SparkSession, url: str, table: str, options: dict[str, str], schema: T.StructType | None = None
) -> DataFrame:
    """A whole table (or a parenthesised sub-query aliased as a table)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if schema is not None:
        reader = reader.option("customSchema", _ddl(schema))
    return reader.load()


def read_days(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str],
    days: list[dt.date],
    date_column: str = "trade_date",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the given days, one partition (and one connection) per day.

    Each day becomes its own ``WHERE`` predicate, so the database filters and
    the days are read in parallel; the caller bounds the connection count by
    the number of days it passes at once.
    """
    props = dict(options)
    if schema is not None:
        props["customSchema"] = _ddl(schema)
    predicates = [f"{date_column} = DATE '{day.isoformat()}'" for day in days]
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def distinct_dates(
    spark: SparkSession, url: str, table: str, options: dict[str, str], date_column: str = "trade_date"
) -> DataFrame:
    """Distinct dates of a source table, computed by the database itself."""
    query = f"SELECT DISTINCT {date_column} AS trade_date FROM {table}"
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .options(**options)
        .option("customSchema", "trade_date DATE")
        .load()
    )


def append(df: DataFrame, url: str, table: str, options: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a table in batches of ``batch_size``; never removes rows."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**options)
        .mode("append")
        .save()
    )
