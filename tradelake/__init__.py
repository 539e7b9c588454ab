"""Broker-trading analytics on Spark.

Loads per-broker trades and daily stock quotes into a date-partitioned Parquet
lake, tracks which dates have landed, and derives daily profit-and-loss reports,
running position histories and market-surveillance views from them.

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so one code path serves a single day or years of history.
"""

__version__ = "0.1.0"
