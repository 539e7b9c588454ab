"""How many partitions rows need so that each can be aggregated in little memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 1_000_000


def partitions_for(rows: DataFrame) -> int:
    """Partitions of about a million rows, but no fewer than the session's shuffles have.

    Spark sizes them by compressed bytes or by a fixed number, and trades compress so well that
    one would hold many millions.  The rows are counted, which reads little of Parquet files.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_PARTITION + 1)
