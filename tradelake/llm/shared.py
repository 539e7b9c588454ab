"""Helpers the corpus operators share: stored intermediate tables and linked groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import fresh_dir

# The ASCII white space that separates words, for use inside a character class.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_BYTES = b" \t\n\x0b\x0c\r"

BATCH_BYTES = 16 << 20
BATCH_ROWS = 2000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so neither a lost
    executor nor a second use of the table repeats the work behind it.
    """
    path = f"{fresh_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Bound the rows and bytes a Python worker gets at once, whatever a text's length.

    Only lowers the session's limits; tighter ones stay.
    """
    for key, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{key}"
        now = int(spark.conf.get(name).rstrip("b"))
        if not 0 < now <= most:
            spark.conf.set(name, str(most))


def linked_groups(links: DataFrame, purpose: str) -> DataFrame:
    """Connected groups of an undirected graph given by columns ``a`` and ``b``.

    Returns ``node, component`` for every node with a link to another, where
    ``component`` is the smallest node reachable from it.  Each pass points a node's
    larger neighbours, then its smaller ones, at its smallest neighbour; passes stop
    when only stars around the smallest nodes remain.  A pass keeps at most as many
    links as it got, so a node with very many neighbours costs no more than others.
    """
    pairs = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), purpose
    )

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = mark(pairs)
    while before[0]:
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(small.union(low.select("u", F.col("m").alias("v"))).distinct(), purpose)
        after = mark(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """A few links that connect what a block of comparisons connects.

    ``linked[i, j]`` says whether ``rows[i]`` and ``columns[j]`` are linked.  Returns pairs of
    an id and the smallest id it reaches within the block: one a linked id, not one a link.
    """
    used_rows, used_columns = linked.any(1), linked.any(0)
    linked, rows, columns = linked[used_rows][:, used_columns], rows[used_rows], columns[used_columns]
    if not len(rows):
        return []
    far = np.iinfo(np.int64).max
    of_rows, of_columns = rows.copy(), columns.copy()
    while True:
        new_rows = np.minimum(of_rows, np.where(linked, of_columns[None, :], far).min(1))
        new_columns = np.minimum(of_columns, np.where(linked, new_rows[:, None], far).min(0))
        if (new_rows == of_rows).all() and (new_columns == of_columns).all():
            break
        of_rows, of_columns = new_rows, new_columns
    ids, ends = np.concatenate([rows, columns]), np.concatenate([of_rows, of_columns])
    return sorted({(int(a), int(b)) for a, b in zip(ids, ends) if a != b})
