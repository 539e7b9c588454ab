"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words.  As long as a target covers the whole source, all its
documents are taken once more (a complete epoch).  What is left of it is filled with part of
the documents: every document draws an exponential key divided by its quality weight, and
documents are taken in order of their keys until their words reach the target, so better
documents come in more often.

To do this without sorting a source in one task, keys are cut into slices of about equal
count.  Sums over slices show in which slice the target is reached; only that slice's
documents are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.shared import SPACE_CLASS, saved

# The rows of a source among which its target is reached are sorted by one task, so many at most.
SLICE_ROWS = 20_000
CUTS = 1000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to 0.1 where marks and symbols abound."""
    marks = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - marks / F.greatest(F.length(text) / 10, F.lit(1)))


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    ``weights`` go to the sources in code point order, null last, again from the first when
    they run out.  Targets add up to ``share`` times all sizes.  None exceeds ``most`` times
    its source; what it would have had beyond goes to the others by weight, again and again.
    So a target is the smaller of that limit and weight times a common level.  Sources that
    reach their limit first are known by limit over weight, which gives the level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(place - 1, len(weights)) + 1).cast("int"))
    ).withColumn("limit", most * F.col("source_size"))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source that stays below its limit has the level; later ones figure a lower one.
    free = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every)
    )
    return free.select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def _last_stretches(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source reaches its target: keys from ``low`` to ``high``, with ``before`` words below them.

    A stretch is cut into ``CUTS`` and the part that reaches the target is cut again, until it
    holds at most ``SLICE_ROWS`` rows or a single key.  Each pass only adds up narrow rows.
    """
    ends = keyed.groupBy("source").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    known = targets.where("rest > 0").select(F.col("source").alias("r"), "rest", F.lit(0).cast("long").alias("before"), F.col("n_docs").alias("n"))
    found = saved(known.join(ends, F.col("r").eqNullSafe(F.col("source"))).drop("source"), "mix-stretches")
    while not found.where((F.col("n") > SLICE_ROWS) & (F.col("low") < F.col("high"))).isEmpty():
        inside = keyed.join(found.drop("n"), F.col("source").eqNullSafe(F.col("r")) & F.col("key").between(F.col("low"), F.col("high")))
        share = (F.col("key") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300))
        parts = inside.groupBy("r", "rest", "before", F.floor(share * CUTS).alias("part")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        upto = F.sum("words").over(Window.partitionBy("r").orderBy("part"))
        parts = parts.withColumn("before", F.col("before") + upto - F.col("words"))
        found = saved(parts.where("before < rest and before + words >= rest").select(found.columns), "mix-stretches")
    return found.drop("rest", "n")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, text_hash, source, size, source_size, target, copies``.

    One row per input row; sizes are words, and ``copies`` is a whole number.  See
    ``source_targets`` for ``weights``, ``share`` and ``most``.  A source's taken words miss
    its target by at most half a document.  A null source is a source of its own; a null text
    has no words and is taken as often as the complete epochs ask.  The draw depends on id,
    text and ``seed`` alone, so reruns agree; ``text_hash`` tells texts with the same id apart.
    Columns named in ``carried`` are added to the result as they are.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.lit(seed))
    draw = F.xxhash64(F.col(doc_id), text_hash, F.lit(seed))
    # Uniform over (0, 1): the hash's upper 52 bits, at the middle of their step.
    uniform = (F.shiftrightunsigned(draw, 12).cast("double") + 0.5) / float(1 << 52)
    keyed = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            text_hash.alias("text_hash"),
            word_count(F.col(text)).alias("size"),
            (-F.log(uniform) / quality_weight(F.coalesce(F.col(text), F.lit("")))).alias("key"),
            *carried,
        ),
        "mix-keys",
    )
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    targets = targets.join(sources.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = saved(
        targets.select(
            "source",
            "source_size",
            "target",
            epochs.cast("int").alias("epochs"),
            (F.col("target") - epochs * F.col("source_size")).alias("rest"),
            "n_docs",
        ),
        "mix-targets",
    )
    reached = _last_stretches(keyed, targets)
    named = targets.withColumnRenamed("source", "s")
    # One row per source in both.
    marked = keyed.join(named, F.col("source").eqNullSafe(F.col("s"))).join(reached, F.col("source").eqNullSafe(F.col("r")), "left")
    place = Window.partitionBy("source").orderBy("key", "doc_id", "text_hash")
    in_last = marked.where(F.col("key").between(F.col("low"), F.col("high"))).withColumn(
        "extra",
        # Taken if its middle lies before the target.
        (F.col("before") + F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2 < F.col("rest")).cast("int"),
    )
    others = marked.where("low is null or key < low or key > high").withColumn(
        "extra", F.coalesce((F.col("key") < F.col("low")).cast("int"), F.lit(0))
    )
    mixed = in_last.unionByName(others)
    copies = (F.col("epochs") + F.col("extra")).alias("copies")
    return mixed.select("doc_id", "text_hash", "source", "size", "source_size", "target", copies, *carried)
