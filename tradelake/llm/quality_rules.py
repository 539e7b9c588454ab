"""Quality rules whose cutoffs come from labelled documents, with a bounded error.

Some documents fail outright: too short, or mostly repeating themselves.  For the others a
few ratios are compared with cutoffs.  Cutoffs are only used if labelled documents prove, at
the confidence asked for, that together they reject no more than a given share of good
documents.  The proof is the exact binomial test: were the true share at the limit, so few
rejections among the labelled good documents would be too unlikely.

Every stratum (such as a language) has its own cutoffs.  They are tightened together in fixed
steps, from lenient to strict, up to the first step without proof.  As nothing after a failure
is tried, all steps of a stratum share one error probability, and about 220 good labels are
enough in each of four strata.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.shared import SPACE_CLASS, saved

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The share of good documents that cutoffs may reject, and the error probability of all proofs.
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
# What prose seldom exceeds; a ratio's cutoff is a multiple of it.
USUAL_LIMITS = {
    "symbol_ratio": 0.1,
    "repeated_line_ratio": 0.3,
    "repeated_word_ratio": 0.2,
    "capital_ratio": 0.3,
    "short_word_ratio": 0.2,
}
# The multiples tried, from lenient to strict.
STEPS = [5.0, 3.0, 2.0, 1.5, 1.2, 1.0, 0.8, 0.65, 0.5, 0.4, 0.3, 0.2, 0.1]


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``__repeated``: words inside windows that occur at least twice.

    Works on ``__windows``, the hash of each window, and ``__words``.  Every step is a column
    of its own, as Spark would work out a shared expression once for each use.
    """
    windows = F.col("__windows")
    none = F.size(F.array_distinct(windows)) == F.size(windows)
    tagged = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("__tagged", F.when(~none, tagged))
    # In order of hash, a repeated window has an equal neighbour.
    df = df.withColumn("__hash", F.col("__tagged.h")).withColumn("__place", F.col("__tagged.i"))
    later = F.slice("__hash", 2, F.size("__hash"))
    df = df.withColumn("__same", F.zip_with("__hash", later, lambda a, b: F.coalesce(a == b, F.lit(False))))
    before = F.concat(F.array(F.lit(False)), "__same")
    either = F.zip_with("__same", before, lambda a, b: a | b)
    places = F.array_sort(F.array_compact(F.zip_with("__place", either, lambda i, same: F.when(same, i))))
    df = df.withColumn("__places", places)
    # A window adds the words up to the next repeated one, and at most its own.
    following = F.concat(F.slice("__places", 2, F.size("__places")), F.array(F.size("__words")))
    added = F.zip_with("__places", following, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    return df.withColumn("__repeated", F.coalesce(F.aggregate(added, F.lit(0), lambda total, x: total + x), F.lit(0)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, symbols and repeats to each document, in place of ``text``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_lines`` with a word, and ``n_dup_lines`` of them that equal an earlier
    line; ``n_repeat_words``, words inside windows of 8 words that the text holds twice or
    more; ``n_capitals``, capital letters; ``n_short_words`` without a letter or digit.
    A null text has none of all.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    split = docs.select(
        *others,
        content.alias("__text"),
        F.array_remove(F.split(content, f"[{SPACE_CLASS}]+"), "").alias("__words"),
        F.filter(F.split(content, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("__lines"),
    )
    hashed = split.withColumn("__hashes", F.transform("__words", lambda word: F.xxhash64(word)))
    # Hashes of 2, 4 and 8 words in a row, each from two hashes of half as many.
    for step in (1, 2, 4):
        later = F.slice("__hashes", step + 1, F.greatest(F.size("__hashes") - step, F.lit(0)))
        hashed = hashed.withColumn("__hashes", F.zip_with("__hashes", later, lambda a, b: F.xxhash64(a, b)))
    # Those near the end lack words.
    n_windows = F.greatest(F.size("__words") - (WINDOW_WORDS - 1), F.lit(0))
    hashed = _with_repeated_words(hashed.withColumn("__windows", F.slice("__hashes", 1, n_windows)))

    def count(pattern: str) -> Column:
        return F.regexp_count("__text", F.lit(pattern)).cast("long")

    return hashed.select(
        *others,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__repeated").cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(rf"(?<![^{SPACE_CLASS}])[^{SPACE_CLASS}\p{{L}}\p{{N}}]+(?![^{SPACE_CLASS}])").alias("n_short_words"),
    )


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbol_ratio": F.col("n_symbols") / chars,
        "repeated_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_ratio": F.col("n_repeat_words") / words,
        "capital_ratio": F.col("n_capitals") / chars,
        "short_word_ratio": F.col("n_short_words") / words,
    }


def chance_of_so_few(rejected: Column, good: Column, share: float) -> Column:
    """Probability of at most ``rejected`` successes in ``good`` trials of chance ``share``.

    Adds up the binomial terms, each made from the one before, as logarithms.
    """
    odds = F.lit(share / (1 - share))
    first = good * F.log(F.lit(1 - share))
    start = F.struct(first.alias("term"), F.exp(first).alias("total"))

    def step(so_far: Column, i: Column) -> Column:
        term = so_far["term"] + F.log((good - i + 1) / i * odds)
        return F.struct(term.alias("term"), (so_far["total"] + F.exp(term)).alias("total"))

    terms = F.when(rejected >= 1, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, start, step, lambda end: end["total"])


def _excess(ratio: str) -> Column:
    return F.col(ratio) / F.lit(USUAL_LIMITS[ratio])


def proven_cutoffs(labelled: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """The strictest proven multiple of ``USUAL_LIMITS`` in each stratum: ``stratum, cutoff``.

    ``labelled`` has ``stratum``, the ratios and ``good``.  All ratios together may reject
    ``max_false_rejection`` of a stratum's good documents.  Strata without proof are left out,
    as where too few documents are labelled.
    """
    steps = F.array(*map(F.lit, STEPS))
    worst = F.greatest(*map(_excess, USUAL_LIMITS))
    counted = (
        labelled.where("good")
        # How many steps reject a document, so that few rows are left whatever the input.
        .groupBy("stratum", F.size(F.filter(steps, lambda step: worst > step)).alias("above"))
        .agg(F.count("*").alias("n"))
        .select("*", F.posexplode(steps).alias("place", "cutoff"))
        .groupBy("stratum", "place", "cutoff")
        .agg(
            F.sum("n").alias("good"),
            F.sum(F.when(F.col("place") >= len(STEPS) - F.col("above"), F.col("n")).otherwise(0)).alias("rejected"),
        )
    )
    # Strata that no outcome could prove anything for don't take part in the error.
    provable = (F.col("place") == 0) & (F.pow(F.lit(1 - max_false_rejection), "good") <= error)
    strata = F.greatest(F.count(F.when(provable, 1)).over(Window.partitionBy()), F.lit(1))
    chance = chance_of_so_few(F.col("rejected"), F.col("good"), max_false_rejection)
    so_far = Window.partitionBy("stratum").orderBy("place")
    return (
        counted.withColumn("proven", chance <= error / strata)
        .withColumn("proven", F.min("proven").over(so_far))
        .where("proven")
        .groupBy("stratum")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    doc_id: str = "doc_id",
    text: str = "text",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR,
) -> DataFrame:
    """Measures of each document with ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents.  A document labelled more
    than once is good if all its labels say so; null labels don't count.  ``failed_rules``
    names the ratios above their cutoffs.  One row per input row; a null text has no words
    and so fails.  A null stratum is a stratum of its own.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = text_measures(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"), F.col(text).alias("text"))
    )
    measured = saved(measured.withColumns(_ratios()).withColumn("base_failed", base_failed), "quality-measures")
    good = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg((F.min("quality") == 1).alias("good"))
    labelled = measured.where(~F.col("base_failed")).join(good, F.col("doc_id") == F.col("id"))
    cutoffs = proven_cutoffs(labelled, max_false_rejection, error).withColumnRenamed("stratum", "of")
    failed = F.array_compact(F.array(*(F.when(_excess(n) > F.col("cutoff"), F.lit(n)) for n in USUAL_LIMITS)))
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("failed_rules", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("of", "cutoff")
