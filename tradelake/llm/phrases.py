"""Phrases whose words occur together more often than chance, counted with stripes.

A stripe belongs to a prefix of words and maps each next word to how often it follows.  Tasks
build stripes over their texts and Spark adds them up word by word.  Their entries count the
phrases one word longer; an entry is in turn the total of a longer prefix, and a stripe's
largest entry tells whether a phrase only occurs inside a longer one.

Stripes are built for empty prefixes first, then for ever longer ones.  A phrase can only be
frequent if the same phrase without its first or last word is, so each pass counts just those
where both are.  Tasks look that up in a filter of fixed size; what it lets through by mistake
is counted in vain, never wrongly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.shared import saved, small_batches

LONGEST = 5
FEWEST = 100
MOST = 2000

# Size of the filter of frequent phrases: 16 MB, whatever the corpus.
FILTER_BITS = 27
# A task sends its stripes after so many words, or different words.
SEND_WORDS = 4_000_000
SEND_VOCABULARY = 500_000
CHUNK_BYTES = 4 << 20
# Stripes of common prefixes travel in parts by next word, so that none is left to a single task.
# Common is what starts with a word that makes up this share of all words; there are few.
EMPTY_PREFIX_PARTS = 4096
PREFIX_PARTS = 64
COMMON_SHARE = 1 / 2000

# Lower-cases A-Z and turns whatever ends a piece of text into a full stop.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")

STRIPES = pa.schema(
    [("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
)


def _mixed(so_far: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (so_far ^ (so_far >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word


def _spots(mixed: np.ndarray) -> np.ndarray:
    """Where in the filter hashed phrases are marked."""
    return (_mixed(mixed, np.uint64(0)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _marked(known: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return (known[spots >> 6] >> (spots & 63).astype(np.uint64)) & np.uint64(1) == 1


class _Counter:
    """Counts the phrases of one length in one language."""

    def __init__(
        self, lang: str, length: int, common: np.ndarray | None = None, words_known: np.ndarray | None = None, known: np.ndarray | None = None
    ):
        self.lang, self.length, self.common, self.words_known, self.known = lang, length, common, words_known, known
        self.seed = zlib.crc32(lang.encode())
        self._restart()

    def _restart(self) -> None:
        # Each word, and the place where it came first; a full stop ends a piece of text.
        self.places = {b".": 0}
        self.numbers: list[np.ndarray] = []
        self.size = 1

    def add(self, texts: list[bytes]) -> bool:
        """Take in some texts; returns whether it is time to send."""
        words = b".".join([*texts, b""]).translate(PIECES).replace(b".", b" . ").split()
        places = map(self.places.setdefault, words, range(self.size, self.size + len(words)))
        self.numbers.append(np.fromiter(places, np.int32, len(words)))
        self.size += len(words)
        return self.size > SEND_WORDS or len(self.places) > SEND_VOCABULARY

    def _numbered(self) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The text as numbers of words, 0 for those that don't count, and the words' hashes and names."""
        names = list(self.places)
        hashes = np.fromiter((zlib.crc32(word, self.seed) for word in names), np.uint64, len(names))
        dense = np.zeros(self.size, np.int32)
        if self.words_known is None:
            counted = np.arange(1, len(names))
        else:
            counted = np.flatnonzero(_marked(self.words_known, _spots(hashes[1:]))) + 1
        dense[np.fromiter(self.places.values(), np.int64, len(names))[counted]] = np.arange(1, len(counted) + 1)
        numbers = dense[np.concatenate([*self.numbers, np.zeros(self.length, np.int32)])]
        return numbers, np.append(np.uint64(0), hashes[counted]), [b"", *(names[i] for i in counted)]

    def stripes(self) -> pa.RecordBatch:
        """The stripes of what was taken in since the last call."""
        numbers, hashes, names = self._numbered()
        names = pa.array(names, pa.binary()).cast(pa.string())
        if self.length == 1:
            counts = np.bincount(numbers, minlength=len(names))
            # The entry of the empty word counts all words.
            counts[0] = counts[1:].sum()
            at = last = np.flatnonzero(counts)
            counts, prefix, parts = counts[at], np.zeros(len(at), np.int64), np.uint64(EMPTY_PREFIX_PARTS)
        else:
            starts = self._candidates(numbers, hashes)
            code = numbers[starts].astype(np.int64)
            for i in range(1, self.length - 1):
                code = np.unique(code << 32 | numbers[starts + i], return_inverse=True)[1]
            phrases, first, counts = np.unique(code << 32 | numbers[starts + self.length - 1], return_index=True, return_counts=True)
            at, prefix, last = starts[first], phrases >> 32, phrases & 0xFFFFFFFF
            parts = np.where(np.isin(hashes, self.common), PREFIX_PARTS, 1).astype(np.uint64)[numbers[at]]
        part = (hashes[last] % parts).astype(np.int32)
        order = np.lexsort((part, prefix))
        at, prefix, last, part, counts = (x[order] for x in (at, prefix, last, part, counts))
        new = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(part) != 0))[: len(at)])
        ends = pa.array(np.append(new, len(at)).astype(np.int32))
        heads = [names.take(pa.array(numbers[at[new] + i])) for i in range(self.length - 1)]
        columns = [
            pa.repeat(pa.scalar(self.lang), len(new)),
            pc.binary_join_element_wise(*heads, " ") if heads else pa.repeat(pa.scalar(""), len(new)),
            pa.array(part[new]),
            pa.ListArray.from_arrays(ends, names.take(pa.array(last))),
            pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
        ]
        self._restart()
        return pa.RecordBatch.from_arrays(columns, schema=STRIPES)

    def _candidates(self, numbers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where phrases start that are frequent without their first and without their last word."""
        counted = numbers > 0
        long = len(numbers) - self.length
        if self.length == 2:
            return np.flatnonzero(counted[:long] & counted[1 : long + 1])
        starts = np.flatnonzero(np.logical_and.reduce([counted[i : long + 1 + i] for i in range(self.length - 1)]))
        mixed = hashes[numbers[starts]]
        for i in range(1, self.length - 1):
            mixed = _mixed(mixed, hashes[numbers[starts + i]])
        frequent = np.zeros(long + 2, bool)
        frequent[starts] = _marked(self.known, _spots(mixed))
        return np.flatnonzero(frequent[:-1] & frequent[1:])


def _filter(phrases: DataFrame) -> np.ndarray:
    """A table of bits that marks the given phrases, all of one length."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixed = []
            for lang, phrase in zip(batch["lang"], batch["phrase"]):
                seed = zlib.crc32(lang.encode())
                mixed.append([zlib.crc32(word, seed) for word in phrase.encode().split(b" ")])
            columns = np.array(mixed, np.uint64).T
            total = columns[0]
            for column in columns[1:]:
                total = _mixed(total, column)
            spots = _spots(total)
            yield pd.DataFrame({"at": spots >> 6, "bits": (np.uint64(1) << (spots & 63).astype(np.uint64)).view(np.int64)})

    found = phrases.select("lang", "phrase").mapInPandas(marks, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    found = found.toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _common_words(words: DataFrame) -> np.ndarray:
    """The hashes of words that make up ``COMMON_SHARE`` of all words; at most its inverse."""
    total = words.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
    found = words.where((F.col("phrase") != "") & (F.col("n") > COMMON_SHARE * total)).collect()
    return np.array([zlib.crc32(r["phrase"].encode(), zlib.crc32(r["lang"].encode())) for r in found], np.uint64)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, fewest: int = FEWEST) -> DataFrame:
    """How often phrases of up to ``longest`` words occur: ``lang, phrase, length, n``.

    Has every phrase found at least ``fewest`` times in a language, and under the phrase ""
    the number of all its words.  Words end at blanks and tabs, phrases also at ``.,;:!?``
    and line ends; A-Z are lower-cased.  Null languages count as ``und``; null texts are empty.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    levels, filters = [], []
    for length in range(1, longest + 1):
        # Common words, and the filters of single words and of the phrases one word shorter.
        shared = spark.sparkContext.broadcast([common, filters[0], filters[-1]] if filters else [])

        def count(batches: Iterator[pa.RecordBatch], length: int = length, shared=shared) -> Iterator[pa.RecordBatch]:
            counters: dict[str, _Counter] = {}
            for batch in batches:
                for name in pc.unique(batch["lang"]).to_pylist():
                    counter = counters.setdefault(name, _Counter(name, length, *shared.value))
                    part, size = [], 0
                    for value in batch["text"].filter(pc.equal(batch["lang"], name)):
                        part.append(value.as_py().encode())
                        size += len(part[-1])
                        if size > CHUNK_BYTES:
                            if counter.add(part):
                                yield counter.stripes()
                            part, size = [], 0
                    if counter.add(part):
                        yield counter.stripes()
            for counter in counters.values():
                yield counter.stripes()

        schema = "lang string, prefix string, part int, words array<string>, counts array<long>"
        stripes = texts.mapInArrow(count, schema).repartition("lang", "prefix", "part")
        entries = stripes.select("lang", "prefix", "part", F.explode(F.arrays_zip("words", "counts")).alias("e"))
        summed = entries.groupBy("lang", "prefix", "part", F.col("e.words").alias("word")).agg(F.sum("e.counts").alias("n"))
        phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
        found = summed.where(F.col("n") >= fewest).select("lang", phrase.alias("phrase"), F.lit(length).alias("length"), "n")
        levels.append(saved(found, "phrases"))
        shared.unpersist()
        if length < longest:
            filters.append(_filter(levels[-1].where("phrase <> ''")))
            if not filters[-1].any():
                break
        if length == 1:
            common = _common_words(levels[0])
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, fewest: int = FEWEST, most: int = MOST
) -> DataFrame:
    """The ``most`` phrases of each language that occur most above chance, best first.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase of 2 to ``longest`` words found
    ``a`` times, at least ``fewest``, is cut in two where that explains it best: its first part is
    found ``l`` times, the rest ``r`` times, among ``n`` words.  The score is 1000 a n / (l r),
    rounded down.  Phrases that only occur inside a longer one are left out.  Ties go to the
    more frequent phrase, then to the first by code points.  Repeated documents count each time.
    """
    every = frequent_phrases(docs, text, lang, longest, fewest)
    counts = every.select("lang", "phrase", "n")
    phrases = every.where("length > 1").withColumnRenamed("n", "a")

    parts = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    longer = phrases.where("length > 2").select("lang", F.explode(parts).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")

    cuts = phrases.select("lang", "phrase", "length", "a", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', cut - length)"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(counts.where("phrase = ''").select("lang", "n")), "lang")
    exact = "cast(1000 * a as decimal(18,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    cuts = cuts.withColumn("score", F.expr(exact))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
