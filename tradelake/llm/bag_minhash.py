"""Near-duplicate documents by weighted MinHash over word windows, counting repeats.

A document is the bag of its five-word windows; two documents are alike to the degree that
their bags overlap: the sum of smaller counts over the sum of larger counts.

Signatures follow BagMinHash.  Every window starts random points in time, as many as its
count is high, each aimed at one of the registers; a register keeps its earliest point.  Two
bags then agree in a register with a probability equal to their overlap.  Counts are cut into
strips (0-1, 1-2, 2-4, 4-8 ...) that each have a point process of their own, so a window
with a higher count has the points of a lower count and more.  Only the points up to the
time at which all registers are bound to be taken need to be drawn, which for long documents
is less than one a window.

Bands of registers deal documents to buckets.  In each bucket everyone is compared with
the member that meets most others in all its buckets, by their true bags.  Whoever is neither like it nor linked to it otherwise is
then compared with the bucket's members outside its own group, so nothing alike within a
bucket is missed, while large groups of copies cost one comparison a member.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import SPACE_CLASS, linked_groups, saved, small_batches, spanning_links

WINDOW_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
REGISTERS = BANDS * BAND_ROWS
BLOCK_DOCS = 500
_COLUMNS = 8192
_REMEMBERED = 400_000
_WORDS = re.compile(rf"[^{SPACE_CLASS}]+")
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        found = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found
        return found


_hashes = _WordHashes()


def windows(text: str | None) -> np.ndarray:
    """Sorted hashes of all five-word windows; of all words together if there are fewer."""
    words = _WORDS.findall(text or "")
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WINDOW_WORDS, len(words))
    found = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        found = mix(found + each[k : k + len(found)] + _GOLD)
    found.sort()
    return found


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted bags."""
    if not len(a) or not len(b):
        return 0.0
    names, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(names, others), len(names) - 1)
    same = names[at] == others
    shared = int(np.minimum(counts[at[same]], other_counts[same]).sum())
    return shared / (len(a) + len(b) - shared)


def signatures(bags: list[np.ndarray]) -> np.ndarray:
    """BagMinHash registers of non-empty sorted bags, one row each."""
    sizes = np.array([len(b) for b in bags])
    flat = np.concatenate(bags)
    owner = np.repeat(np.arange(len(bags)), sizes)
    first = np.ones(len(flat), bool)
    first[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    weight = np.diff(np.append(starts, len(flat)))
    flat, owner = flat[starts], owner[starts]

    best = np.full(len(bags) * REGISTERS, np.inf)
    value = np.zeros(len(bags) * REGISTERS, np.uint64)
    until = REGISTERS * (np.log(REGISTERS) + 4) / sizes
    todo = np.ones(len(bags), bool)
    while todo.any():
        low, high = 0, 1
        part = todo[owner]
        while part.any():
            at = np.flatnonzero(part)
            doc, top = owner[at], weight[at]
            state = mix(flat[at] ^ mix(np.full(1, high, np.uint64)))
            time = np.zeros(len(at))
            while len(doc):
                state = mix(state + _GOLD)
                time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (high - low)
                live = time <= until[doc]
                doc, top, state, time = doc[live], top[live], state[live], time[live]
                place = mix(state ^ _GOLD)
                # A point's height within the strip decides whether the count reaches it.
                height = low + (high - low) * ((place >> np.uint64(32)).astype(float) / (1 << 32))
                hit = height < top
                cell = doc[hit] * REGISTERS + ((place[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
                np.minimum.at(best, cell, time[hit])
                won = best[cell] == time[hit]
                value[cell[won]] = state[hit][won]
            low, high = high, 2 * high
            part = todo[owner] & (weight > low)
        todo = np.isinf(best.reshape(-1, REGISTERS)).any(1)
        until[todo] *= 2
    return value.reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A bucket key for each band of registers."""
    bands = registers.reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys + bands[:, :, k] + _GOLD)
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc, bag, keys`` for every document with words; equal ``bag`` means equal bags."""

    @F.pandas_udf("bag binary, keys array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        bags = [windows(t) for t in texts]
        full = [i for i, b in enumerate(bags) if len(b)]
        out = pd.DataFrame({"bag": [None] * len(bags), "keys": [None] * len(bags)}, dtype=object)
        if full:
            keys = band_keys(signatures([bags[i] for i in full]))
            for i, row in zip(full, keys):
                out.iat[i, 0] = hashlib.blake2b(bags[i].tobytes(), digest_size=16).digest()
                out.iat[i, 1] = row
        return out

    return docs.select("doc", sketched("text").alias("s")).select("doc", "s.bag", "s.keys")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of documents whose bags overlap enough."""

    @F.pandas_udf("double")
    def overlaps(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([overlap(windows(a), windows(b)) for a, b in zip(ones, others)], dtype=float)

    both = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("one")), "a")
    both = both.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("other")), "b")
    return both.withColumn("similarity", overlaps("one", "other")).where(F.col("similarity") >= SIMILARITY).select("a", "b")


def _overlaps(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Similarity of each bag of one list with each of another."""

    def numbered(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        # The second, third ... copy of a window in a bag count as windows of their own.
        found = []
        for bag in bags:
            first = np.searchsorted(bag, bag)
            found.append(mix(bag + (np.arange(len(bag)) - first).astype(np.uint64) * _GOLD))
        return np.concatenate(found), np.repeat(np.arange(len(bags)), [len(b) for b in bags])

    (a, a_of), (b, b_of) = numbered(ones), numbered(others)
    common = np.intersect1d(a, b)
    shared = np.zeros((len(ones), len(others)), np.float32)
    for i in range(0, len(common), _COLUMNS):
        part = common[i : i + _COLUMNS]
        sides = []
        for codes, owner, n in ((a, a_of, len(ones)), (b, b_of, len(others))):
            at = np.minimum(np.searchsorted(part, codes), len(part) - 1)
            hit = part[at] == codes
            side = np.zeros((n, len(part)), np.float32)
            side[owner[hit], at[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    sizes = np.array([len(x) for x in ones])[:, None] + np.array([len(x) for x in others])[None, :]
    return shared / (sizes - shared)


def _compare_blocks(ones: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    links = []
    if len(ones) and len(others):
        alike = _overlaps([windows(t) for t in ones["text"]], [windows(t) for t in others["text"]]) >= SIMILARITY
        alike &= ones["group"].to_numpy()[:, None] != others["group"].to_numpy()[None, :]
        links = spanning_links(alike, ones["doc"].to_numpy(np.int64), others["doc"].to_numpy(np.int64))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_across(families: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the groups found so far inside each family.

    A family is what buckets hold together.  Whoever is outside its family's largest group is
    compared with the whole family, ``BLOCK_DOCS`` by ``BLOCK_DOCS`` documents a task.
    """
    placed = families.select(F.col("node").alias("doc"), F.col("component").alias("family"))
    placed = placed.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    placed = saved(placed.select("doc", "family", F.coalesce("component", "doc").alias("group")), "families")
    counts = placed.groupBy("family", "group").agg(F.count("*").alias("n"))
    largest = counts.groupBy("family").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("inside")
    )

    def blocks(n: Column) -> Column:
        return F.ceil(n / BLOCK_DOCS).cast("int")

    largest = largest.where("n > inside").select(
        "family", "largest", blocks(F.col("n")).alias("all_blocks"), blocks(F.col("n") - F.col("inside")).alias("out_blocks")
    )
    here = placed.join(largest, "family").join(texts, "doc")
    mine, every = F.xxhash64("doc"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outside = here.where("group <> largest").select(
        "family", F.pmod(mine, "out_blocks").cast("int").alias("i"), every("all_blocks").alias("j"), "doc", "group", "text"
    )
    inside = here.select(
        "family", every("out_blocks").alias("i"), F.pmod(mine, "all_blocks").cast("int").alias("j"), "doc", "group", "text"
    )
    keys = ["family", "i", "j"]
    # New columns on either side, as both come from one table.
    outside = outside.select(*(F.col(c).alias(c) for c in outside.columns))
    inside = inside.select(*(F.col(c).alias(c) for c in inside.columns))
    return outside.groupBy(*keys).cogroup(inside.groupBy(*keys)).applyInPandas(_compare_blocks, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate groups: ``doc_id, component_id, kept``, one row per document id.

    ``component_id`` is the smallest id a document is linked to by overlaps of
    ``SIMILARITY`` or more, over any number of steps; ``kept`` marks that document of each
    group.  Documents without words, or null, stay alone.  Where rows repeat an id, the
    greatest of their texts counts.  Rows without an id are left out.  Two documents that
    overlap by 0.8 share no bucket with a probability of 1 in 40,000.
    """
    small_batches(docs.sparkSession)
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = saved(_sketches(named), "sketches")
    # Equal bags need one comparison for all.
    members = sketches.where(F.col("bag").isNotNull())
    reps = saved(
        members.groupBy("bag").agg(F.min("doc").alias("rep"), F.min("keys").alias("keys")), "sketch-groups"
    )
    buckets = reps.select("rep", F.explode("keys").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = saved(buckets.join(sizes, "key"), "buckets")
    # The text that copies were made from meets more of them than they meet each other.
    met = buckets.groupBy("rep").agg(F.sum("n").alias("met"))
    leaders = buckets.join(met, "rep").groupBy("key").agg(F.max_by("rep", F.struct("met", -F.col("rep"))).alias("leader"))
    buckets = saved(buckets.join(leaders, "key").select("key", "rep", "leader"), "buckets")
    ids = buckets.select("rep").distinct()
    texts = named.join(ids.hint("merge"), F.col("doc") == F.col("rep"), "left_semi")
    texts = saved(texts.groupBy("doc").agg(F.max("text").alias("text")), "bucket-texts")
    first = buckets.where("rep <> leader").select(F.greatest("rep", "leader").alias("a"), F.least("rep", "leader").alias("b"))
    first = first.distinct()
    links = saved(_alike(first, texts), "links")
    groups = linked_groups(links, "groups")

    more = saved(_links_across(linked_groups(first, "families"), groups, texts), "links")
    if not more.isEmpty():
        groups = linked_groups(links.union(more), "groups")

    found = members.select("doc", "bag").join(reps.select("bag", "rep"), "bag").select("doc", "rep")
    found = found.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select("doc", F.coalesce("component", "rep").alias("component"))
    alone = sketches.where(F.col("bag").isNull()).select("doc", F.col("doc").alias("component"))
    result = found.union(alone).groupBy("doc").agg(F.min("component").alias("component_id"))
    return result.select(F.col("doc").alias("doc_id"), "component_id", (F.col("doc") == F.col("component_id")).alias("kept"))
