"""Dropping lines that many documents repeat, by probing compact arrays of line counts.

Lines are compared by key: the line without white space at its ends and with A-Z in lower
case.  Long keys that enough documents hold stay only in the document with the largest id.

The hashes of such keys are dealt to shards.  Each shard gets a minimal perfect hash (a
few bit arrays, one per level; a key sits at the first level where it met no other key)
that numbers its keys without gaps, and arrays at those numbers: a fingerprint that tells
foreign keys apart, the document count and the last holder.  Documents send only 16-byte
line hashes to the shards, never lines, and get back the hashes to drop.  Shards that very
frequent lines make busy are probed by several tasks, each with a copy of the arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import SPACE_BYTES, saved, small_batches

KEYS_PER_SHARD = 200_000
PROBES_PER_TASK = 500_000
_GAP = 2  # slots per key at each level
_ODD = np.uint64(0x9E3779B97F4A7C15)


def line_hashes(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 16-byte hash of each line's key; None for keys shorter than ``min_chars``."""
    found: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(SPACE_BYTES)
        if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "surrogatepass")) < min_chars):
            found.append(None)
        else:
            found.append(hashlib.blake2b(key.lower(), digest_size=16).digest())
    return found


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level * 0x5851F42D4C957F2D + 1) & 0xFFFFFFFFFFFFFFFF)) * _ODD
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: numbers them 0 to n - 1."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._taken = np.unpackbits(bits)
        self._before = np.cumsum(self._taken) - self._taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        left = np.unique(keys.astype(np.uint64))
        while len(left):
            size = (_GAP * len(left) + 7) // 8 * 8
            at = _slots(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            sizes.append(size)
            left = left[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key that was not built in gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _slots(keys[left], level, size)
            hit = self._taken[at] == 1
            found[left[hit]] = self._before[at[hit]]
            left, base = left[~hit], base + size
        return found


def _signed(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


_INDEX = "shard int, copy int, sizes array<int>, bits binary, fingerprints binary, counts binary, holders binary"


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The index of a shard's lines; lines that share the first half of their hash go to further ones."""
    rows = []
    for _, part in shard.groupby(shard.groupby("high").cumcount()):
        keys = _signed(part["high"])
        numbering = PerfectHash.build(keys)
        at = numbering.index(keys)
        row = {"shard": part["shard"].iloc[0], "copy": 0, "sizes": numbering.sizes, "bits": numbering.bits.tobytes()}
        for name, column in (("fingerprints", "low"), ("counts", "n_docs"), ("holders", "holder")):
            values = np.zeros(len(part), np.int64)
            values[at] = part[column].to_numpy(np.int64)
            row[name] = values.tobytes()
        rows.append(row)
    return pd.DataFrame(rows)


def _prober(min_docs: int):
    def probe(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(index):
            return pd.DataFrame({"doc": pd.Series(dtype="int64"), "hash": pd.Series(dtype=object)})
        high, low = _signed(lines["high"]), lines["low"].to_numpy(np.int64)
        drop = np.zeros(len(lines), bool)
        for row in index.to_dict("records"):
            at = PerfectHash(list(row["sizes"]), np.frombuffer(row["bits"], np.uint8)).index(high)
            arrays = {c: np.frombuffer(row[c], np.int64)[at] for c in ("fingerprints", "counts", "holders")}
            often = (at >= 0) & (arrays["fingerprints"] == low) & (arrays["counts"] >= min_docs)
            drop |= often & (arrays["holders"] != lines["doc"].to_numpy(np.int64))
        pairs = np.stack([high[drop].view(np.int64), low[drop]], 1).astype(">i8")
        return pd.DataFrame({"doc": lines["doc"].to_numpy(np.int64)[drop], "hash": [p.tobytes() for p in pairs]})

    return probe


def _repeated_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """The line hashes each document has to drop: ``doc, drops``."""

    @F.pandas_udf("array<struct<high: long, low: long>>")
    def hashed(texts: pd.Series) -> pd.Series:
        def pairs(t):
            keys = {h for h in line_hashes(t, min_chars) if h}
            return [{"high": int(a), "low": int(b)} for a, b in np.frombuffer(b"".join(keys), ">i8").reshape(-1, 2)]

        return texts.map(pairs, na_action=None)

    lines = saved(
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).cast("long").alias("doc"), F.explode(hashed(F.col(text))).alias("k"))
        .select("doc", "k.high", "k.low"),
        "line-hashes",
    )
    # Documents are counted by id, so rows that repeat an id count once.
    distinct = saved(
        lines.groupBy("high", "low", "doc")
        .agg(F.lit(1).alias("one"))
        .groupBy("high", "low")
        .agg(F.count("one").alias("n_docs"), F.max("doc").alias("holder")),
        "distinct-lines",
    )
    shards = distinct.count() // KEYS_PER_SHARD + 1
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    # What a shard will be asked for, in tasks' worth.
    busy = lines.groupBy(shard).agg((F.count("*") / PROBES_PER_TASK).cast("int").alias("more"))
    index = (
        distinct.select("*", shard)
        .groupBy("shard")
        .applyInPandas(_build, _INDEX)
        .join(busy, "shard")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("more"))))
        .drop("more")
    )
    probes = lines.select("*", shard).join(busy, "shard")
    probes = probes.select("doc", "high", "low", "shard", F.pmod(F.xxhash64("doc"), F.col("more") + 1).cast("int").alias("copy"))
    hits = (
        probes.groupBy("shard", "copy")
        .cogroup(index.groupBy("shard", "copy"))
        .applyInPandas(_prober(min_docs), "doc long, hash binary")
    )
    return saved(hits.groupBy("doc").agg(F.collect_set("hash").alias("drops")), "dropped-lines")


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    Every row comes back with its columns, ``text`` holding the lines that stay, and with
    ``n_lines`` (before dropping) and ``n_dropped``; input columns of those names are
    replaced.  Keys shorter than ``min_chars`` code points never go.  The document with the
    largest id keeps every copy it has of a line.  A null or empty text is one empty line
    and comes back empty.  Documents without an id neither count nor lose lines; rows that
    share an id count as one document and lose the same lines.
    """
    small_batches(docs.sparkSession)
    drops = _repeated_lines(docs, doc_id, text, min_chars, min_docs)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, gone in batches:
            rows = []
            for t, drop in zip(texts, gone):
                lines = (t or "").split("\n")
                if drop is None:
                    rows.append((t or "", len(lines), 0))
                    continue
                drop = set(drop)
                kept = [line for line, h in zip(lines, line_hashes(t, min_chars)) if h not in drop]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    others = [c for c in docs.columns if c.lower() not in {"n_lines", "n_dropped"}]
    joined = docs.select(*(F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(others)))
    where = {c: f"in_{i}" for i, c in enumerate(others)}
    # The drops grow with the documents, so they are never broadcast.
    joined = joined.join(drops.hint("merge"), F.col(where[doc_id]).cast("long") == drops["doc"], "left")
    joined = joined.withColumn("new", cleaned(F.col(where[text]), F.col("drops")))
    return joined.select(
        *(F.col("new.text").alias(c) if c == text else F.col(where[c]).alias(c) for c in others),
        "new.n_lines",
        "new.n_dropped",
    )
