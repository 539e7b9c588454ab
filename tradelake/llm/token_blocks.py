"""Token ids in patched frame-of-reference blocks, and documents read back from them.

Layout.  The output folder holds one row per chunk: some whole documents in ascending id
order, at least ``CHUNK_IDS`` ids unless a partition ends.  ``shard`` and ``chunk`` give the
order of chunks.  A chunk's ids are cut into blocks of ``BLOCK_IDS``.  A block is

    minimum  uint32     subtracted from every id
    width    uint8      bits per packed offset, from a percentile of the offsets
    n_high   uint16     offsets that need more bits
    packed   ceil(block length * width / 8) bytes, least significant bit first
    places   n_high x uint16    where the larger offsets sit
    excess   n_high x uint32    their bits above the width

all little-endian.  ``block_starts`` (uint32) says where each block begins, so any range of
ids can be read without the rest.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.shared import small_batches

BLOCK_IDS = 1024
CHUNK_IDS = 1 << 20
PERCENTILE = 95
_HEAD = struct.Struct("<IBH")
_REMEMBERED = 600_000
_WORDS = re.compile(r"[^\x20\x09\x0A\x0D]+")
# A lower-case word, and what follows it up to white space if that starts with no letter.
_LOWER = r"a-z\xe0-\xf6\xf8-\xff"
_TAIL = re.compile(rf"([{_LOWER}]+)([.,!?%$&*#|;:]+)")
_LETTERS = re.compile(rf"[{_LOWER}]+")
# Accented letters as byte-level models spell them: one character for each UTF-8 byte.
_SPELLED = {
    code: "".join(chr(0x143 if b == 0xAD else b if b > 0xA0 else b + 0xA2) for b in chr(code).encode())
    for code in range(0xE0, 0x100)
}

CHUNKS = (
    "shard int, chunk int, n_ids long, doc_ids array<long>, doc_lengths array<long>, block_starts binary, blocks binary"
)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at least one and at most ``BLOCK_IDS`` ids."""
    least = int(ids.min())
    offsets = (ids - least).astype(np.uint32)
    width = int(np.partition(offsets, k := len(ids) * PERCENTILE // 100 - (PERCENTILE == 100))[k]).bit_length()
    high = np.flatnonzero(offsets >> width) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(offsets.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits.reshape(-1), bitorder="little").tobytes()
    return b"".join(
        (
            _HEAD.pack(least, width, len(high)),
            packed,
            high.astype("<u2").tobytes(),
            (offsets[high] >> width).astype("<u4").tobytes(),
        )
    )


def unpack_block(data: bytes, start: int, length: int) -> np.ndarray:
    """The ``length`` ids of the block that begins at ``start``."""
    least, width, n_high = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    size = (length * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=length * width, bitorder="little")
    wide = np.zeros((length, 32), np.uint8)
    wide[:, :width] = bits.reshape(length, width)
    ids = np.packbits(wide, axis=1, bitorder="little").reshape(-1).view("<u4").copy()
    places = np.frombuffer(data, "<u2", n_high, start + size)
    ids[places] |= np.frombuffer(data, "<u4", n_high, start + size + 2 * n_high) << np.uint32(width)
    return ids + np.uint32(least)


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Block starts and blocks of a run of ids."""
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return starts.astype("<u4").tobytes(), b"".join(blocks)


def unpack(starts: bytes, blocks: bytes, n_ids: int) -> np.ndarray:
    """All ids of a run of blocks."""
    parts = [
        unpack_block(blocks, int(start), min(BLOCK_IDS, n_ids - i * BLOCK_IDS))
        for i, start in enumerate(np.frombuffer(starts, "<u4"))
    ]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


class WordTokens(dict):
    """Packed token ids by white-space separated word, worked out by the tokenizers library.

    For tokenizers that drop white space, no token reaches beyond a word, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.encode(" a  b\n", add_special_tokens=False).ids != [
            *self._tokenizer.encode("a", add_special_tokens=False).ids,
            *self._tokenizer.encode("b", add_special_tokens=False).ids,
        ]:
            raise ValueError("the tokenizer keeps white space")
        # Words of lower-case letters can go straight to a model that gets them unchanged.
        self._model = self._tokenizer.model
        letters = "".join(map(chr, [*range(0x61, 0x7B), *range(0xE0, 0xF7), *range(0xF8, 0x100)]))
        self._direct = self._letters(letters) == self._tokenizer.encode(letters, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word if word.isascii() else word.translate(_SPELLED))]

    def __missing__(self, word: str) -> bytes:
        parts = _TAIL.fullmatch(word)
        if parts:
            return self[parts[1]] + self[parts[2]]
        if self._direct and _LETTERS.fullmatch(word):
            ids = self._letters(word)
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if text.isascii() and "<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """One tokenizer per worker process and definition, with the words it remembers."""
    return WordTokens(definition)


def write_token_blocks(docs: DataFrame, path: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the documents and write their ids to ``path`` in ascending order of ``doc_id``.

    ``definition`` is the JSON text of a tokenizer file that drops white space; ``end_id``
    follows each document.  A null text has no other id.  Documents without an id come
    first; rows that share an id are all written, next to each other.  The documents are
    dealt to partitions by ranges of ids, so order needs no single writer.
    """
    small_batches(docs.sparkSession)
    end = struct.pack("<I", end_id)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(definition)
        shard, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int | None] = []
        size = 0

        def chunk() -> pd.DataFrame:
            run = np.frombuffer(b"".join(ids), "<u4")
            starts, blocks = pack(run)
            lengths = [len(i) // 4 for i in ids]
            return pd.DataFrame([(shard, number, len(run), names, lengths, starts, blocks)], columns=columns)

        columns = ["shard", "chunk", "n_ids", "doc_ids", "doc_lengths", "block_starts", "blocks"]
        for batch in batches:
            for name, missing, content in zip(batch["doc"].fillna(0).astype("int64"), batch["no_id"], batch["text"]):
                found = tokens.encode(content or "") + end
                ids.append(found)
                names.append(None if missing else int(name))
                size += len(found) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    number, ids, names, size = number + 1, [], [], 0
        if ids:
            yield chunk()

    rows = docs.select(F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(F.col("key")).sortWithinPartitions("key", "text")
    rows = rows.select(F.coalesce("key", F.lit(0)).alias("doc"), F.isnull("key").alias("no_id"), "text")
    rows.mapInPandas(chunks, CHUNKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token blocks: ``doc_id, start, n_tokens, token_ids, ids_crc32``.

    ``start`` counts the ids before the document; ``token_ids`` are packed little-endian
    unsigned 32-bit integers; ``ids_crc32`` is their checksum.
    """
    stored = spark.read.schema(CHUNKS).parquet(path)
    small_batches(spark)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = unpack(row.block_starts, row.blocks, row.n_ids).tobytes()
                ends = np.cumsum(np.asarray(row.doc_lengths, np.int64))
                parts = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row.doc_lengths)]
                yield pd.DataFrame(
                    {
                        "shard": row.shard,
                        "chunk": row.chunk,
                        "doc_id": pd.array([None if d is None or d != d else int(d) for d in row.doc_ids], "Int64"),
                        "within": ends - row.doc_lengths,
                        "n_tokens": row.doc_lengths,
                        "token_ids": parts,
                        "ids_crc32": [zlib.crc32(p) for p in parts],
                    }
                )

    found = stored.mapInPandas(
        documents,
        "shard int, chunk int, doc_id long, within long, n_tokens long, token_ids binary, ids_crc32 long",
    )
    # Ids before each chunk: before its shard, over one row per shard, and within it.
    sizes = stored.select("shard", "chunk", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    inner = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    starts = sizes.select("shard", "chunk", inner.alias("inner")).join(shards, "shard")
    return found.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("before") + F.col("inner") + F.col("within")).alias("start"), "n_tokens", "token_ids", "ids_crc32"
    )
