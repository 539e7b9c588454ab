"""Byte-level BPE that finds each word's merges by backtracking instead of replaying them.

An Aho-Corasick automaton lists the vocabulary's matches in a word.  Starting with the
longest match, a token is taken if it can follow its left neighbour, that is, if merging
by rank would leave the border between the two alone; otherwise the next shorter match is
tried, and a dead end gives the last token back.  The outcome equals the merge-by-merge
result, in time linear in the word.  Words repeat, so each worker remembers what it has
encoded.  Decoding copies slices of one byte string that an offset table points into.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import small_batches

# Unicode's White_Space characters, as a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces that tokens never reach across: a run of common letters up to an ASCII character
# that is none, any other run of characters, each with the one blank before it; white space.
_PIECES = re.compile(
    rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++(?![^\x00-@\[-`{{-\x7f])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# A piece that is a single word for certain.
_LETTERS = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_REMEMBERED = 600_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class _Remembered(dict):
    """Encoded pieces by text; what is missing is worked out, and all goes when it is full."""

    def __init__(self, work):
        self._work = work

    def __missing__(self, piece: str) -> bytes:
        found = self._work(piece)
        if len(piece) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = found
        return found


class BacktrackingBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file without a normalizer."""

    def __init__(self, definition: str):
        import ahocorasick
        from tokenizers.pre_tokenizers import ByteLevel

        spec = json.loads(definition)
        model = spec["model"]
        if spec.get("normalizer") or model["type"] != "BPE" or model.get("end_of_word_suffix"):
            raise ValueError("only byte-level BPE without normalizer or word ends is supported")
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._between = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        # How each token comes about: its rank (plain bytes: -1) and two parts.
        self._rank = dict.fromkeys(self._ids, -1)
        self._parts: dict[str, tuple[str, str]] = {}
        self._merge: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merge[left, right] = rank
            self._rank[left + right] = rank
            self._parts[left + right] = (left, right)
        self._automaton = ahocorasick.Automaton()
        # The longest token that each beginning of a token starts with.
        self._longest: dict[str, str] = {}
        for token in sorted(self._ids, key=len):
            self._automaton.add_word(token, len(token))
            best = ""
            for end in range(1, len(token) + 1):
                start = token[:end]
                best = self._longest.setdefault(start, start if start in self._ids else best)
        self._automaton.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}
        self._known = _Remembered(self._piece)
        self._most = max(map(len, self._ids))
        letters = _byte_letters()
        self._letters = {b: c for c, b in letters.items()}
        size = max([*self._ids.values(), *special.values()]) + 1
        pieces = [b""] * size
        for token, i in self._ids.items():
            pieces[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            pieces[i] = token.encode()
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging by rank leaves ``left`` and ``right`` as they are side by side.

        Undoes the younger of the two tokens again and again.  The border falls if its
        neighbours at some time had a merge due before the one that hid them.
        """
        key = (left, right)
        known = self._fits.get(key)
        if known is not None:
            return known
        until = len(self._merge)
        fits = True
        while True:
            if self._merge.get((left, right), until) < until:
                fits = False
                break
            a, b = self._rank[left], self._rank[right]
            if a < 0 and b < 0:
                break
            if a > b:
                until, left = a, self._parts[left][1]
            else:  # of equal merges the left one comes first
                until, right = b + 1, self._parts[right][0]
        if len(self._fits) > _REMEMBERED:
            self._fits.clear()
        self._fits[key] = fits
        return fits

    def _word(self, word: str) -> list[int]:
        """Token ids of one word, written in the vocabulary's letters."""
        size = len(word)
        reach, longest, fits = self._automaton.longest_prefix, self._longest, self._compatible
        dead: set[int] = set()
        tokens: list[str] = []
        at = 0
        token = longest[word[: reach(word)]] if word else ""
        while at < size:
            while token:
                end = at + len(token)
                if end not in dead and (not tokens or fits(tokens[-1], token)):
                    break
                token = longest[token[:-1]] if len(token) > 1 else ""
            if token:
                tokens.append(token)
                at = end
                if at < size:
                    rest = word[at : at + self._most]
                    token = longest[rest[: reach(rest)]]
            else:  # nothing fits here after this neighbour, which has to be shorter
                dead.add(at)
                last = tokens.pop()
                at -= len(last)
                token = longest[last[:-1]] if len(last) > 1 else ""
        return [self._ids[t] for t in tokens]

    def _piece(self, piece: str) -> bytes:
        if _LETTERS.fullmatch(piece):
            ids = self._word(piece.encode().decode("latin-1").translate(self._letters))
        else:
            ids = [i for word, _ in self._words(piece) for i in self._word(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._known.__getitem__, _PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        if self._between is None or not self._between.search(text):
            return self._plain(text)
        return b"".join(
            np.array([self._special[part]], "<u4").tobytes() if part in self._special else self._plain(part)
            for part in self._between.split(text)
            if part
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        starts = self._offsets[tokens]
        lengths = self._offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BacktrackingBpe:
    """One tokenizer per worker process and definition, with what it remembers."""
    return BacktrackingBpe(definition)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian uint32), ``n_tokens`` and ``decoded``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file.  Special tokens
    written out in a text get their own ids.  A null text counts as empty: no ids and an
    empty ``decoded``.  Rows stay as they are, repeated ones too; input columns with the
    names of the results are replaced.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("token_ids binary, n_tokens long, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition)
        for texts in batches:
            ids = [bpe.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame(
                {"token_ids": ids, "n_tokens": [len(i) // 4 for i in ids], "decoded": [bpe.decode(i) for i in ids]}
            )

    taken = {"token_ids", "n_tokens", "decoded"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    coded_docs = docs.select(*kept, coded(F.col(text)).alias("__coded"))
    return coded_docs.select(*kept, "__coded.token_ids", "__coded.n_tokens", "__coded.decoded")
