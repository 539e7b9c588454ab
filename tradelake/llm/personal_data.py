"""Personal data in text: exact patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  A bidirectional
LSTM with CRF transitions, written in numpy, learns from the patterns' spans how such data
looks in its surroundings, and adds spans that no pattern matches to the letter.

A text is cut into overlapping windows.  All four kinds contain a digit or an @, so windows
without either hold none and are passed over.  Where windows overlap, a character gets its
tag from the window in which it lies deeper, and spans are read off the whole text's tags, so
a window's border never cuts one.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import small_batches

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 64, 32
# The tagger learns from at most so many windows, of so many texts.
TRAINING_WINDOWS = 2000
TRAINING_TEXTS = 1000
WINDOWS_PER_TEXT = 2
LEAST_STEPS = 240
HIDDEN = 12
SHORTEST = 6

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TRIGGER = re.compile(r"[0-9@]| dot ")
# Numbers as long as a phone's or card's, however they are written.
_LONG_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9]){8,}")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the exact patterns, by kind and start."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:  # around each @, so that long runs without one cost nothing
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if not _DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def character_codes(text: str) -> np.ndarray:
    """What the tagger sees of each character: ASCII as it is, digits and letters as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _CODES[np.minimum(codes, 128)]


_CODES = np.arange(129) % 129
_CODES[ord("0") : ord("9") + 1] = ord("0")
_CODES[ord("A") : ord("Z") + 1] = ord("A")
_CODES[ord("a") : ord("z") + 1] = ord("a")


def window_starts(text: str) -> list[int]:
    """Where windows with a digit or @ begin, among windows every ``STRIDE`` characters."""
    hits = {m.start() // STRIDE for m in _TRIGGER.finditer(text)}
    return sorted({k * STRIDE for hit in hits for k in (hit - 1, hit) if k >= 0})


def _cut(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    return padded[np.asarray(starts)[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class _Lstm:
    """One direction: gates from a row per character code and the last state."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (129, 4 * HIDDEN))
        self.inputs[:, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        self.state = rng.normal(0, 0.3, (HIDDEN, 4 * HIDDEN))

    def run(self, codes: np.ndarray, keep: bool = False):
        h = c = np.zeros((len(codes), HIDDEN))
        out, steps = np.empty((codes.shape[1], len(codes), HIDDEN)), []
        for t in range(codes.shape[1]):
            z = self.inputs[codes[:, t]] + h @ self.state
            i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                steps.append((*before, i, f, o, g, c))
        return out, steps

    def back(self, codes: np.ndarray, steps: list, slopes: np.ndarray) -> list[np.ndarray]:
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        dh = dc = np.zeros((len(codes), HIDDEN))
        for t in range(codes.shape[1] - 1, -1, -1):
            h0, c0, i, f, o, g, c = steps[t]
            dh = dh + slopes[t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
            )
            np.add.at(d_inputs, codes[:, t], dz)
            d_state += h0.T @ dz
            dh, dc = dz @ self.state.T, dc * f
        return [d_inputs, d_state]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Tags each character of a window: 0 for none, else 1 + kind."""

    def __init__(self, seed: int = 0):
        rng, tags = np.random.default_rng(seed), len(KINDS) + 1
        self.key = uuid.uuid4().hex
        self.forward, self.backward = _Lstm(rng), _Lstm(rng)
        self.out = rng.normal(0, 0.3, (2 * HIDDEN, tags))
        self.bias, self.moves = np.zeros(tags), np.zeros((tags, tags))

    def _scores(self, codes: np.ndarray, keep: bool = False):
        one, steps = self.forward.run(codes, keep)
        two, back_steps = self.backward.run(codes[:, ::-1], keep)
        states = np.concatenate([one, two[::-1]], axis=2)
        return states @ self.out + self.bias, states, steps, back_steps

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 100, rate: float = 0.02) -> Tagger:
        """Maximise the likelihood of the tags, batch by batch, with Adam steps."""
        weights = [self.forward.inputs, self.forward.state, self.backward.inputs, self.backward.state, self.out, self.bias, self.moves]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        rng, step = np.random.default_rng(0), 0
        # Few windows are gone over more often.
        for _ in range(max(epochs, LEAST_STEPS * batch // len(codes))):
            order = rng.permutation(len(codes))
            for at in range(0, len(codes), batch):
                step += 1
                part = order[at : at + batch]
                for w, slope, m, v in zip(weights, self._slopes(codes[part], tags[part]), first, second):
                    slope = np.clip(slope / len(part), -1, 1)
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def _slopes(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        scores, states, steps, back_steps = self._scores(codes, keep=True)
        length, rows = len(scores), np.arange(len(codes))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + self.moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(self.moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slopes = np.exp(ahead + behind - total[:, None])
        d_moves = np.zeros_like(self.moves)
        for t in range(length):
            slopes[t, rows, tags[:, t]] -= 1
            if t:
                pairs = ahead[t - 1][:, :, None] + self.moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
                d_moves += np.exp(pairs).sum(0)
                np.subtract.at(d_moves, (tags[:, t - 1], tags[:, t]), 1)
        d_states = slopes @ self.out.T
        return [
            *self.forward.back(codes, steps, d_states[:, :, :HIDDEN]),
            *self.backward.back(codes[:, ::-1], back_steps, d_states[::-1, :, HIDDEN:]),
            np.einsum("tbh,tbk->hk", states, slopes),
            slopes.sum((0, 1)),
            d_moves,
        ]

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores = self._scores(codes)[0]
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.moves
            came.append(ways.argmax(1))
            best = ways.max(1) + score
        found = [best.argmax(1)]
        for way in reversed(came):
            found.append(way[np.arange(len(codes)), found[-1]])
        return np.stack(found[::-1], axis=1)


def tagged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans of a whole text from the tags of its windows."""
    whole = np.zeros(len(text) + WINDOW + STRIDE, np.int64)
    edge = (WINDOW - STRIDE) // 2
    for start, found in zip(starts, tags):
        low = 0 if start == 0 else edge
        whole[start + low : start + WINDOW - edge] = found[low : WINDOW - edge]
    whole = whole[: len(text)]
    cuts = np.flatnonzero(np.diff(whole, prepend=0, append=0))
    spans = []
    for a, b in zip(cuts, cuts[1:]):
        if whole[a]:
            part = text[a:b]
            a, b = a + len(part) - len(part.lstrip()), b - len(part) + len(part.rstrip())
            # Numbers are told apart by their check digit and length where the tagger errs.
            kind = next((k for k in (int(whole[a]) - 1, 2, 3) if b - a >= SHORTEST and _plausible(k, text[a:b])), None)
            if kind is not None:
                spans.append((kind, int(a), int(b)))
    return spans


def _plausible(kind: int, part: str) -> bool:
    """Whether a tagged span can be of its kind, however it is written."""
    digits = "".join(_DIGIT.findall(part))
    if kind == 0:
        return "@" in part or " dot " in part
    if kind == 1:
        numbers = re.findall("[0-9]+", part)
        return len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def written_otherwise(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its spans as people also write them: other separators, no +, "at" and "dot"."""
    parts, found, last, size = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if a < last:
            continue
        part = text[a:b]
        separator = " -./"[zlib.crc32(part.encode("utf-8", "surrogatepass")) % 4]
        if kind == 0:
            part = part.replace("@", " at ").replace(".", " dot ")
        elif kind == 2:
            digits = "".join(_DIGIT.findall(part))
            part = separator.join(digits[i : i + 4] for i in range(0, len(digits), 4))
        elif kind == 3:
            digits = "0" + "".join(_DIGIT.findall(part))[2:]
            part = separator.join((digits[:4], digits[4:7], digits[7:]))
        parts += [text[last:a], part]
        size += a - last + len(part)
        found.append((kind, size - len(part), size))
        last = b
    return "".join([*parts, text[last:]]), found


def train_tagger(docs: DataFrame, text: str = "text") -> Tagger:
    """Learn from the patterns' spans, as found and written otherwise, in a bounded sample of windows.

    Windows come from anywhere in a text.  Those with long numbers that no pattern knows are left
    out, as they may be what the tagger is to find.  The sample depends on the distinct texts
    alone.  Without any windows the tagger tags nothing.
    """
    small_batches(docs.sparkSession)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content in batch["text"]:
                spans = pattern_spans(content)
                for version, known in ((content, spans), written_otherwise(content, spans))[: 2 if spans else 1]:
                    tags = np.zeros(len(version), np.int64)
                    for m in _LONG_NUMBER.finditer(version):
                        tags[m.start() : m.end()] = -1
                    for kind, a, b in known:
                        tags[a:b] = kind + 1
                    starts = [s for s in window_starts(version) if (tags[s : s + WINDOW] >= 0).all()]
                    # Windows with a span come first, then by a hash of what they hold.
                    ranked = sorted((not tags[s : s + WINDOW].any(), zlib.crc32(version[s : s + WINDOW].encode("utf-8", "surrogatepass")), s) for s in starts)
                    starts = [s for _, _, s in ranked[:WINDOWS_PER_TEXT]]
                    if starts:
                        pairs = zip(_cut(character_codes(version), starts), _cut(tags, starts))
                        rows += [(c.astype("u1").tobytes(), t.astype("u1").tobytes()) for c, t in pairs]
            yield pd.DataFrame(rows, columns=["codes", "tags"])

    holding = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    place, parts = F.xxhash64("text"), 1_000_000
    n_texts = holding.agg(F.approx_count_distinct("text")).first()[0]
    # Half as many again as are wanted leaves few to sort, and hardly ever too few.
    share = F.pmod(place, F.lit(parts)) < 1.5 * parts * TRAINING_TEXTS / max(n_texts, 1)
    drawn = holding.where(share).distinct().orderBy(place).limit(TRAINING_TEXTS)
    rows = drawn.mapInPandas(examples, "codes binary, tags binary").limit(TRAINING_WINDOWS).toPandas()
    tagger = Tagger()
    if not len(rows):
        tagger.bias[0] = 100
        return tagger
    codes, tags = (np.frombuffer(b"".join(rows[c]), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("codes", "tags"))
    return tagger.fit(codes, tags)


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` to each document, by kind (as in ``KINDS``) and start.

    Both are arrays of ``kind, start, end`` in code points, ``end`` excluded.  ``spans`` holds
    the patterns' spans and those of the tagger that touch none of them.  A null text has none.
    Columns of those names are replaced.
    """
    small_batches(docs.sparkSession)
    kind = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"pattern_spans {kind}, spans {kind}")
    def found(texts: pd.Series) -> pd.DataFrame:
        contents = [t or "" for t in texts]
        starts = [window_starts(t) for t in contents]
        cut = [_cut(character_codes(t), s) for t, s in zip(contents, starts) if s]
        cut = np.concatenate(cut) if cut else np.zeros((0, WINDOW), np.int64)
        tags = [tagger.tag(cut[i : i + 2000]) for i in range(0, len(cut), 2000)]
        tags = np.concatenate(tags) if tags else cut
        rows, at = [], 0
        for content, own in zip(contents, starts):
            exact = pattern_spans(content)
            more = tagged_spans(content, own, tags[at : at + len(own)]) if own else []
            at += len(own)
            taken = np.zeros(len(content) + 1, bool) if more else None
            for _, a, b in exact if more else ():
                taken[a:b] = True
            every = exact + [s for s in more if not taken[s[1] : s[2]].any()]
            rows.append([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(x)] for x in (exact, every)])
        return pd.DataFrame(rows, columns=["pattern_spans", "spans"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"pattern_spans", "spans"}]
    done = docs.select(*others, found(F.col(text)).alias("__found"))
    return done.select(*others, "__found.pattern_spans", "__found.spans")
