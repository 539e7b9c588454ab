"""A quality classifier that learns without labels, from heuristics that disagree.

A few heuristics vote on each document: junk, fine, or no opinion.  Nobody knows how good
they are, so expectation-maximisation estimates how often each is right, in turn with how
likely each combination of votes means junk.  These probabilities then serve as labels for a
linear classifier over hashed word features, which also judges what no heuristic covers.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import SPACE_CLASS, small_batches

# At most so many different texts are sampled to train the classifier.
TRAINING_DOCS = 4000
FEATURES = 1 << 14
# One more feature: the share of words that repeat the word before them.
_REPEATED = FEATURES
KEEP_FROM = 0.5
_REMEMBERED = 400_000
# Longer words count as several, so that all of a text written without spaces is judged.
_WORDS = re.compile(rf"[^{SPACE_CLASS}]{{1,40}}")
_RUNS = re.compile(r"(.)\1+", re.DOTALL)
_LETTERS = re.compile(r"[^\W\d_]+")


# Occurrences per character above which a text looks like junk; below a tenth of them all,
# it looks plain.
SIGNS = {
    "symbols": (r"[#*$%&|<>]", 0.02),
    "capitals": (r"\p{Lu}", 0.25),
    "shouting": (r"!", 0.02),
    "runs": (r"[^\p{L}\p{N}\s]{2,}", 0.02),
    "repeats": (r"(?<!\S)(\S++)\s\1(?!\S)", 0.02),
}
HEURISTICS = [*SIGNS, "plain", "sentences"]


def heuristic_votes(texts: DataFrame) -> DataFrame:
    """Add a column per heuristic to a table of ``text``: 1 junk, 0 fine, null no opinion.

    Each sign can only speak for junk.  Texts without signs, and texts with an ordinary share
    of commas and full stops after words, are called fine.
    """

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / F.greatest(F.length("text"), F.lit(1))

    measured = texts.select(
        "text", *(share(p).alias(n) for n, (p, _) in SIGNS.items()), share(r"\p{L}[.,]\s").alias("sentences")
    )
    plain = F.lit(True)
    for name, (_, most) in SIGNS.items():
        plain &= F.col(name) < most * (0.3 if name == "capitals" else 0.1)
    return measured.select(
        "text",
        *(F.when(F.col(n) > most, 1).alias(n) for n, (_, most) in SIGNS.items()),
        F.when(plain, 0).alias("plain"),
        F.when(F.col("sentences").between(0.004, 0.05), 0).alias("sentences"),
    )


class LabelModel:
    """Estimates from vote counts how likely each combination of votes means junk.

    ``votes`` has a row per combination, with 1, 0 or NaN per heuristic; ``counts`` says how
    many documents voted so.  A heuristic's accuracy is described by how often it says junk,
    fine or nothing about junk, and about fine documents; given the truth, votes count as
    independent.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 50):
        outcomes = np.stack([votes == 1, votes == 0, np.isnan(votes)]).astype(float)
        # At first, one vote for junk is believed.
        self.posterior = np.where((votes == 1).any(1), 0.9, 0.1)
        for _ in range(rounds):
            odds = 0.0
            for sign, weight in ((1, self.posterior * counts), (-1, (1 - self.posterior) * counts)):
                says = (np.einsum("c,ocv->ov", weight, outcomes) + 0.5) / (weight.sum() + 1.5)
                odds = odds + sign * (math.log(weight.sum() + 1) + np.einsum("ocv,ov->c", outcomes, np.log(says)))
            self.posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def word_features(word: str) -> tuple[int, int]:
    """Hashed features of a word: its shape and its ending."""
    shape = _LETTERS.sub(lambda run: "A" if run[0].isupper() else "a", word)
    shape = _RUNS.sub(r"\1\1", shape) if len(shape) > 2 else shape
    ending = "-" + word[-3:]
    return (
        zlib.crc32(shape.encode("utf-8", "replace")) % FEATURES,
        zlib.crc32(ending.encode("utf-8", "replace")) % FEATURES,
    )


class LinearScorer:
    """Logistic regression over the mean of a text's hashed word features."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.key = uuid.uuid4().hex
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray, float]], steps: int = 150, rate: float = 0.5) -> LinearScorer:
        """Train on features, their shares, and the probability of being fine."""
        weights, bias = np.zeros(FEATURES + 1), 0.0
        if rows:
            row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
            at, share = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
            fine = np.array([r[2] for r in rows])
            squares, bias_squares = np.full(FEATURES + 1, 1e-8), 1e-8
            for _ in range(steps):
                guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[at] * share, len(rows)) + bias, -30, 30)))
                error = (guess - fine) / len(rows)
                slope = np.bincount(at, error[row] * share, FEATURES + 1) + 1e-6 * weights
                squares += slope**2
                bias_squares += error.sum() ** 2
                weights -= rate * slope / np.sqrt(squares)
                bias -= rate * error.sum() / math.sqrt(bias_squares)
        return cls(weights, float(bias))


def document_features(text: str | None) -> tuple[list[int], list[float]]:
    """Features of a text and the share of each among its words."""
    words = _WORDS.findall(text or "")
    total = Counter({_REPEATED: sum(map(eq, words, words[1:]))})
    for word, n in Counter(words).items():
        for feature in word_features(word):
            total[feature] += n
    return list(total), [n / len(words) for n in total.values()]


class _WordWeights(dict):
    def __init__(self, weights: np.ndarray):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        found = float(sum(self._weights[f] for f in word_features(word)))
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found
        return found


_known: dict[str, _WordWeights] = {}


def train_quality(docs: DataFrame, text: str = "text") -> LinearScorer:
    """Learn a scorer from the votes on all documents and the text of a bounded sample.

    The votes of all documents are counted by combination, of which there are 3 to the power
    of the heuristics at most.  The sample depends on the texts alone, so reruns agree, and has
    each text once, however many copies there are.
    """
    small_batches(docs.sparkSession)
    texts = docs.where(F.length(text) > 0).select(F.col(text).alias("text"))
    names = HEURISTICS
    counts = heuristic_votes(texts).groupBy(*names).agg(
        F.count("*").alias("n"), F.approx_count_distinct("text", 0.02).alias("n_texts")
    ).toPandas()
    if not len(counts):
        return LinearScorer(np.zeros(FEATURES + 1), 0.0)
    table = counts[names].to_numpy(float)
    model = LabelModel(table, counts["n"].to_numpy(float))
    posterior = {tuple(-1 if v != v else int(v) for v in row): p for row, p in zip(table, model.posterior)}

    share = min(1.0, 0.9 * TRAINING_DOCS / int(counts["n_texts"].sum()))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).distinct()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[names].fillna(-1).astype(int).itertuples(index=False, name=None)
            rows = [
                (h, *document_features(t), 1 - posterior[k])
                for h, t, k in zip(batch["hash"], batch["text"], keys)
                if _WORDS.search(t)
            ]
            yield pd.DataFrame(rows, columns=["hash", "features", "shares", "fine"])

    voted = heuristic_votes(drawn).withColumn("hash", F.xxhash64("text"))
    sample = voted.mapInPandas(features, "hash long, features array<int>, shares array<float>, fine double")
    rows = sample.orderBy("hash").limit(TRAINING_DOCS).toPandas()
    return LinearScorer.fit(list(zip(rows["features"], rows["shares"], rows["fine"])))


def score_quality(docs: DataFrame, scorer: LinearScorer, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability that a document is fine, and ``kept``.

    A text without words, or null, scores 0.  Columns of those names are replaced.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if scorer.key not in _known:
            _known.clear()
            _known[scorer.key] = _WordWeights(scorer.weights)
        weights = _known[scorer.key]

        def score(content: str | None) -> float:
            words = _WORDS.findall(content or "")
            if not words:
                return 0.0
            total = math.fsum(map(weights.__getitem__, words)) + scorer.weights[_REPEATED] * sum(map(eq, words, words[1:]))
            total = scorer.bias + total / len(words)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"quality_score", "kept"}]
    return docs.select(*others, scored(F.col(text)).alias("quality_score")).withColumn(
        "kept", F.col("quality_score") >= KEEP_FROM
    )
