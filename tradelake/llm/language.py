"""Language identification: known words first, character n-grams for the rest.

Training counts every word of every labelled document.  Words that make up a minimum share of a
language are kept with their log frequencies in all languages; n-grams of one to four characters are counted
over the distinct words, which resemble words not seen before more than running text does.
A document is scored word by word: a known word adds its log frequency in each language,
any other word the mean over its longest n-grams that are known.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import saved, small_batches

# The share of a language's words, or n-grams, that keeps one of them in the model.
LEAST_SHARE = 1e-6
LONGEST_GRAM = 4
UNKNOWN = "und"
_COUNTED = 400_000
_REMEMBERED = 400_000
_WORDS = re.compile(r"[^\W\d_]+")
# Text between blanks is counted and remembered as it stands up to this length.
_LONG_PIECE = 100


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case; none if the text has no letter."""
    found = _WORDS.findall((text or "").lower())
    # The pattern also takes number signs such as fractions.
    if found and not all(map(str.isalpha, found)):
        found = [w for w in found if any(map(str.isalpha, w))]
    return found


def pieces(text: str | None) -> list[str]:
    """The text between blanks, long runs cut into their words.

    The words of all pieces are the words of the text, but pieces are cheaper to find, and each
    distinct one has to be searched for words only once.
    """
    found = (text or "").split()
    if max(map(len, found), default=0) <= _LONG_PIECE:
        return found
    return [part for piece in found for part in ([piece] if len(piece) <= _LONG_PIECE else words(piece))]


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with a blank at both ends."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _counted(batches: Iterator[pd.DataFrame], items, value: str, parts=None) -> Iterator[pd.DataFrame]:
    """Count ``items(value)`` by language, giving counts away whenever many have gathered.

    With ``parts``, what is given away are the counts of the parts of each item.
    """
    counts: dict[str, Counter] = {}

    def split(found: Counter) -> Counter:
        inner = Counter()
        for item, n in found.items():
            for part in parts(item):
                inner[part] += n
        return inner

    def given() -> pd.DataFrame:
        found = {lang: split(n) if parts else n for lang, n in counts.items()}
        rows = [(lang, item, n) for lang, items_of in found.items() for item, n in items_of.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["lang", "item", "n"])

    for batch in batches:
        for lang, content in zip(batch["lang"], batch[value]):
            counts.setdefault(lang, Counter()).update(items(content))
        if sum(map(len, counts.values())) > _COUNTED:
            yield given()
    yield given()


def _common(counts: DataFrame, least_share: float) -> DataFrame:
    """The counts, in every language, of items with at least that share of some language."""
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    known = counts.join(totals, "lang").where(F.col("n") >= least_share * F.col("total")).select("item").distinct()
    return counts.join(known, "item", "left_semi")


class LanguageModel:
    """Log frequencies of known words and n-grams in each language."""

    def __init__(self, word_counts: pd.DataFrame, gram_counts: pd.DataFrame, totals: dict[str, int]):
        self.key = uuid.uuid4().hex
        self.languages = sorted(totals)
        self.word_names, self.word_logs = self._logs(word_counts, totals)
        n = gram_counts.assign(size=gram_counts["item"].str.len())
        self.gram_names, self.gram_logs = [], np.zeros((0, len(self.languages)), np.float32)
        for _, part in n.groupby("size"):
            names, logs = self._logs(part, part.groupby("lang")["n"].sum().to_dict())
            self.gram_names += names
            self.gram_logs = np.concatenate([self.gram_logs, logs])

    def _logs(self, counts: pd.DataFrame, totals: dict[str, int]) -> tuple[list[str], np.ndarray]:
        table = counts.pivot_table(index="item", columns="lang", values="n", fill_value=0, aggfunc="sum")
        table = table.reindex(columns=self.languages, fill_value=0)
        total = np.array([totals.get(lang, 0) for lang in self.languages], float)
        return list(table.index), np.log((table.to_numpy(float) + 0.5) / (total + 0.5 * len(table) + 1)).astype(np.float32)


class _Scorer(dict):
    """Rows of ``logs`` by piece of text: the summed log frequencies of its words.

    Row 0 is for pieces without a word, the next rows are the model's words.  Words and groups of
    words met for the first time get the next free row.
    """

    def __init__(self, model: LanguageModel):
        self.model, self.languages = model, model.languages
        self.grams = dict(zip(model.gram_names, range(len(model.gram_names))))
        self._start()

    def _start(self) -> None:
        self.clear()
        names = self.model.word_names
        self.rows = dict(zip(names, range(1, len(names) + 1)))
        self.used = len(names) + 1
        self.logs = np.zeros((self.used + _REMEMBERED, len(self.languages)), np.float32)
        self.logs[1 : self.used] = self.model.word_logs

    def _new_row(self, logs: np.ndarray | float) -> int:
        # Few pieces hold more words than fit between two restarts, but one may.
        if self.used == len(self.logs):
            self.logs = np.concatenate([self.logs, np.zeros_like(self.logs[:_REMEMBERED])])
        self.logs[self.used] = logs
        self.used += 1
        return self.used - 1

    def _row(self, word: str) -> int:
        at = self.rows.get(word)
        if at is None:
            logs = 0.0
            for n in range(LONGEST_GRAM, 0, -1):
                known = [g for g in map(self.grams.get, grams(word, n)) if g is not None]
                if known:
                    logs = np.add.reduce(self.model.gram_logs[known]) / len(known)
                    break
            at = self.rows[word] = self._new_row(logs)
        return at

    def __missing__(self, piece: str) -> int:
        found = words(piece)
        if len(found) > 1:
            rows = [self._row(w) for w in found]
            at = self._new_row(self.logs[rows].sum(0))
        else:
            at = self._row(found[0]) if found else 0
        # Frequent pieces come early; the rest are looked up by their words each time.
        if len(self) < _REMEMBERED:
            self[piece] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        found = pieces(text)
        total, with_words = np.zeros(len(self.languages)), False
        for i in range(0, len(found), 10_000):
            if self.used + 10_000 > len(self.logs):
                self._start()
            rows = np.fromiter(map(self.__getitem__, found[i : i + 10_000]), np.int64)
            with_words = with_words or rows.any()
            total += np.add.reduce(self.logs[rows], dtype=float)
        if not with_words or not self.languages:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.languages[best], 1 / math.fsum(np.exp(total - total[best]))


_scorers: dict[str, _Scorer] = {}


def _scorer(model: LanguageModel) -> _Scorer:
    """The worker's scorer of a model, kept with the words it has met."""
    if model.key not in _scorers:
        _scorers.clear()
        _scorers[model.key] = _Scorer(model)
    return _scorers[model.key]


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the words of all rows with a language; keep those with ``LEAST_SHARE`` of it.

    At most one in ``LEAST_SHARE`` words of a language can have that share, so the model's size
    is bounded by the number of languages.  A small corpus keeps every word.
    """
    small_batches(labelled.sparkSession)
    columns = "lang string, item string, n long"
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    partial = rows.mapInPandas(lambda batches: _counted(batches, pieces, "text", words), columns)
    counts = saved(partial.groupBy("lang", "item").agg(F.sum("n").alias("n")), "language-words")

    def all_grams(word: str) -> list[str]:
        return [g for n in range(1, LONGEST_GRAM + 1) for g in grams(word, n)]

    partial = counts.select("lang", "item").mapInPandas(lambda batches: _counted(batches, all_grams, "item"), columns)
    gram_counts = saved(partial.groupBy("lang", "item").agg(F.sum("n").alias("n")), "language-grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    return LanguageModel(_common(counts, LEAST_SHARE).toPandas(), _common(gram_counts, LEAST_SHARE).toPandas(), totals)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's posterior probability) to each document.

    A text without letters, or null, is ``und`` with score 0.  Columns of those names are
    replaced.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(model)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"lang_pred", "score"}]
    found = docs.select(*others, predicted(F.col(text)).alias("__found"))
    return found.select(*others, "__found.lang_pred", "__found.score")
