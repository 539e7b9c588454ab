"""Language identification looks at pieces of text; their words must be the text's words."""

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from tradelake.llm import language

# Invented texts: letters of several scripts, marks, digits, blanks, and runs without blanks.
TEXTS = st.text(st.sampled_from("aBcÉßдΣ語½1_,.'-̇ \n\t "), max_size=400)


@given(TEXTS)
def test_words_of_pieces_are_words_of_the_text(text):
    assert [w for piece in language.pieces(text) for w in language.words(piece)] == language.words(text)


def _model():
    counts = pd.DataFrame(
        [("en", "the", 50), ("en", "house", 5), ("de", "das", 40), ("de", "haus", 6), ("de", "the", 1)],
        columns=["lang", "item", "n"],
    )
    grams = pd.DataFrame(
        [(lang, g, 1) for lang, word in (("en", "house"), ("de", "haus")) for n in (1, 2, 3, 4) for g in language.grams(word, n)],
        columns=["lang", "item", "n"],
    ).groupby(["lang", "item"], as_index=False).sum()
    return language.LanguageModel(counts, grams, {"en": 55, "de": 47})


def test_scores_do_not_depend_on_what_is_remembered(monkeypatch):
    texts = ["The house, the mouse.", "das Haus-Maus", None, "12 34", "", "the-the-the " * 30, "x" * 500, "häuser"]
    roomy = language._Scorer(_model())
    expected = [roomy.predict(t) for t in texts]
    monkeypatch.setattr(language, "_REMEMBERED", 2)
    tight = language._Scorer(_model())
    found = [tight.predict(t) for t in [*texts, *texts]]
    assert [f[0] for f in found] == [e[0] for e in expected] * 2
    assert np.allclose([f[1] for f in found], [e[1] for e in expected] * 2)
    assert expected[0][0] == "en" and expected[1][0] == "de" and expected[3] == ("und", 0.0)
