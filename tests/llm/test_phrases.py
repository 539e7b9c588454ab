"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tradelake.llm import phrases


def expected(rows, longest, fewest, most):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= fewest}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a == counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p, -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def made_up(seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé#", k=rng.randint(1, 3))) for _ in range(25)]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None]), t.title() if rng.random() < 0.3 else t) for t in texts]
    return rows + [("en", None), ("en", ""), (None, " \t"), ("fr", "x x x x x x x x x x x x"), ("en", "one two three four five six " * 3000)] + rows[:20]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    for most in (7, 2000):
        got = sorted(tuple(r) for r in phrases.collocations(table, fewest=10, most=most).collect())
        assert got == expected(rows, 5, 10, most)
    assert any(r[0] == "fr" for r in got) and any(len(r[2].split()) == 5 for r in got)


def test_results_do_not_depend_on_when_stripes_are_sent(spark, monkeypatch):
    counter = phrases._Counter("en", 2, np.zeros(0, np.uint64))
    assert not counter.add([b"a b a b"])
    monkeypatch.setattr(phrases, "SEND_WORDS", 3)
    assert counter.add([b"A b"]) and not phrases._Counter("en", 2, np.zeros(0, np.uint64)).add([])
    stripes = {(r["prefix"], w): n for r in counter.stripes().to_pylist() for w, n in zip(r["words"], r["counts"])}
    assert stripes == {("a", "b"): 3, ("b", "a"): 1}


def test_filter_knows_all_that_was_put_in(spark):
    table = spark.createDataFrame([("en", f"word{i} other{i}") for i in range(500)], "lang string, phrase string")
    known = phrases._filter(table)
    seed = phrases.zlib.crc32(b"en")
    first, second = (np.array([phrases.zlib.crc32(f"{w}{i}".encode(), seed) for i in range(1000)], np.uint64) for w in ("word", "other"))
    marked = phrases._marked(known, phrases._spots(phrases._mixed(first, second)))
    assert marked[:500].all() and marked[500:].sum() < 5


def test_tables_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
    assert phrases.collocations(spark.createDataFrame([("en", None), (None, "some words")], "lang string, text string")).isEmpty()
