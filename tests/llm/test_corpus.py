"""Corpus operators against brute force, round trips and small made-up rows."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelake.llm import (
    bag_minhash,
    bpe,
    embedding_dedup,
    language,
    line_dedup,
    personal_data,
    quality_rules,
    queries,
    source_mix,
    token_blocks,
    weak_quality,
)
from tradelake.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty and very long texts, ties, repeated rows and ids."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    common = "This very line stands in a good many of the documents."
    rows = [(None, None, None, None, "x"), (1, None, "en", "a", None), (2, "", "en", "a", "x"), (3, " \n\t", None, None, "x")]
    rows += [(10 + i, " ".join(rng.choices(words, k=60)) + "\n  " + common.upper() + "\t\n", "en", "ab"[i % 2], "x") for i in range(12)]
    rows += [(40, rows[5][1] + " extra", "en", "b", "x"), (41, rows[5][1], "en", "b", "x"), (41, rows[5][1], "en", "b", "x")]
    rows += [(50, "Wörter " * 30_000, "de", "c", "x"), (51, "!!! ??? ###", "de", "c", "x")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_lines_of_many_documents_stay_in_the_last(docs):
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = got.collect()
    assert len(rows) == docs.count()
    holders = {r.doc_id for r in rows if "STANDS IN" in r.text}
    assert holders == {41} and all(r.text == "" for r in rows if r.doc_id in (1, 2))


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    numbering = line_dedup.PerfectHash.build(keys)
    assert sorted(numbering.index(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    definition = queries.tokenizer_file("byte_bpe_50k.json")
    library, own, rng = Tokenizer.from_str(definition), bpe.BacktrackingBpe(definition), random.Random(5)
    for alphabet in ("ab", "the ", "it's I'll 're ", "a1 .!éß\t\r\n", "漢 \x1c\x85 "):
        for _ in range(300):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 25))) + rng.choice(["", "<|endoftext|>"])
            assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for r in bpe.encode_and_decode(docs, definition).collect():
        assert r.decoded == (r.text or "") and r.n_tokens == len(r.token_ids) // 4


def test_token_blocks_give_back_all_ids(spark, docs):
    from tokenizers import Tokenizer

    definition, path = queries.tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "blocks") + "/table"
    token_blocks.write_token_blocks(docs, path, definition, end_id=1)
    rows = token_blocks.read_token_blocks(spark, path).orderBy("start").collect()
    library, at = Tokenizer.from_str(definition), 0
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    for r, (doc, text) in zip(rows, sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens


def test_mix_reaches_targets(docs):
    rows = source_mix.mix_sources(docs, [3, 1, 2], share=1.5).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)


def test_text_measures_equal_brute_force(docs):
    for r in quality_rules.text_measures(docs.withColumn("kept", docs.text), "kept").select("*").collect():
        text = r.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        seen = defaultdict(list)
        for i in range(len(words) - 7):
            seen[tuple(words[i : i + 8])].append(i)
        repeated = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))


def test_few_labels_prove_cutoffs(spark):
    # Made-up documents: plain words, and junk full of symbols.  Nothing is proven in "fr".
    rows, labels = [], []
    for lang, n in (("de", 230), ("en", 230), ("es", 230), ("it", 230), ("fr", 100)):
        for i in range(n + 1):
            doc = len(rows)
            rows.append((doc, lang, " ".join(f"{'word' if i < n else '#$%&'}{i}x{k}" for k in range(25))))
            labels.append((doc, int(i < n)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, lang string, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    lost = quality_rules.judge_quality(docs, labels).where("not kept").collect()
    assert {(r.stratum, r.doc_id) for r in lost} == {("de", 230), ("en", 461), ("es", 692), ("it", 923)}
    assert all(r.failed_rules == ["symbol_ratio"] for r in lost)


def test_cutoffs_stop_at_the_first_step_without_proof(spark):
    names = list(quality_rules.USUAL_LIMITS)
    # Each ratio rejects 1% of the good documents below its usual limit: too many together.
    rows = [("en", True, *(0.9 * quality_rules.USUAL_LIMITS[n] if i % 100 == k else 0.0 for k, n in enumerate(names))) for i in range(1000)]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, " + ", ".join(f"{n} double" for n in names))
    assert [tuple(r) for r in quality_rules.proven_cutoffs(labelled, 0.02, 0.05).collect()] == [("en", 1.0)]


def test_near_duplicates_equal_brute_force(docs):
    got = {r.doc_id: r.component_id for r in bag_minhash.near_duplicates(docs).collect()}
    bags = {r.doc_id: bag_minhash.windows(r.text) for r in docs.where("doc_id is not null").collect()}
    links = [(a, b) for a in bags for b in bags if a < b and bag_minhash.overlap(bags[a], bags[b]) >= 0.8]
    assert links and set(got) == set(bags)
    assert all(got[a] == got[b] for a, b in links)
    linked = {x for pair in links for x in pair}
    assert all(got[d] == d for d in bags if d not in linked)


def test_stages_tell_rows_with_missing_or_repeated_ids_apart(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4]), (None, texts[5])]
    table = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    ids = [None, None, 7, 7, 8, None]
    assert kept.columns == table.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, ids))
    # One and a half times six documents of equal size.
    mixed = [r.text for r in corpus_pipeline.mix(spark, kept, "").collect()]
    assert sorted(mixed.count(t) for t in texts) == [1, 1, 1, 2, 2, 2]


def test_stages_leave_columns_of_any_name_alone(spark):
    names = ["keep", "of", "copies", "copy", "kept", "quality_score", "rank", "n_lines", "size", "a.b"]
    text = "This is a plain sentence about the weather, which was good on that day, number {}."
    rows = [(i, text.format(" ".join(str(i * k) for k in range(30))), "en", "web", 9, *[f"{n}{i}" for n in names]) for i in range(12)]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *names]
    docs = spark.createDataFrame(rows, columns)
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, "")
        assert left.columns == columns and not left.isEmpty()
        assert all(list(r)[5:] == [f"{n}{r.doc_id}" for n in names] for r in left.collect())


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(7)
    lines = [f"{'Shared line with enough characters in it, no. '} {i}" for i in range(30)] + ["short", "", "  "]
    rows = [(i, "\n".join(rng.choice(["", " \t"]) + rng.choice([str, str.upper])(rng.choice(lines)) for _ in range(rng.randint(0, 8)))) for i in range(60)]
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        kept = [x for x in rows[r.doc_id][1].split("\n") if gone.get(key(x), r.doc_id) == r.doc_id]
        assert (r.text, r.n_dropped) == ("\n".join(kept), r.n_lines - len(kept))


def test_lines_that_share_half_a_hash_are_all_found():
    # Made-up hashes: two lines with the same first half, among others.
    shard = pd.DataFrame({"shard": 0, "high": [5, 5, *range(10, 500)], "low": range(492), "n_docs": 9, "holder": -1})
    lines = shard[["high", "low"]].assign(doc=1)
    assert len(line_dedup._prober(5)(lines, line_dedup._build(shard))) == len(shard)


def test_last_rows_of_a_source_are_few_whatever_their_weights(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", 50)
    rows = [(i, "#$%& " * 9 if i % 3 else "word " * 9, "a") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {}

    def stretches(keyed, targets, found=source_mix._last_stretches):
        kept["n"] = found(keyed, targets).join(keyed, F.col("key").between(F.col("low"), F.col("high"))).count()
        return found(keyed, targets)

    monkeypatch.setattr(source_mix, "_last_stretches", stretches)
    taken = source_mix.mix_sources(docs, [1], share=0.7).agg(F.sum(F.col("size") * F.col("copies"))).first()[0]
    assert 0 < kept["n"] <= 50 and abs(taken - 0.7 * 27_000) <= 5


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    vectors[100:200] = vectors[:100] + rng.normal(0, 0.1, (100, 16))
    vectors[200:210] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= counts).all() and found.sum() >= 0.9 * counts.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_near_vectors_of_every_length_over_many_cells(spark):
    rng = np.random.default_rng(3)
    rows, planted = [], {}
    for length, n in ((24, 6000), (7, 400), (2, 1), (1, 3)):
        vectors = rng.normal(size=(n, length))
        half = n // 2
        # The second half lies at an angle just within the limit, or is the same.
        aside = rng.normal(size=(half, length))
        aside -= (aside * vectors[:half]).sum(1, keepdims=True) / (vectors[:half] ** 2).sum(1, keepdims=True) * vectors[:half]
        aside *= np.linalg.norm(vectors[:half], axis=1, keepdims=True) / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        vectors[half : 2 * half] = vectors[:half] + (0.45 * aside if length > 1 else 0)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        planted |= {len(rows) + i: c for i, c in enumerate((unit @ unit.T >= 0.9).sum(1) - 1)}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert set(got) == set(planted) and all(got[i] <= planted[i] for i in got)
    for part in (range(6000), range(6000, 6400), range(6400, 6404)):
        assert sum(got[i] for i in part) >= 0.9 * sum(planted[i] for i in part)


def test_words_of_a_large_vocabulary_are_known(spark):
    # Made-up words: more than a model of fixed size would hold.
    rows = [(lang, " ".join(f"{lang}" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(k, k + 1000))) for lang in ("en", "fr") for k in range(0, 30_000, 1000)]
    model = language.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert len(model.word_names) == 60_000


def test_classifiers_on_held_out_documents(spark, sf01, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    scored = [r for r in queries.quality_scores(spark, sf01).collect() if labels.get(r.doc_id) is not None]
    assert np.mean([r.kept == bool(labels[r.doc_id]) for r in scored]) > 0.95
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    held_out = [r for r in queries.predicted_languages(spark, sf01).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.95
    model = language.train_languages(docs)
    assert {r.doc_id for r in language.identify_language(docs, model).where("lang_pred = 'und'").collect()} == {None, 1, 2, 3, 51}
    assert weak_quality.score_quality(docs, weak_quality.train_quality(docs)).where("text is null and kept").isEmpty()


def test_classifier_learns_from_each_text_once(spark, monkeypatch):
    texts = [f"copied text {i}" for i in range(3) for _ in range(3000)] + [f"text number {i}" for i in range(500)]
    learned = []
    monkeypatch.setattr(weak_quality.LinearScorer, "fit", learned.extend)
    weak_quality.train_quality(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert len(learned) == 503


def test_classifier_sees_all_of_a_text_without_spaces(spark):
    # Made-up texts that only differ far from either end.
    plain, junk = "漢字" * 200, "漢字" * 50 + "#$%&" * 50 + "漢字" * 50
    marks = {f: -50.0 for f in weak_quality.word_features("#$%&" * 10)}
    weights = np.zeros(weak_quality.FEATURES + 1)
    weights[list(marks)] = list(marks.values())
    table = spark.createDataFrame([(plain,), (junk,)], "text string")
    scored = weak_quality.score_quality(table, weak_quality.LinearScorer(weights, 1.0)).collect()
    assert {r.text: r.kept for r in scored} == {plain: True, junk: False}
    assert set(marks) <= set(weak_quality.document_features(junk)[0])


def test_personal_data_patterns_and_tagger(spark):
    # Made-up personal data; the card number is a public test number.
    text = "Write to a.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.300 or 10.0.0.30."
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")] + [(i, f"{'x ' * i}{text}") for i in range(4, 60)], "doc_id long, text string")
    tagger = personal_data.train_tagger(rows)
    assert all({tuple(s) for s in r.pattern_spans} <= {tuple(s) for s in r.spans} for r in personal_data.find_personal_data(rows, tagger).collect())


def test_tagger_finds_what_is_written_otherwise(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    tagger = personal_data.train_tagger(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and text is not null")
    found = personal_data.find_personal_data(held_out, tagger).collect()
    # Numbers that fail the check digit are no cards, whoever finds them.
    cards = [r.text[s.start : s.end] for r in found for s in r.spans if s.kind == "card"]
    assert cards and all(personal_data.passes_luhn(re.sub("[^0-9]", "", c)) for c in cards)
    # The same data in spellings that the patterns don't know.
    written = [personal_data.written_otherwise(r.text, personal_data.pattern_spans(r.text)) for r in found]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(written)], "doc_id long, text string")
    hits = []
    for r in personal_data.find_personal_data(table, tagger).collect():
        hits += [any(s.start < b and s.end > a for s in r.spans) for _, a, b in written[r.doc_id][1]]
    assert len(hits) > 20 and np.mean(hits) > 0.7, (len(hits), np.mean(hits))


def test_tagger_slopes_match_differences():
    tagger, rng = personal_data.Tagger(1), np.random.default_rng(1)
    codes, tags = rng.integers(0, 129, (3, 9)), rng.integers(0, 5, (3, 9))

    def loss():
        scores, rows, path = tagger._scores(codes)[0], np.arange(3), 0.0
        ahead = scores[0]
        for t in range(9):
            path += scores[t, rows, tags[:, t]].sum() + (tagger.moves[tags[:, t - 1], tags[:, t]].sum() if t else 0)
            ahead = scores[t] + personal_data._log_sum(ahead[:, :, None] + tagger.moves, 1) if t else ahead
        return personal_data._log_sum(ahead, 1).sum() - path

    slopes = tagger._slopes(codes, tags)
    weights = [tagger.forward.inputs, tagger.forward.state, tagger.backward.inputs, tagger.backward.state, tagger.out, tagger.bias, tagger.moves]
    for weight, slope in zip(weights, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-5
        high = loss()
        weight[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3)
        weight[at] += 1e-5


@pytest.mark.parametrize("name", ["near_duplicates", "drop_repeated_lines"])
def test_empty_tables(spark, name):
    empty = spark.createDataFrame([], DOCS)
    module = bag_minhash if name == "near_duplicates" else line_dedup
    assert getattr(module, name)(empty).isEmpty()
    assert os.environ["TOKENIZER_DIR"]
