"""Ready-to-run corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    bag_minhash,
    bpe,
    embedding_dedup,
    language,
    line_dedup,
    page_text,
    personal_data,
    phrases,
    quality_rules,
    source_mix,
    token_blocks,
    weak_quality,
    whitening,
)
from tradelake.session import fresh_dir

# How much of the mix each source gets, in code point order of sources, repeating.
SOURCE_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer definition in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines it has and loses as repeats, and a digest of what stays."""
    docs = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of byte-level BPE tokens and digests of ids and round trip."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's word-BPE ids as packed blocks; per document, what they hold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    path = f"{fresh_dir(spark, 'token-blocks')}/table"
    token_blocks.write_token_blocks(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_blocks.read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words a mix of 1.5 times the corpus takes from it, repeats counted."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = source_mix.mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text measures and whether it passes the proven quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judge_quality(docs, _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_rules")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language of its text; a third of the documents is not learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = docs.withColumn("held_out", F.coalesce(fold == 1, F.lit(False)))
    model = language.train_languages(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is fine by a classifier trained on heuristics' votes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return weak_quality.score_quality(docs, weak_quality.train_quality(docs)).select("doc_id", "quality_score", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the near-duplicate group it is in and whether it is the one to keep."""
    return bag_minhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many others are nearly the same, its group, and whether it stays."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds, and where."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))

    def joined(spans: str) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined("pattern_spans"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and principal component, its projection scaled to variance 1."""
    found = whitening.whitened_components(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its main text without menus, adverts and other surroundings."""
    return page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2,000 phrases that occur most above chance."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))
