"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents left by the stage before, and the folder of input
tables.  Stages are stored in between, so a lost executor costs no more than its own work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import bag_minhash, bpe, line_dedup, queries, source_mix, weak_quality
from tradelake.llm.shared import saved


# Numbers the rows of a stage's input, as ids may be missing or repeat.
ROW = "__row"
# Holds the columns that an operator doesn't use, so that none clashes with what it adds.
REST = "__rest"


def _numbered(docs: DataFrame) -> DataFrame:
    """Store the documents with a number for each row, so that later uses agree on it."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in used)).alias(REST))


def _unpacked(packed: DataFrame, docs: DataFrame, **used: Column) -> DataFrame:
    """The columns of ``docs`` again; those in ``used`` as given."""
    return packed.select(*((used[c] if c in used else F.col(REST)[c]).alias(c) for c in docs.columns))


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for fine."""
    scored = weak_quality.score_quality(_packed(docs, "text"), weak_quality.train_quality(docs.select("text")))
    return _unpacked(scored.where("kept"), docs, text=F.col("text"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents repeat; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_repeated_lines(_packed(docs, "doc_id", "text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _unpacked(cleaned, docs, doc_id=F.col("doc_id"), text=F.col("text"), n_chars=length)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Only texts are compared.  Different texts with the same id, or without one, all stay, and
    so does every document without words.
    """
    rows = _numbered(docs)
    groups = bag_minhash.near_duplicates(rows.select(ROW, "text"), doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    # Row numbers change with the files' layout, so they only decide between equal rows.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(*columns), F.col(ROW))
    ranked = rows.select(ROW, rank.alias("rank")).join(groups, ROW)
    best = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select(F.col("rank")[ROW].alias(ROW))
    return rows.join(best.hint("merge"), ROW, "left_semi").select(columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the words."""
    rows = _numbered(docs)
    used = rows.select(ROW, "doc_id", "text", "source")
    mixed = source_mix.mix_sources(used, queries.SOURCE_WEIGHTS, share=1.5, most=2.0, carried=[ROW])
    copies = mixed.where("copies > 0").select(ROW, F.sequence(F.lit(1), F.col("copies")).alias(REST))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return rows.join(copies.hint("merge"), ROW).select(*columns, F.explode(REST).alias(REST)).drop(REST)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "source", "text"), queries.tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "source", "n_tokens", "token_ids", (F.col("decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
