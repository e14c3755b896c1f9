"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns the operator's result over the
whole table, reduced to the columns that a reader compares or stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (
    byte_bpe,
    clustering,
    decontaminate,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    vectors,
    word_model,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it a 2,048-token window holds."""
    counts = token_counts.prefix_token_counts(_table(spark, data_dir, "documents"), _tokenizer_path())
    return counts.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > 2048).alias("over_limit"),
        token_counts.chars_within(2048).alias("window_chars"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus already says."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    return decontaminate.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is never learned from."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~language.held_out())))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with equal bytes, and its place there."""
    dealt = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links of cosine 0.95 or more and its group; the first of a group is kept."""
    groups = vectors.near_vector_groups(_table(spark, data_dir, "embeddings"), cosine=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is junk or abusive, and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a word model that never learns from a seventh of them."""
    number = F.crc32(F.col("doc_id").cast("string"))
    part = F.when(number % 7 != 2, F.when(F.floor(number / 7) % 10 == 0, 1).otherwise(0))
    scored = word_model.score_texts(_table(spark, data_dir, "documents"), part)
    return scored.withColumn("held_out", F.col("part").isNull()).drop("part")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of eight after ten rounds, with a checksum of its centroid."""
    found = clustering.cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=8, rounds=10)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of byte-level tokens, with checksums of its ids and of the text decoded from them."""
    path = _tokenizer_path(BYTE_TOKENIZER)
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), path)
    encoded = encoded.withColumn("ids_sha256", F.sha2(F.array_join("ids", ","), 256))
    return byte_bpe.decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
