"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept. Between stages the documents are written as Parquet and read again, so a lost
executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import decontaminate, language, line_dedup, packing, simhash
from jobscope.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOKENIZER = "word_bpe_49k.json"


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written mostly in one of the corpus' languages, with lang filled in where it is null.

    Texts that are null, without letters, or without a language for half of their letters go.
    """
    found = language.identify(docs, language.learn(docs))
    found = found.where("lang_pred <> 'und' AND lang_score >= 0.5")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line already says."""
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, distance=4)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.without_items(docs, items).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents in full training sequences, one row for each piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
