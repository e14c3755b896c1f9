"""How well the rules that define a tech job ad agree with hand labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.classify import consistent_labels
from jobscope.operators.pages import POINTER, pointer_columns
from jobscope.operators.records import response_records
from jobscope.operators.selection import job_path_condition, page_condition, path_tokens, tech_term_condition

RULES = ("page_filter", "job_path_filter", "tech_term_filter")


def judged_records(index: DataFrame, records: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled response records with an index row: record_id, is_tech_job, url, url_path and a flag per rule.

    Each record counts once, however often it is labelled or indexed; records whose labels
    disagree are left out. tech_job_index is the flag for all rules together. Where index
    rows of one record differ, the row that passes most is taken. Labels are few, so they
    choose the records first and these choose the index rows.
    """
    labelled = consistent_labels(labels, "is_tech_job").select("record_id", (F.col("label") == 1).alias("is_tech_job"))
    known = pointer_columns(response_records(records).select("record_id", "record_headers", *POINTER)).join(labelled, "record_id")
    flags = {"page_filter": page_condition(), "job_path_filter": job_path_condition(), "tech_term_filter": tech_term_condition()}
    rows = pointer_columns(index).select(*POINTER, "url", "url_path", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    rows = rows.withColumn("tech_job_index", F.col(RULES[0]) & F.col(RULES[1]) & F.col(RULES[2]))
    best = F.max(F.struct("tech_job_index", *RULES, "url", "url_path")).alias("row")
    return (known.select("record_id", "is_tech_job", *POINTER).join(rows, POINTER)
            .groupBy("record_id", "is_tech_job").agg(best).select("record_id", "is_tech_job", "row.*"))


def rule_accuracy(judged: DataFrame) -> DataFrame:
    """Precision and recall in percent of each rule, and of all together, on judged records."""
    rules = [*RULES, "tech_job_index"]
    counts = [F.count_if(F.col(r)).alias(f"{r}_kept") for r in rules]
    counts += [F.count_if(F.col(r) & F.col("is_tech_job")).alias(f"{r}_tech") for r in rules]
    each = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_kept").alias("kept"), F.col(f"{r}_tech").alias("tech_kept")) for r in rules])
    rows = judged.agg(F.count_if("is_tech_job").alias("tech"), *counts).select("tech", F.inline(each))

    def percent(whole: str):
        return F.when(F.col(whole) > 0, F.lit(100.0) * F.col("tech_kept") / F.col(whole))

    return rows.select("rule", "kept", "tech_kept", percent("kept").alias("precision_pct"), percent("tech").alias("recall_pct"))


def vocabulary_candidates(judged: DataFrame) -> DataFrame:
    """Path words that would let in judged tech job ads which only lack a vocabulary term.

    gained counts these ads by word, let_in the other pages that the word would let in too.
    """
    taken = judged.where("page_filter AND job_path_filter AND NOT tech_term_filter")
    words = taken.select("is_tech_job", F.explode(F.array_distinct(path_tokens(F.col("url_path")))).alias("word")).where("word <> ''")
    return (words.groupBy("word").agg(F.count_if("is_tech_job").alias("gained"), F.count_if(~F.col("is_tech_job")).alias("let_in"))
            .where("gained > 0").orderBy(F.desc("gained"), "let_in", "word"))
