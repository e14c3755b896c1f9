"""Jobs over single ads: stored facts and histories, and checks of the rules that define an ad.

Each function takes (spark, data_dir, ...) and returns a DataFrame. Stores lie below a
fresh run folder in the shared folder unless out_root names one to go on with.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import facts, growth, history, rules, selection
from jobscope.plans.data import load_ads, load_index, load_labels, load_records
from jobscope.plans.index_jobs import check_crawls
from jobscope.session import run_dir, stored
from jobscope.sources.crawl_store import read_crawls, replace_crawls
from jobscope.sources.sinks import write_parquet


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of tech job ads from crawl to crawl on the hosts that both visited."""
    return growth.like_for_like_growth(load_index(spark, data_dir), selection.tech_job_condition())


def required_years(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """How many years of experience tech job ads ask for."""
    return facts.required_years(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.judged_records(load_index(spark, data_dir), load_records(spark, data_dir), load_labels(spark, data_dir))


def job_filter_accuracy(spark: SparkSession, data_dir: str, wrong_path: str | None = None) -> DataFrame:
    """Precision and recall of the rules that define a tech job ad; wrongly judged records go to a table."""
    judged = stored(_judged(spark, data_dir), "judged-records")
    wrong = judged.where("tech_job_index <> is_tech_job").select("record_id", "url", "is_tech_job")
    write_parquet(wrong, wrong_path or f"{run_dir(spark, 'job-filter')}/wrong")
    return rules.rule_accuracy(judged)


def vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the tech vocabulary lacks, with the labelled ads each would gain."""
    return rules.vocabulary_candidates(_judged(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, rows: DataFrame, root: str, crawls: Iterable[str] | None) -> DataFrame:
    """Replace the given crawls (all of the index by default) in the store and read it back."""
    replaced = check_crawls(load_index(spark, data_dir), crawls)
    replace_crawls(rows, root, replaced, lambda df, path: write_parquet(df, path, partition_by=["crawl"]))
    return read_crawls(spark, root, rows.schema)


def ad_facts(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None, out_root: str | None = None) -> DataFrame:
    """What each tech job ad says, stored by crawl; a rerun replaces the given crawls only."""
    crawls = None if crawls is None else list(crawls)
    rows = facts.ad_facts(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))
    return _store(spark, data_dir, rows, out_root or run_dir(spark, "ad-facts"), crawls)


def ad_history(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None, out_root: str | None = None) -> DataFrame:
    """The versions of every tech job ad page; further crawls, older ones too, join the stored history.

    The store keeps the sightings by crawl, so that a run reads the index of its own crawls
    only, and every run writes the versions that follow from all sightings.
    """
    crawls, root = None if crawls is None else list(crawls), out_root or run_dir(spark, "ad-history")
    seen = history.sightings(load_ads(spark, data_dir, crawls), by=("crawl",))
    versions = history.versions(_store(spark, data_dir, seen, f"{root}/sightings", crawls))
    path = f"{root}/versions/run={uuid.uuid4().hex[:12]}"
    write_parquet(versions, path)
    return spark.read.schema(versions.schema).parquet(path)
