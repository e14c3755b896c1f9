"""Questions about archived pages, answered over a data folder.

Each function takes (spark, data_dir, ...) and returns a DataFrame. Functions
that must leave something behind (a quarantine table, a side report of
pointers without a record, text files) write it below a fresh run folder in
the shared folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import approx, classify, content, pages, records, selection, skills
from jobscope.plans.data import load_ads, load_index, load_labels, load_pay_ads, load_records
from jobscope.session import run_dir


def record_fields(spark: SparkSession, data_dir: str, header: str = "WARC-Payload-Digest") -> DataFrame:
    return records.record_fields(load_records(spark, data_dir), header)


def http_fields(spark: SparkSession, data_dir: str, header: str = "Content-Type") -> DataFrame:
    return records.http_fields(load_records(spark, data_dir), header)


def payload_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.payload_html(load_records(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.page_text(load_records(spark, data_dir))


def first_element(spark: SparkSession, data_dir: str, tag: str = "body") -> DataFrame:
    return records.first_element(load_records(spark, data_dir), tag)


def record_json(spark: SparkSession, data_dir: str, pretty: bool = False) -> DataFrame:
    return records.record_json(load_records(spark, data_dir), pretty)


def record_quality_check(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify response records; write the damaged ones, all columns, to a quarantine table."""
    checked = records.quality_columns(load_records(spark, data_dir))
    path = quarantine_path or f"{run_dir(spark, 'record-quality')}/quarantine"
    checked.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(path)
    return checked.select("record_id", "error", "truncated_reason")


def entry_level_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.entry_level_flags(load_records(spark, data_dir))


def section_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.section_lines_of(load_records(spark, data_dir))


def qualification_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.qualification_terms_of(load_records(spark, data_dir))


def tech_job_pages(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return content.tech_job_pages(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def entry_level_experience(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
                           by_crawl: bool = False, cap: int | None = None) -> DataFrame:
    return content.entry_level_experience(load_ads(spark, data_dir, crawls), load_records(spark, data_dir),
                                          by_crawl=by_crawl, cap=cap)


def qualification_counts(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return content.qualification_counts(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return content.word_count(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def word_count_by_date(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return content.word_count_by_date(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def tech_term_trend(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
                    whole_word: bool = False) -> DataFrame:
    daily = content.word_count_by_date(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))
    return content.tech_term_trend(daily, whole_word=whole_word)


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    quality = records.quality_columns(load_records(spark, data_dir)).select(*pages.POINTER, "error")
    return content.fetch_coverage(load_index(spark, data_dir), selection.tech_job_condition(), quality)


def warc_fetch(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
               missing_path: str | None = None) -> DataFrame:
    """The response records the ads point at, one row per ad; pointers without a record go to a side table."""
    ads = load_ads(spark, data_dir, crawls)
    recs = load_records(spark, data_dir)
    found = pages.pages_behind(ads, recs, ["url", "fetch_time"]).select("weights", "record_id", "payload")
    out = pages.per_ad(found).select("url", "fetch_time", "record_id", "payload")
    path = missing_path or f"{run_dir(spark, 'warc-fetch')}/missing_pointers"
    pages.missing_pointers(ads, recs).write.mode("overwrite").parquet(path)
    return out


def cdx_lines(spark: SparkSession, data_dir: str, include_additional: bool = True,
              out_path: str | None = None) -> DataFrame:
    """CDX lines of the ads' pointers, written as text files and returned as read back."""
    lines = selection.cdx_lines(selection.cdx_projection(load_ads(spark, data_dir)), include_additional)
    path = out_path or f"{run_dir(spark, 'cdx')}/lines"
    lines.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def approx_top_words(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
                     support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Frequent words on tech job ad pages, with their exact counts."""
    weighted = content.page_words(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))
    return approx.approx_top_words(weighted, support, error)


def tech_job_classifier(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Learned tech-job-ad scores for every response record with text."""
    return classify.tech_job_classifier(load_records(spark, data_dir), load_labels(spark, data_dir), folds)


def entry_level_classifier(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Learned entry-level scores for every response record with text."""
    return classify.entry_level_classifier(load_records(spark, data_dir), load_labels(spark, data_dir), folds)


def remote_share(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """How many tech job ads mention remote work, by month."""
    return skills.remote_share(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """Which technologies tech job ads ask for together."""
    return skills.skill_pairs(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def rising_skills(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """Which technologies tech job ads name more often than a year before."""
    return skills.rising_skills(load_ads(spark, data_dir, crawls), load_records(spark, data_dir))


def salary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tech job ads state a salary, by month and programming language."""
    return skills.salary_mentions(load_pay_ads(spark, data_dir), load_records(spark, data_dir, "pay_records"))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median yearly dollar salary that tech job ads state, by technology."""
    return skills.salary_by_skill(load_pay_ads(spark, data_dir), load_records(spark, data_dir, "pay_records"))
