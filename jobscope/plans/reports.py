"""Whole jobs: from the URL index through the stored job index to written reports.

Each report first runs the export job into the run folder (or takes the root
of an existing stored index), then reads the stored index back, computes its
result and writes it. The returned DataFrame is the written result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import content, market, pages, selection
from jobscope.plans.data import load_calendar, load_index, load_records, table_path
from jobscope.plans.index_jobs import export_job_index, write_index_csv, write_monthly_index
from jobscope.schemas import DAILY_WORDS_SCHEMA
from jobscope.session import run_dir
from jobscope.sources import index as index_src
from jobscope.sources import sinks
from jobscope.sources.formats import CSV_OPTIONS, CSV_WRITE_OPTIONS


def _stored_index(spark: SparkSession, data_dir: str, folder: str, stored_root: str | None) -> DataFrame:
    if stored_root is None:
        stored_root = f"{folder}/job_index"
        export_job_index(spark, table_path(data_dir, "url_index"), stored_root)
    return index_src.read_job_index(spark, stored_root)


def write_one_csv(df: DataFrame, path: str, order_by: list[str], mode: str = "overwrite") -> None:
    """A small result as one headed CSV file in the given order."""
    sinks.write_csv(df, path, header=True, num_files=1, order_by=order_by, mode=mode)


def _read_one_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return sinks.read_csv(spark, path, schema, header=True)


def job_trends_report(spark: SparkSession, data_dir: str, stored_root: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Daily series overall and per path keyword from the stored job index of all crawls.

    Returns the long table (series, fetch_date, count); each series is also
    written as headed CSV in date order under out_dir/<series>.
    """
    folder = run_dir(spark, "job-trends")
    ads = _stored_index(spark, data_dir, folder, stored_root)
    series = market.daily_series(ads)
    out_dir = out_dir or f"{folder}/trends"
    (series.repartition(4, "series").sortWithinPartitions("series", "fetch_date").write.mode("overwrite")
     .options(**CSV_WRITE_OPTIONS).option("header", "true").partitionBy("series").csv(out_dir))
    return series.orderBy("series", "fetch_date")


def infrequent_poster_report(spark: SparkSession, data_dir: str, max_post=3, stored_root: str | None = None,
                             out_path: str | None = None) -> DataFrame:
    """Share of infrequent posters per crawl, written as one labelled CSV file ordered by crawl."""
    max_post = market.check_max_post(max_post)
    folder = run_dir(spark, "infrequent-posters")
    ads = _stored_index(spark, data_dir, folder, stored_root)
    share = market.infrequent_poster_share(ads, load_calendar(spark, data_dir), max_post)
    out_path = out_path or f"{folder}/infrequent_posters"
    write_one_csv(share, out_path, ["crawl"])
    return _read_one_csv(spark, out_path, "crawl string, month string, pct_infrequent double").orderBy("crawl")


def language_counts_report(spark: SparkSession, data_dir: str, monthly_root: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Language counts over the stored month-partitioned job index, written as a one-row Parquet table."""
    folder = run_dir(spark, "language-counts")
    if monthly_root is None:
        monthly_root = f"{folder}/job_index_monthly"
        write_monthly_index(selection.tech_job_index(load_index(spark, data_dir)), monthly_root)
    counts = market.language_counts(index_src.read_monthly_index(spark, monthly_root))
    out_path = out_path or f"{folder}/language_counts"
    counts.coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def entry_level_report(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
                       stored_root: str | None = None, out_path: str | None = None) -> DataFrame:
    """Per crawl, entry-level tech ads that require experience; ads without a page are reported aside."""
    folder = run_dir(spark, "entry-level")
    ads = _stored_index(spark, data_dir, folder, stored_root)
    if crawls is not None:
        ads = ads.where(F.col("crawl").isin([selection.validate_crawl(c) for c in crawls]))
    records = load_records(spark, data_dir)
    pages.missing_pointers(ads, records).write.mode("overwrite").parquet(f"{folder}/ads_without_page")
    result = content.entry_level_experience(ads, records, by_crawl=True)
    out_path = out_path or f"{folder}/entry_level"
    write_one_csv(result, out_path, ["crawl"])
    return _read_one_csv(spark, out_path, "crawl string, entry_level bigint, require_experience bigint, pct double"
                         ).orderBy("crawl")


def qualification_report(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None,
                         stored_root: str | None = None, out_path: str | None = None) -> DataFrame:
    """Qualification term counts from every shard of the stored job index, one CSV file, overwritten."""
    folder = run_dir(spark, "qualifications")
    if stored_root is None:
        stored_root = f"{folder}/job_index_csv"
        write_index_csv(selection.tech_job_index(load_index(spark, data_dir)), stored_root)
    ads = index_src.read_index_shards(spark, stored_root, recursive=True).drop("shard")
    if crawls is not None:
        ads = ads.where(F.col("crawl").isin([selection.validate_crawl(c) for c in crawls]))
    counts = content.qualification_counts(ads, load_records(spark, data_dir))
    out_path = out_path or f"{folder}/qualifications"
    sinks.write_csv(counts.coalesce(1), out_path, header=True, mode="overwrite")
    return (_read_one_csv(spark, out_path, "term string, count bigint")
            .orderBy(F.col("count").desc(), F.col("term").asc()))


def job_segment_word_count(spark: SparkSession, data_dir: str, crawl: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Word counts over English pages under job or career folders, written as Parquet files."""
    index = load_index(spark, data_dir)
    if crawl is not None:
        index = index.where(F.col("crawl") == selection.validate_crawl(crawl))
    rows = selection.job_segment_filter(index)
    counts = content.word_count(rows, load_records(spark, data_dir))
    out_path = out_path or f"{run_dir(spark, 'segment-words')}/word_count"
    counts.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def daily_word_counts(spark: SparkSession, data_dir: str, crawl: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Daily word counts of the tech job ad pages (one crawl or all), written as headed CSV."""
    crawls = [crawl] if crawl is not None else None
    ads = selection.tech_job_index(load_index(spark, data_dir), crawls)
    daily = content.word_count_by_date(ads, load_records(spark, data_dir)).select("date", "word", "count")
    out_path = out_path or f"{run_dir(spark, 'daily-words')}/daily_word_counts"
    sinks.write_csv(daily, out_path, header=True, mode="overwrite")
    return sinks.read_csv(spark, out_path, DAILY_WORDS_SCHEMA, header=True)


def tech_term_trend_report(spark: SparkSession, data_dir: str, daily_path: str | None = None,
                           out_path: str | None = None, whole_word: bool = False) -> DataFrame:
    """Daily tech-term trend from stored daily word counts (headed CSV), written as headed CSV by date."""
    folder = run_dir(spark, "tech-term-trend")
    if daily_path is None:
        daily_path = f"{folder}/daily_word_counts"
        daily_word_counts(spark, data_dir, out_path=daily_path)
    daily = sinks.read_csv(spark, daily_path, DAILY_WORDS_SCHEMA, header=True)
    trend = content.tech_term_trend(daily, whole_word=whole_word)
    out_path = out_path or f"{folder}/trend"
    write_one_csv(trend, out_path, ["date"])
    return _read_one_csv(spark, out_path, "date date, count_by_date bigint").orderBy("date")
