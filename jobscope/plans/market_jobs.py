"""Job-market questions answered over a data folder, one function per question.

Each function takes (spark, data_dir, ...) and returns a DataFrame: it loads
the URL index, keeps the tech job ads and runs one operator. Parameters such
as crawls, thresholds and k keep the defaults of the questions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import approx, groups, market, selection
from jobscope.plans.data import load_ads, load_calendar, load_index
from jobscope.session import run_dir


def tech_job_index(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """The tech job ads: captures passing the page, path and tech-term rules."""
    return load_ads(spark, data_dir, crawls)


def crawl_filter(spark: SparkSession, data_dir: str, crawl: str = "CC-MAIN-2023-39", subset: str = "warc",
                 allowed: Iterable[str] | None = None, predicate=None) -> DataFrame:
    """Index rows of one crawl and subset (validated), plus an optional predicate."""
    return selection.crawl_filter(load_index(spark, data_dir), crawl, subset, allowed, predicate)


def page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.page_filter(load_index(spark, data_dir))


def job_path_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.job_path_filter(load_index(spark, data_dir))


def job_segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.job_segment_filter(load_index(spark, data_dir))


def tech_term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.tech_term_filter(load_index(spark, data_dir))


def cdx_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.cdx_projection(load_ads(spark, data_dir))


def index_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return selection.index_sample(load_ads(spark, data_dir), n)


def postings_by_month(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.postings_by_month(load_ads(spark, data_dir, crawls))


def postings_by_quarter(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.postings_by_quarter(load_ads(spark, data_dir, crawls))


def language_counts(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.language_counts(load_ads(spark, data_dir, crawls))


def language_trend_by_month(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.language_trend_by_month(load_ads(spark, data_dir, crawls))


def daily_postings(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.daily_postings(load_ads(spark, data_dir, crawls))


def daily_postings_by_keyword(spark: SparkSession, data_dir: str,
                              crawls: Iterable[str] | None = None) -> DataFrame:
    return market.daily_postings_by_keyword(load_ads(spark, data_dir, crawls))


def distinct_posters(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.distinct_posters(load_ads(spark, data_dir, crawls))


def infrequent_posters(spark: SparkSession, data_dir: str, max_post=3,
                       crawls: Iterable[str] | None = None) -> DataFrame:
    return market.infrequent_posters(load_ads(spark, data_dir, crawls), max_post)


def infrequent_poster_share(spark: SparkSession, data_dir: str, max_post=3,
                            crawls: Iterable[str] | None = None) -> DataFrame:
    return market.infrequent_poster_share(load_ads(spark, data_dir, crawls), load_calendar(spark, data_dir),
                                          max_post)


def top_posters(spark: SparkSession, data_dir: str, key: str = "url_host_name", k: int = 20,
                crawls: Iterable[str] | None = None) -> DataFrame:
    return market.top_posters(load_ads(spark, data_dir, crawls), key, k)


def top_companies(spark: SparkSession, data_dir: str, k: int = 3,
                  crawls: Iterable[str] | None = None) -> DataFrame:
    """Which three companies post the most tech job ads."""
    return market.top_companies(load_ads(spark, data_dir, crawls), k=k)


def top_posters_by_crawl(spark: SparkSession, data_dir: str, k: int = 20,
                         crawls: Iterable[str] | None = None) -> DataFrame:
    return market.top_posters_by_crawl(load_ads(spark, data_dir, crawls), k=k)


def quarter_end_spikes(spark: SparkSession, data_dir: str, threshold: float = 1.5,
                       crawls: Iterable[str] | None = None) -> DataFrame:
    return market.quarter_end_spikes(load_ads(spark, data_dir, crawls), threshold)


def posting_trend(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.posting_trend(load_ads(spark, data_dir, crawls))


def repeat_capture_report(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.repeat_capture_report(load_ads(spark, data_dir, crawls))


def distinct_ads_by_month(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return market.distinct_ads_by_month(load_ads(spark, data_dir, crawls))


def approx_distinct_posters(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return approx.approx_distinct_posters(load_ads(spark, data_dir, crawls))


def approx_poster_volume_quantiles(spark: SparkSession, data_dir: str,
                                   crawls: Iterable[str] | None = None) -> DataFrame:
    return approx.approx_poster_volume_quantiles(load_ads(spark, data_dir, crawls))


def syndicated_ad_groups(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return groups.syndicated_ad_groups(load_ads(spark, data_dir, crawls))


def ad_lifetime(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """How long each syndicated tech job ad stayed up."""
    return groups.ad_lifetime(load_ads(spark, data_dir, crawls))


def poster_churn(spark: SparkSession, data_dir: str, gone_path: str | None = None) -> DataFrame:
    """Employer turnover between crawls; the posters gone after each crawl are written to a table."""
    stays = market.poster_stays(load_ads(spark, data_dir), load_index(spark, data_dir))
    path = gone_path or f"{run_dir(spark, 'poster-churn')}/gone"
    stays.where("gone").drop("gone").write.mode("overwrite").parquet(path)
    return market.poster_churn(stays)
