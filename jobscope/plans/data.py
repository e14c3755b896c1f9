"""Loading the crawl tables of one data folder.

A data folder holds url_index, warc_records, ad_labels and crawl_calendar as
Parquet. Every loader checks or declares the schema, so later filters and
projections are pushed into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators.selection import tech_job_index
from jobscope.schemas import CALENDAR_SCHEMA, LABEL_SCHEMA, RECORD_SCHEMA
from jobscope.sources.index import check_schema, read_index


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_index(spark, table_path(data_dir, "url_index"))


def load_ads(spark: SparkSession, data_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """The tech job ads of the folder's URL index (all crawls unless given)."""
    return tech_job_index(load_index(spark, data_dir), crawls)


def load_pay_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tech job ads of the index whose ads often state pay."""
    return tech_job_index(read_index(spark, table_path(data_dir, "pay_index")))


def load_records(spark: SparkSession, data_dir: str, name: str = "warc_records") -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, RECORD_SCHEMA, name)
    return df.select(*[f.name for f in RECORD_SCHEMA.fields])


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "ad_labels"))
    check_schema(df, LABEL_SCHEMA, "ad_labels")
    return df


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "crawl_calendar"))
    check_schema(df, CALENDAR_SCHEMA, "crawl_calendar")
    return df
