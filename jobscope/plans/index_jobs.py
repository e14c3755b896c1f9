"""The stored job index: export, layouts and round trips.

The export job reads the URL index with its declared schema, checks crawl
ids, keeps the tech job ads and stores them partitioned by crawl. A
rerun for some crawls replaces those crawls, also one that has no ads any
more, and a run stopped midway leaves the earlier state. Later jobs read the stored index instead of the raw index.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.dates import utc_month, utc_year
from jobscope.operators import selection
from jobscope.plans.data import load_ads, load_index
from jobscope.schemas import INDEX_COLUMNS, INDEX_SCHEMA
from jobscope.session import run_dir
from jobscope.sources import index as index_src
from jobscope.sources import sinks
from jobscope.sources.crawl_store import crawl_folders, replace_crawls
from jobscope.sources.formats import CSV_WRITE_OPTIONS, escape_texts
from jobscope.vocab import CRAWL_ID_PATTERN


def check_crawls(index: DataFrame, allowed: Iterable[str] | None = None) -> list[str]:
    """Crawl ids present in the index; raise on a malformed id or an allow-listed crawl that is absent.

    Only the distinct crawl ids (a few hundred at most) reach the driver.
    """
    bad = (index.where(F.col("crawl").isNull() | ~F.col("crawl").rlike(CRAWL_ID_PATTERN))
           .select("crawl").distinct().limit(20).collect())
    if bad:
        raise ValueError(f"malformed crawl ids in the index: {[r[0] for r in bad]}")
    present = sorted(r[0] for r in index.select("crawl").distinct().collect())
    if allowed is not None:
        allowed = [selection.validate_crawl(c) for c in allowed]
        absent = sorted(set(allowed) - set(present))
        if absent:
            raise ValueError(f"allow-listed crawls not in the index: {absent}")
        return sorted(set(allowed))
    return present


def export_job_index(spark: SparkSession, index_path: str, out_root: str, allowed: Iterable[str] | None = None,
                     fmt: str = "parquet", files_per_crawl: int = 0) -> DataFrame:
    """Keep the tech job ads of the URL index and store them partitioned by crawl.

    fmt 'parquet' (typed) or 'csv' (headed). Returns the stored index read back.
    """
    index = index_src.read_index(spark, index_path)
    crawls = check_crawls(index, allowed)
    ads = selection.tech_job_index(index, crawls if allowed is not None else None)
    if files_per_crawl > 0:
        ads = ads.repartition(files_per_crawl, "crawl", "warc_filename")
    if fmt == "parquet":
        replace_crawls(ads, out_root, crawls, lambda df, path: sinks.write_parquet(df, path, partition_by=["crawl"]))
        return index_src.read_job_index(spark, out_root)
    if fmt == "csv":
        replace_crawls(ads, out_root, crawls, write_index_csv)
        return index_src.read_index_csv(spark, out_root, crawl_folders(spark, out_root))
    raise ValueError(f"unknown format {fmt!r}; expected 'parquet' or 'csv'")


def write_index_csv(ads: DataFrame, out_root: str) -> None:
    """The job index as headed CSV, one folder per crawl, replacing only the crawls written."""
    (escape_texts(ads).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS)
     .option("header", "true").partitionBy("crawl").csv(out_root))


def tech_job_index_export(spark: SparkSession, data_dir: str, allowed: Iterable[str] | None = None,
                          out_root: str | None = None) -> DataFrame:
    """Export the tech job ads of the folder's URL index, stored as Parquet partitioned by crawl."""
    out_root = out_root or f"{run_dir(spark, 'job-index')}/job_index"
    return export_job_index(spark, f"{data_dir.rstrip('/')}/url_index.parquet", out_root, allowed)


def index_csv_scan(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The job index written as headed CSV per crawl, read back typed by header across crawl folders."""
    out_root = out_root or f"{run_dir(spark, 'job-index-csv')}/job_index"
    write_index_csv(load_ads(spark, data_dir), out_root)
    return index_src.read_index_csv(spark, out_root)


def shard_scan(spark: SparkSession, data_dir: str, out_root: str | None = None, recursive: bool = True) -> DataFrame:
    """Every CSV shard of the stored job index, with each row's shard file."""
    out_root = out_root or f"{run_dir(spark, 'job-index-shards')}/job_index"
    write_index_csv(load_ads(spark, data_dir), out_root)
    return index_src.read_index_shards(spark, out_root, recursive=recursive)


def shard_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n rows of each stored job index shard, before any page is read."""
    return selection.shard_sample(shard_scan(spark, data_dir), n)


def csv_export(spark: SparkSession, data_dir: str, delimiter: str = ",", header: bool = False, num_files: int = 0,
               order_by: Sequence[str] = (), mode: str = "errorifexists", path: str | None = None) -> DataFrame:
    """The job index written as delimited text with the given options, read back with the same options."""
    path = path or f"{run_dir(spark, 'csv-export')}/ads"
    sinks.write_csv(load_ads(spark, data_dir), path, delimiter, header, num_files, order_by, mode)
    return sinks.read_csv(spark, path, INDEX_SCHEMA, delimiter, header)


def parquet_export(spark: SparkSession, data_dir: str, partition_by: Sequence[str] = ("crawl",),
                   path: str | None = None) -> DataFrame:
    """The job index written as Parquet partitioned by the given columns, read back from its root."""
    path = path or f"{run_dir(spark, 'parquet-export')}/ads"
    sinks.write_parquet(load_ads(spark, data_dir), path, partition_by=list(partition_by))
    return sinks.read_parquet(spark, path, INDEX_SCHEMA).select(*INDEX_COLUMNS)


def with_fetch_month(ads: DataFrame) -> DataFrame:
    """Add fetch_year and fetch_month, the UTC calendar year and month of fetch_time."""
    return ads.withColumns({"fetch_year": utc_year("fetch_time"), "fetch_month": utc_month("fetch_time")})


def write_monthly_index(ads: DataFrame, root: str) -> None:
    """Store the job index partitioned by fetch year and month."""
    sinks.write_parquet(with_fetch_month(ads), root, partition_by=["fetch_year", "fetch_month"], mode="overwrite",
                        dynamic_overwrite=True)


def monthly_job_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The job index rewritten by fetch year and month, read back whole."""
    root = root or f"{run_dir(spark, 'monthly-index')}/job_index_monthly"
    write_monthly_index(load_ads(spark, data_dir), root)
    return index_src.read_monthly_index(spark, root)


def partitioned_scan(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None,
                     root: str | None = None) -> DataFrame:
    """The month-partitioned job index, whole or pruned to one year and month."""
    root = root or f"{run_dir(spark, 'monthly-index')}/job_index_monthly"
    write_monthly_index(load_ads(spark, data_dir), root)
    return index_src.read_monthly_index(spark, root, year, month)


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_index(spark, data_dir)
