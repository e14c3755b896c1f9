"""Whole jobs over archive files: an index of their records, their text, and the pages behind ads.

Each job takes the root folder of the archive files. Results that a later run builds on
are stored where the caller says, or below the shared folder of the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import records as R
from jobscope.operators.records import html_column, with_text
from jobscope.operators.selection import validate_crawl
from jobscope.schemas import RECORD_SCHEMA
from jobscope.session import run_dir, stored
from jobscope.sources.warc import POINTER, fetch_records, read_archives

PAGE_STORE_SCHEMA = (
    "url string, fetch_time timestamp, record_id string, error string, title string, text string, "
    "warc_filename string, warc_record_offset bigint, crawl string"
)


def archive_index(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One row for each response record of the archive files, stored and read back.

    fetch_records finds every record again by these rows. content_digest is that of the
    payload in the file, whatever the headers state.
    """
    columns = ["record_id", *POINTER, "record_headers", "http_status_line", "http_headers", "warc_type", "payload_digest"]
    raw = read_archives(spark, root, columns, types=["response"]).where("warc_type = 'response'")
    maps = raw.withColumns({c: R.header_map(F.col(c)) for c in ("record_headers", "http_headers")})
    rows = maps.select(
        R.header_value(F.col("record_headers"), "WARC-Target-URI").alias("url"),
        R.warc_timestamp(R.header_value(F.col("record_headers"), "WARC-Date")).alias("fetch_time"),
        R.status_code(F.col("http_status_line"), F.col("warc_type")).alias("fetch_status"),
        R.header_value(F.col("http_headers"), "Location").alias("fetch_redirect"),
        R.mime_type(R.header_value(F.col("http_headers"), "Content-Type")).alias("content_mime_type"),
        F.col("payload_digest").alias("content_digest"),
        "record_id",
        *POINTER,
    )
    path = out_path or f"{run_dir(spark, 'archive-index')}/index"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def archive_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Title and text of every response record in the archive files, without an index."""
    columns = ["record_id", "warc_filename", "record_headers", "http_headers", "payload", "warc_type"]
    raw = read_archives(spark, root, columns, types=["response"]).where("warc_type = 'response'")
    url = R.header_value(R.header_map(F.col("record_headers")), "WARC-Target-URI")
    pages = raw.select("warc_filename", "record_id", url.alias("url"), html_column(F.col("payload"), F.col("http_headers")).alias("html"))
    return with_text(pages)


def archive_fetch(rows: DataFrame, root: str, missing_path: str | None = None) -> DataFrame:
    """The response record behind each index row, read from the archive files by file, offset and length.

    One row per index row that leads to a response, with its url and fetch_time; the other
    columns are those of stored records. Index rows that lead to none are written to
    missing_path. The fetched rows are stored once, so nothing is fetched twice.
    """
    spark = rows.sparkSession
    fetched = stored(fetch_records(rows, root, keep=["url", "fetch_time"]), "fetched-records")
    is_response = F.coalesce(F.col("warc_type") == "response", F.lit(False))
    path = missing_path or f"{run_dir(spark, 'archive-fetch')}/missing_pointers"
    fetched.where(~is_response).select("url", "fetch_time", *POINTER, "warc_type").write.parquet(path)
    return fetched.where(is_response).select("url", "fetch_time", *RECORD_SCHEMA.names)


def stored_pages(spark: SparkSession, store: str) -> DataFrame:
    """The whole page store, with the pointers that its pages came from; empty before the first run."""
    try:
        return spark.read.schema(PAGE_STORE_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PAGE_STORE_SCHEMA)


def job_page_store(ads: DataFrame, root: str, store: str | None = None, crawls: Iterable[str] | None = None, missing_path: str | None = None) -> DataFrame:
    """Add the pages behind the ads to a store of page texts that grows with new crawls; returns the store.

    One page per archive record that ads point at, in the folder of its crawl. Pages already
    in the store are not fetched again, so a run that was stopped goes on where it was, and
    running crawl by crawl gives the same store as one run. Damaged pages stay, marked by
    error. Ads that lead to no response are written to missing_path and tried again next time.
    """
    spark = ads.sparkSession
    folder = run_dir(spark, "job-pages")
    store = store or f"{folder}/store"
    if crawls is not None:
        ads = ads.where(F.col("crawl").isin([validate_crawl(c) for c in crawls]))
    first = F.min(F.struct("crawl", "url", "fetch_time", "warc_record_length")).alias("ad")
    wanted = ads.withColumn("warc_record_offset", F.col("warc_record_offset").cast("long")).groupBy(*POINTER[:2]).agg(first)
    new = wanted.join(stored_pages(spark, store).select(*POINTER[:2]), POINTER[:2], "left_anti").select("ad.*", *POINTER[:2])
    fetched = fetch_records(new, root, keep=["crawl", "url", "fetch_time"])
    is_response = F.coalesce(F.col("warc_type") == "response", F.lit(False))
    columns = ["crawl", "url", "fetch_time", "record_id", "error", *POINTER[:2], is_response.alias("is_response")]
    texts = with_text(fetched.select(*columns, html_column(F.col("payload"), F.col("http_headers")).alias("html")))
    pages = stored(texts.drop("body_text"), "new-pages")
    pages.where("NOT is_response").select("crawl", "url", "fetch_time", *POINTER[:2]).write.parquet(missing_path or f"{folder}/ads_without_page")
    pages.where("is_response").drop("is_response").write.mode("append").partitionBy("crawl").parquet(store)
    return stored_pages(spark, store).select("crawl", "url", "fetch_time", "record_id", "error", "title", "text")
