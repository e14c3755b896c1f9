"""Sinks and sources: CSV and Parquet round trips, stored layouts, WARC files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobscope.plans import index_jobs, market_jobs
from jobscope.schemas import INDEX_SCHEMA
from jobscope.sources import crawl_store, sinks
from jobscope.sources import index as index_src
from tests.helpers import rows_of_spark


def _odd_rows(spark):
    base = {f.name: None for f in INDEX_SCHEMA.fields}
    rows = []
    for i, v in enumerate(['a,b', 'say "hi"', "two\nlines", "  padded  ", "", None, "ünï", "\\N", "\\\\N", "\\"]):
        r = dict(base, url=v, url_path=f"/jobs/java/{i}", crawl="CC-MAIN-2023-39", subset="warc",
                 fetch_time=dt.datetime(2023, 9, 25, 3, 0, 0, 123456 + i), fetch_status=200,
                 warc_record_offset=i, warc_record_length=10 * i)
        rows.append(tuple(r[f.name] for f in INDEX_SCHEMA.fields))
    return spark.createDataFrame(rows + rows[:2], INDEX_SCHEMA)


@pytest.mark.parametrize("delimiter,header,num_files", [(",", False, 0), ("\t", True, 3), ("|", True, 1)])
def test_csv_round_trip_keeps_values(spark, scratch_dir, delimiter, header, num_files):
    df = _odd_rows(spark)
    path = os.path.join(scratch_dir, "out")
    sinks.write_csv(df, path, delimiter, header, num_files, order_by=["url_path"])
    back = sinks.read_csv(spark, path, INDEX_SCHEMA, delimiter, header)
    assert rows_of_spark(back) == rows_of_spark(df)
    if num_files:
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) == num_files


def test_csv_export_fails_on_existing_path_unless_overwrite(spark, scratch_dir):
    df = _odd_rows(spark)
    path = os.path.join(scratch_dir, "out")
    sinks.write_csv(df, path)
    with pytest.raises(Exception):
        sinks.write_csv(df, path)
    sinks.write_csv(df, path, mode="overwrite")


def test_headed_csv_binds_by_name_across_crawl_folders(spark, scratch_dir, sf001):
    ads = market_jobs.tech_job_index(spark, sf001)
    root = os.path.join(scratch_dir, "idx")
    index_jobs.write_index_csv(ads, root)
    assert rows_of_spark(index_src.read_index_csv(spark, root)) == rows_of_spark(ads)
    shards = index_src.read_index_shards(spark, root)
    assert rows_of_spark(shards.drop("shard")) == rows_of_spark(ads)
    assert index_src.read_index_shards(spark, root, recursive=False).count() == 0
    one = index_src.read_index_shards(spark, os.path.join(root, "crawl=CC-MAIN-2023-39"), recursive=False)
    assert rows_of_spark(one.drop("shard")) == rows_of_spark(ads.where("crawl = 'CC-MAIN-2023-39'"))
    assert all(os.path.exists(r.shard.replace("file:", "")) for r in shards.select("shard").distinct().collect())


def test_export_replaces_only_the_crawls_it_writes(spark, scratch_dir, sf001):
    root = os.path.join(scratch_dir, "job_index")
    index_path = os.path.join(sf001, "url_index.parquet")
    full = index_jobs.export_job_index(spark, index_path, root)
    n = full.count()
    one = index_jobs.export_job_index(spark, index_path, root, allowed=["CC-MAIN-2023-39"])
    assert one.count() == n
    with pytest.raises(ValueError):
        index_jobs.export_job_index(spark, index_path, root, allowed=["CC-MAIN-2031-01"])


def test_an_index_without_ads_reads_back_empty(spark, scratch_dir):
    index = _odd_rows(spark).withColumn("content_languages", F.lit("deu"))
    source = os.path.join(scratch_dir, "url_index.parquet")
    index.write.parquet(source)
    for fmt in ("parquet", "csv"):
        found = index_jobs.export_job_index(spark, source, os.path.join(scratch_dir, fmt), fmt=fmt)
        assert found.count() == 0 and found.schema == INDEX_SCHEMA
    for query in (index_jobs.index_csv_scan, index_jobs.shard_scan, index_jobs.shard_sample):
        assert query(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_crawl_without_ads_any_more_is_emptied(spark, scratch_dir, sf001, fmt, monkeypatch):
    root, before, after = (os.path.join(scratch_dir, n) for n in ("job_index", "before", "after"))
    index = spark.read.parquet(os.path.join(sf001, "url_index.parquet"))
    crawls = [r.crawl for r in market_jobs.tech_job_index(spark, sf001).select("crawl").distinct().orderBy("crawl").limit(2).collect()]
    index.where(F.col("crawl").isin(crawls)).write.parquet(before)
    index.where(F.col("crawl").isin(crawls)).withColumn("fetch_status", F.lit(404).cast("short")).write.parquet(after)
    full = rows_of_spark(index_jobs.export_job_index(spark, before, root, fmt=fmt))
    assert {r[-2] for r in full} == set(crawls)

    # A run that is stopped before its last step leaves the store as it was.
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(crawl_store, "_manifest", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            index_jobs.export_job_index(spark, after, root, allowed=crawls[:1], fmt=fmt)
    read = {"parquet": index_src.read_job_index, "csv": lambda s, r: index_src.read_index_csv(s, r, crawl_store.crawl_folders(s, r))}[fmt]
    assert rows_of_spark(read(spark, root)) == full
    emptied = index_jobs.export_job_index(spark, after, root, allowed=crawls[:1], fmt=fmt)
    assert rows_of_spark(emptied) == [r for r in full if r[-2] == crawls[1]]


def test_index_scan_rejects_a_changed_type(spark, scratch_dir, sf001):
    path = os.path.join(scratch_dir, "bad")
    (spark.read.parquet(os.path.join(sf001, "url_index.parquet"))
     .withColumn("fetch_status", F.col("fetch_status").cast("int")).write.parquet(path))
    with pytest.raises(index_src.SchemaMismatch):
        index_src.read_index(spark, path)


def test_month_layout_prunes_partitions(spark, scratch_dir, sf001):
    root = os.path.join(scratch_dir, "monthly")
    index_jobs.write_monthly_index(market_jobs.tech_job_index(spark, sf001), root)
    whole = index_src.read_monthly_index(spark, root)
    one = index_src.read_monthly_index(spark, root, 2023, 9)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fetch_year" in plan
    assert one.count() == whole.where("fetch_year = 2023 and fetch_month = 9").count() > 0
