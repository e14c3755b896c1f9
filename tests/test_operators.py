"""Grouping, sketches and streaming against brute-force versions on built rows."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobscope.operators import approx, groups, market
from jobscope.plans import market_jobs
from jobscope.schemas import INDEX_SCHEMA


def _ads(spark, rows):
    base = {f.name: None for f in INDEX_SCHEMA.fields}
    out = []
    for url, digest, poster in rows:
        r = dict(base, url=url, content_digest=digest, url_host_2nd_last_part=poster, crawl="CC-MAIN-2023-39")
        out.append(tuple(r[f.name] for f in INDEX_SCHEMA.fields))
    return spark.createDataFrame(out, INDEX_SCHEMA)


def _brute_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for url, digest, _ in rows:
        find(("u", url))
        if digest is not None:
            a, b = find(("u", url)), find(("d", digest))
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(set)
    for url, _, _ in rows:
        members[find(("u", url))].add(url)
    posters = collections.defaultdict(set)
    for url, _, p in rows:
        if p is not None:
            posters[find(("u", url))].add(p)
    out = {}
    for url, _, _ in rows:
        root = find(("u", url))
        out[url] = (min(members[root]), len(members[root]), len(posters[root]))
    return out


def test_syndicated_groups_match_union_find(spark):
    rng = random.Random(7)
    rows = [(f"u{rng.randrange(40):02d}", rng.choice([None, f"d{rng.randrange(25)}"]), rng.choice([None, "p", "q", "r"]))
            for _ in range(120)]
    rows += [("chain0", "c0", "a"), ("chain1", "c0", "b"), ("chain1", "c1", "b"), ("chain2", "c1", None)]
    got = {r.url: (r.group_id, r.group_urls, r.group_posters)
           for r in groups.syndicated_ad_groups(_ads(spark, rows)).collect()}
    assert got == _brute_groups(rows)


def test_top_words_have_exact_counts_beside_many_rare_words(spark):
    rows = [("often", 900), ("also", 500), (None, 10**6)] + [(f"rare{i}", 2) for i in range(20_000)]
    df = spark.createDataFrame(rows, "word string, n bigint").coalesce(1)
    assert [tuple(r) for r in approx.approx_top_words(df).collect()] == [("often", 900), ("also", 500)]


def test_top_words_sketch_meets_its_bounds(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(1.1)) % 3000}" for _ in range(40000)]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n long").repartition(6)
    exact = collections.Counter(words)
    total = sum(exact.values())
    got = {r.word: r.count_est for r in approx.approx_top_words(df, support=0.001, error=0.00025).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total


def test_approx_distinct_posters_within_five_percent(spark, sf001):
    ads = market_jobs.tech_job_index(spark, sf001)
    exact = {r.crawl: r.posters for r in market.distinct_posters(ads).collect()}
    for r in approx.approx_distinct_posters(ads).collect():
        assert abs(r.posters_est - exact[r.crawl]) <= 0.05 * exact[r.crawl]


def _split_index(sf_dir: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(sf_dir, "url_index.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"url_index_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _write_five_index_files(spark, folder: str) -> None:
    """Made up: a job ad in each file, three by one poster."""
    for i, poster in enumerate("aabab"):
        row = dict.fromkeys((f.name for f in INDEX_SCHEMA.fields), None)
        row |= {"crawl": "CC-MAIN-2023-39", "subset": "warc", "fetch_status": 200, "content_languages": "eng", "url_host_tld": "com"}
        row |= {"content_mime_detected": "text/html", "content_mime_type": "text/html", "url_path": "/jobs/java", "url_host_2nd_last_part": poster}
        row |= {"fetch_time": dt.datetime(2023, 9, 1 + i % 2, 12)}
        rows = spark.createDataFrame([tuple(row.values())], INDEX_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "url_index.parquet"))


def _batches(sink: str) -> list[str]:
    return [f for f in os.listdir(sink) if f.startswith("batch_id=")]


def test_pages_are_scored_in_a_session_that_has_observed_a_table(spark):
    from pyspark.sql import Observation

    from jobscope.operators.classify import train_and_score

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made up: pages about bread and about code.
    pages = spark.createDataFrame([(str(i), "a title", ("bread", "code")[i % 2] + " text") for i in range(16)], "record_id string, title string, text string")
    labels = spark.createDataFrame([(str(i), float(i % 2)) for i in range(12)], "record_id string, label double")
    scores = {r.record_id: r.p for r in train_and_score(pages, labels, folds=2, num_features=64).collect()}
    assert {i: p >= 0.5 for i, p in scores.items()} == {str(i): i % 2 == 1 for i in range(16)}


def test_labelled_pages_are_scored_whatever_the_folds_hold(spark):
    """Made up: labels of one kind only, and a single page of the other kind."""
    from jobscope.operators.classify import train_and_score

    pages = spark.createDataFrame([(str(i), "a title", f"word{i % 3} text") for i in range(12)], "record_id string, title string, text string")
    alike = spark.createDataFrame([(str(i), 1.0) for i in range(6)], "record_id string, label double")
    scores = {r.record_id: r.p for r in train_and_score(pages, alike, folds=3, num_features=16).collect()}
    assert scores == {str(i): 1.0 for i in range(12)}
    mixed = alike.union(spark.createDataFrame([("6", 0.0)], alike.schema))
    assert train_and_score(pages, mixed, folds=3, num_features=16).count() == 12
    assert {r.p for r in train_and_score(pages, alike.limit(0), folds=3, num_features=16).collect()} == {0.5}


def test_pages_with_text_are_read_once(spark, sf0001):
    from jobscope.operators.classify import text_pages
    from jobscope.operators.records import page_text

    records = spark.read.parquet(os.path.join(sf0001, "warc_records.parquet"))
    pages = text_pages(records)
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(script|style)") == 2, "once for the title and once for the body"
    assert {r.record_id for r in pages.collect()} == {r.record_id for r in page_text(records).collect() if r.text}
