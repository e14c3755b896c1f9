"""Index-side queries against check SQL on DuckDB, and the job-ad rules on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.operators import market, market_sql, selection
from jobscope.plans import market_jobs
from jobscope.schemas import INDEX_SCHEMA
from tests.helpers import assert_same, duck

CASES = [
    ("tech_job_index", market_jobs.tech_job_index, market_sql.TECH_JOB_ADS),
    ("page_filter", market_jobs.page_filter, market_sql.PAGE_FILTER),
    ("job_path_filter", market_jobs.job_path_filter, market_sql.JOB_PATH_FILTER),
    ("tech_term_filter", market_jobs.tech_term_filter, market_sql.TECH_TERM_FILTER),
    ("job_segment_filter", market_jobs.job_segment_filter, market_sql.JOB_SEGMENT_FILTER),
    ("crawl_filter", market_jobs.crawl_filter, market_sql.CRAWL_FILTER_2023_39),
    ("postings_by_month", market_jobs.postings_by_month, market_sql.POSTINGS_BY_MONTH),
    ("postings_by_quarter", market_jobs.postings_by_quarter, market_sql.POSTINGS_BY_QUARTER),
    ("daily_postings", market_jobs.daily_postings, market_sql.DAILY_POSTINGS),
    ("daily_postings_by_keyword", market_jobs.daily_postings_by_keyword, market_sql.DAILY_POSTINGS_BY_KEYWORD),
    ("language_counts", market_jobs.language_counts, market_sql.LANGUAGE_COUNTS),
    ("language_trend_by_month", market_jobs.language_trend_by_month, market_sql.LANGUAGE_TREND_BY_MONTH),
    ("distinct_posters", market_jobs.distinct_posters, market_sql.DISTINCT_POSTERS),
    ("infrequent_posters", market_jobs.infrequent_posters, market_sql.INFREQUENT_POSTERS),
    ("infrequent_poster_share", market_jobs.infrequent_poster_share, market_sql.INFREQUENT_POSTER_SHARE),
    ("top_posters", market_jobs.top_posters, market_sql.TOP_POSTERS),
    ("top_companies", market_jobs.top_companies, market_sql.TOP_COMPANIES),
    ("top_posters_by_crawl", market_jobs.top_posters_by_crawl, market_sql.TOP_POSTERS_BY_CRAWL),
    ("repeat_capture_report", market_jobs.repeat_capture_report, market_sql.REPEAT_CAPTURE_REPORT),
    ("distinct_ads_by_month", market_jobs.distinct_ads_by_month, market_sql.DISTINCT_ADS_BY_MONTH),
    ("index_sample", market_jobs.index_sample, market_sql.INDEX_SAMPLE),
    ("cdx_projection", market_jobs.cdx_projection, market_sql.CDX_PROJECTION),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,query,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), duck(odd_dir), sql)


def _row(**kw):
    base = {f.name: None for f in INDEX_SCHEMA.fields}
    base.update(subset="warc", content_languages="eng", url_host_tld="com", fetch_status=200,
                content_mime_type="text/html", crawl="CC-MAIN-2023-39",
                fetch_time=dt.datetime(2023, 9, 25, 3, 0, 0), warc_filename="f.warc.gz", warc_record_offset=0)
    base.update(kw)
    return tuple(base[f.name] for f in INDEX_SCHEMA.fields)


def _index(spark, rows):
    return spark.createDataFrame(rows, INDEX_SCHEMA)


@pytest.mark.parametrize("path,kept", [
    ("/Jobs/java", False),            # case-sensitive job test
    ("/job-board/java", True),        # substring, not a folder
    ("/jobs/JAVA-dev", True),         # tokens are lower-cased
    ("/jobs/c%23", True),             # split on % gives the term c
    ("/jobs/asp.net", True),          # net is a term
    ("/jobs/senior%20java", False),   # no percent-decoding: 20java
    ("/jobs/developer", False),       # developer is not a term
    (None, False),
])
def test_tech_job_rule_paths(spark, path, kept):
    df = selection.tech_job_index(_index(spark, [_row(url_path=path)]))
    assert (df.count() == 1) is kept


@pytest.mark.parametrize("langs", ["eng,fra", None, "ENG"])
def test_language_must_equal_eng(spark, langs):
    df = selection.tech_job_index(_index(spark, [_row(url_path="/jobs/java", content_languages=langs)]))
    assert df.count() == 0


def test_language_counts_one_row_of_zeros_on_empty_input(spark):
    out = market.language_counts(_index(spark, [])).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0, 0, 0)]


def test_java_excludes_javascript_and_scala_matches_escalation(spark):
    rows = [_row(url="https://x.com/jobs/java-javascript"), _row(url="https://x.com/jobs/escalation-mysql")]
    r = market.language_counts(_index(spark, rows)).first()
    assert (r.java, r.scala, r.sql) == (0, 1, 1)


def test_infrequent_share_counts_null_poster_as_infrequent(spark):
    rows = ([_row(url_host_2nd_last_part="a")] * 3 + [_row(url_host_2nd_last_part="b")] * 4
            + [_row(url_host_2nd_last_part=None)] * 5)
    r = market.infrequent_poster_share(_index(spark, rows)).first()
    assert r.pct_infrequent == pytest.approx(200.0 / 3)


@pytest.mark.parametrize("bad", [0, -1, "x", 2.5, None, True])
def test_bad_max_post_raises(bad):
    with pytest.raises(ValueError):
        market.check_max_post(bad)


@pytest.mark.parametrize("crawl,subset", [("CC-MAIN-2021-2", "warc"), ("2021-21", "warc"), ("CC-MAIN-2021-21", "wet")])
def test_crawl_filter_rejects_unknown_values(spark, crawl, subset):
    with pytest.raises(ValueError):
        selection.crawl_filter(_index(spark, []), crawl, subset)


def test_top_companies_breaks_ties_by_name(spark):
    rows = [_row(url_host_2nd_last_part=p) for p in ["b", "b", "a", "a", "c", None, None, None]]
    out = [tuple(r) for r in market.top_companies(_index(spark, rows), k=2).collect()]
    assert out == [("a", 2), ("b", 2)]


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    ads = market_jobs.tech_job_index(spark, sf001)
    a = sorted(map(tuple, market.daily_postings(ads).collect()))
    b = sorted(map(tuple, market.daily_postings(ads.repartition(3, "url")).collect()))
    assert a == b
    total = market.postings_by_month(ads).agg(F.sum("count")).first()[0]
    assert total == ads.count()


def test_posting_trend_matches_least_squares(spark, sf001):
    import numpy as np

    days = market.daily_postings(market_jobs.tech_job_index(spark, sf001)).collect()
    d = np.array([r.fetch_date.toordinal() for r in days], dtype=float)
    c = np.array([r["count"] for r in days], dtype=float)
    out = {r.window_days: r for r in market.posting_trend(market_jobs.tech_job_index(spark, sf001)).collect()}
    for w in (365, 30):
        m = d > d.max() - w
        assert out[w].days == int(m.sum())
        if m.sum() >= 2:
            slope = np.polyfit(d[m], c[m], 1)[0]
            assert out[w].slope == pytest.approx(slope, rel=1e-9, abs=1e-12)
