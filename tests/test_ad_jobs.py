"""Stored facts and histories of ads, the years they ask for, and checks of the rules that define an ad."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobscope.operators import facts, history, market_sql, rules
from jobscope.plans import ad_jobs, page_jobs
from tests.helpers import assert_same, duck

CASES = {
    "like_for_like_growth": (ad_jobs.like_for_like_growth, market_sql.LIKE_FOR_LIKE_GROWTH),
    "ad_history": (ad_jobs.ad_history, market_sql.AD_HISTORY),
    "job_filter_accuracy": (ad_jobs.job_filter_accuracy, market_sql.JOB_FILTER_ACCURACY),
    "vocabulary_candidates": (ad_jobs.vocabulary_candidates, market_sql.VOCABULARY_CANDIDATES),
}


@pytest.mark.parametrize("name", CASES)
def test_jobs_equal_check_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_rules_without_judged_records_still_give_four_rows(spark):
    columns = "record_id string, is_tech_job boolean, url string, url_path string, tech_job_index boolean, "
    none = spark.createDataFrame([], columns + ", ".join(f"{r} boolean" for r in rules.RULES))
    assert [(r.kept, r.precision_pct, r.recall_pct) for r in rules.rule_accuracy(none).collect()] == [(0, None, None)] * 4


# Sentences made up for the test, with the years that they ask for.
YEARS = {
    "5 years of experience": 5,
    "Experience: 3-5 years": 3,
    "3 – 5 years experience, or 2 years of work experience": 3,
    "10+ years EXPERIENCE and 4 to 12 years' experience": 10,
    "We are 25 years old. Experience is welcome": 0,
    "31 years of experience": 0,
    "1.5 years of experience": 0,
    "1,000 years of experience": 0,
    "v7 years of experience": 0,
    "7 yearsof experience": 0,
    "7 years of experiences": 0,
    "0 years of experience": 0,
    "1 year in a job that is quite long but has some experience": 0,
    "1 year in a job that is long but has an experience": 1,
    "": 0,
    None: 0,
}


def test_years_in_made_up_sentences(spark):
    rows = spark.createDataFrame([(t,) for t in YEARS], "text string").select("text", facts.demanded_years(F.col("text")).alias("years"))
    assert {r.text: r.years for r in rows.collect()} == YEARS


def _years(text: str) -> int:
    """The same rule in plain Python, with explicit distances."""
    words = [m.span() for m in re.finditer(r"(?i)(?<![^\W_])experience(?![^\W_])", text)]
    found = [0]
    for m in re.finditer(r"(?i)(?<![^\W_])(?<![.,])([0-9]+)(?:\s*[-–]\s*[0-9]+|\s+to\s+[0-9]+)?\+?\s*years?(?![^\W_])", text):
        gaps = [text[b : m.start()] for a, b in words if b <= m.start()] + [text[m.end() : a] for a, b in words if a >= m.end()]
        if int(m[1]) <= 30 and any(len(g) <= 40 and ". " not in g for g in gaps):
            found.append(int(m[1]))
    return max(found)


def test_years_that_ads_ask_for(spark, sf001):
    pages = page_jobs.tech_job_pages(spark, sf001).select("text").collect()
    expected = Counter((bool(re.search("[Ee]ntry[- ][Ll]evel", p.text)), _years(p.text)) for p in pages)
    rows = ad_jobs.required_years(spark, sf001).collect()
    assert {(r.entry_level, r.years): r.ads for r in rows} == expected
    assert sum(r.pct for r in rows) == pytest.approx(100 * len({r.entry_level for r in rows}))


def test_facts_agree_with_the_questions_they_answer(spark, sf001):
    rows = ad_jobs.ad_facts(spark, sf001).collect()
    assert len(rows) == page_jobs.tech_job_pages(spark, sf001).count()
    share = page_jobs.entry_level_experience(spark, sf001).first()
    assert (sum(r.entry_level for r in rows), sum(r.require_experience for r in rows)) == (share.entry_level, share.require_experience)
    terms = Counter(q for r in rows for q in r.qualifications)
    assert terms == {r.term: r["count"] for r in page_jobs.qualification_counts(spark, sf001).collect()}
    assert sum(r.mentions_remote for r in rows) == sum(r.remote_pages for r in page_jobs.remote_share(spark, sf001).collect())
    pairs = Counter((a, b) for r in rows for i, a in enumerate(r.terms) for b in r.terms[i + 1 :])
    assert pairs == {(r.term_a, r.term_b): r.pages for r in page_jobs.skill_pairs(spark, sf001).collect()}


def test_rerun_replaces_only_the_given_crawls(spark, sf001, tmp_path):
    everything = ad_jobs.ad_facts(spark, sf001, out_root=f"{tmp_path}/facts")
    before = Counter(map(str, everything.collect()))
    crawl = everything.agg(F.min("crawl")).first()[0]
    assert Counter(map(str, ad_jobs.ad_facts(spark, sf001, [crawl], f"{tmp_path}/facts").collect())) == before
    assert {r.crawl for r in ad_jobs.ad_facts(spark, sf001, [crawl], f"{tmp_path}/one").select("crawl").collect()} == {crawl}


def test_history_grows_by_crawls_in_any_order(spark, sf001, tmp_path):
    whole = Counter(map(str, ad_jobs.ad_history(spark, sf001).collect()))
    crawls = sorted(r.crawl for r in spark.read.parquet(f"{sf001}/url_index.parquet").select("crawl").distinct().collect())
    ad_jobs.ad_history(spark, sf001, crawls[2:], f"{tmp_path}/history")
    ad_jobs.ad_history(spark, sf001, crawls[1:2], f"{tmp_path}/history")
    assert Counter(map(str, ad_jobs.ad_history(spark, sf001, crawls[:1], f"{tmp_path}/history").collect())) == whole


def test_content_that_returns_is_a_new_version(spark):
    seen = [("u", 1, "a", 5), ("u", 2, "a", 6), ("u", 2, "a", 6), ("u", 3, None, 7), ("u", 4, None, 8), ("u", 5, "a", 9), ("v", 1, None, 1)]
    ads = spark.createDataFrame(seen, "url string, t int, content_digest string, warc_record_offset int")
    ads = ads.withColumns({"fetch_time": F.timestamp_seconds("t"), "warc_filename": F.lit("f")})
    rows = history.versions(history.sightings(ads)).orderBy("url", "version").collect()
    seconds = lambda t: t and t.second
    assert [(r.url, r.version, r.content_digest, seconds(r.valid_from), seconds(r.valid_to), seconds(r.last_seen), r.warc_record_offset) for r in rows] == [
        ("u", 1, "a", 1, 3, 2, 5), ("u", 2, None, 3, 5, 4, 7), ("u", 3, "a", 5, None, 5, 9), ("v", 1, None, 1, None, 1, 1)]
