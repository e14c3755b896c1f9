"""Remote work, pay, technologies, turnover and lifetimes against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import re
import statistics

import pytest
from pyspark.sql import functions as F

from jobscope.operators import content, groups, market, skills
from jobscope.plans import market_jobs, page_jobs
from jobscope.plans.data import load_index, load_pay_ads, load_records
from jobscope.vocab import TECH_TERMS


@pytest.fixture(scope="module")
def pages(spark, sf0001):
    return page_jobs.tech_job_pages(spark, sf0001).collect()


def test_remote_share(spark, sf0001, pages):
    want = collections.Counter()
    for p in pages:
        found = re.search(r"(?<![^\W_])(remote|remotely|work from home)(?![^\W_])", p.text, re.I)
        want[p.fetch_time.year, p.fetch_time.month, bool(found)] += 1
    rows = page_jobs.remote_share(spark, sf0001).collect()
    assert sum(r.pages for r in rows) == len(pages)
    for r in rows:
        named = want[r.fetch_year, r.fetch_month, True]
        assert (r.remote_pages, r.pages) == (named, named + want[r.fetch_year, r.fetch_month, False])
        assert r.pct == pytest.approx(100 * named / r.pages)


def _terms(text):
    return sorted(set(re.findall(r"(?:[^\W_]|#)+", text.lower())) & set(TECH_TERMS))


def test_skill_pairs(spark, sf0001, pages):
    single, pairs = collections.Counter(), collections.Counter()
    for p in pages:
        single.update(_terms(p.text))
        pairs.update(itertools.combinations(_terms(p.text), 2))
    rows = page_jobs.skill_pairs(spark, sf0001).collect()
    assert {(r.term_a, r.term_b): r.pages for r in rows} == dict(pairs)
    for r in rows:
        assert r.lift == pytest.approx(r.pages * len(pages) / (single[r.term_a] * single[r.term_b]))


def test_rising_skills(spark, sf0001, pages):
    last = max(p.fetch_time.date() for p in pages)
    totals, named = collections.Counter(), collections.Counter()
    for p in pages:
        period = (last - p.fetch_time.date()).days // 365
        totals[period] += 1
        named.update((t, period) for t in _terms(p.text))
    rows = page_jobs.rising_skills(spark, sf0001).collect()
    assert {r.term for r in rows} == {t for t, period in named if period < 2}
    for r in rows:
        assert (r.recent_pages, r.earlier_pages) == (named[r.term, 0], named[r.term, 1])
        assert r.change == pytest.approx(r.recent_pages / totals[0] - r.earlier_pages / totals[1])


PAY = r"(?<!\w)(?:salary|wage|pay|compensation)(?!\w)"


def _near_pay(text, at, end):
    """Whether a pay word stands within 40 characters of text[at:end], in the same sentence."""
    for m in re.finditer(PAY, text, re.I):
        between = text[m.end() : at] if m.end() <= at else text[end : m.start()] if m.start() >= end else None
        if between is not None and len(between) <= 40 and ". " not in between:
            return True
    return False


def test_salaries(spark, sf0001):
    ads, records = load_pay_ads(spark, sf0001), load_records(spark, sf0001, "pay_records")
    keyed = content.tech_job_pages(ads.withColumn("url", F.concat_ws("\n", "url_path", "url")), records).collect()
    stated, salaries = collections.Counter(), collections.defaultdict(list)
    for p in keyed:
        path, url = p.url.split("\n")
        amounts = [m for m in re.finditer(r"[$£€]\s*[0-9]", p.text) if _near_pay(p.text, m.start(), m.end())]
        low = url.lower()
        langs = ["all"] + [x for x in ("java", "python", "scala", "matlab", "sql") if x in low and not (x == "java" and "javascript" in low)]
        for lang in langs:
            stated[p.fetch_time.year, p.fetch_time.month, lang, bool(amounts)] += 1
        values = []
        for m in amounts:
            number = re.match(r"([0-9]+(?:,[0-9]+)*)(?:\.[0-9]+)?([kK]?)", p.text[m.end() - 1 :])
            values.append(int(number[1].replace(",", "")) * (1000 if number[2] else 1) if m[0][0] == "$" else 0)
        yearly = [v for v in values if 10_000 <= v <= 1_000_000]
        if yearly:
            for term in set(re.split(r"[/_%\-?=()&+.]", path.lower())) & set(TECH_TERMS):
                salaries[term].append((min(yearly) + max(yearly)) / 2)
    got = {(r.fetch_year, r.fetch_month, r.language): (r.with_salary, r.pages) for r in page_jobs.salary_mentions(spark, sf0001).collect()}
    assert got == {k[:3]: (stated[*k[:3], True], stated[*k[:3], True] + stated[*k[:3], False]) for k in stated}
    got = {r.term: (r.ads, r.median_salary) for r in page_jobs.salary_by_skill(spark, sf0001).collect()}
    assert len(got) > 5 and got == {t: (len(v), statistics.median(v)) for t, v in salaries.items()}


def test_pay_near_a_pay_word_only(spark):
    # Sentences made up for the test.
    texts = {"Pay: $85.5k": 85_000.0, "$90,000 - $110,000 salary": 100_000.0, "Competitive salary": None,
             "Salary is good. $99,000 in funding": None, "$20 pay": None, "payment $50,000": None, "": None}
    rows = spark.createDataFrame(list(texts.items()), "text string, want double")
    for r in rows.withColumn("got", skills.yearly_salary(F.col("text"))).collect():
        assert r.got == r.want, r.text


def test_poster_churn(spark, odd_dir):
    seen = collections.defaultdict(set)
    for r in market_jobs.tech_job_index(spark, odd_dir).select("crawl", market.POSTER).distinct().collect():
        seen[r.crawl].add(r[1])
    crawls = sorted(r.crawl for r in load_index(spark, odd_dir).select("crawl").distinct().collect())
    want = {(a, b): (len(seen[a]), len(seen[a] - seen[b])) for a, b in zip(crawls, crawls[1:]) if seen[a]}
    got = {(r.crawl, r.next_crawl): (r.posters, r.gone) for r in market_jobs.poster_churn(spark, odd_dir).collect()}
    assert got == want


def test_long_chains_of_ads_are_one_group(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(f"u{(i + d) * 7919 % 1001:04}", f"d{i}", day + dt.timedelta(hours=12 * i), "p") for i in range(1000) for d in (0, 1)]
    rows += [("x", None, day, None), ("y", None, day, "q")]
    ads = spark.createDataFrame(rows, f"url string, content_digest string, fetch_time timestamp, {market.POSTER} string")
    got = {r.group_id: (r.captures, r.days) for r in groups.ad_lifetime(ads).collect()}
    assert got == {"u0000": (2000, 499.5), "x": (1, 0.0), "y": (1, 0.0)}
    assert {(r.group_id, r.group_urls, r.group_posters) for r in groups.syndicated_ad_groups(ads).collect()} == {
        ("u0000", 1001, 1), ("x", 1, 0), ("y", 1, 1)}


def test_rising_skills_read_each_page_once(spark, sf0001):
    plan = page_jobs.rising_skills(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect(") == 1
