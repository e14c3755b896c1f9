"""Remaining operators against brute-force versions computed in plain Python."""

from __future__ import annotations

import collections

import pytest

from jobscope.operators import approx, market, records
from jobscope.plans import index_jobs, market_jobs, page_jobs
from jobscope.plans.data import load_records


def test_quarter_end_spikes_match_plain_python(spark, sf001):
    ads = market_jobs.tech_job_index(spark, sf001)
    days = {r.fetch_date: r["count"] for r in market.daily_postings(ads).collect()}
    per_q = collections.defaultdict(lambda: [0, 0, 0, 0])
    for d, c in days.items():
        q = per_q[(d.year, (d.month - 1) // 3 + 1)]
        if (d.month - 1) % 3 == 2:
            q[0] += c
            q[1] += 1
        else:
            q[2] += c
            q[3] += 1
    want = {}
    for k, (la, ld, fa, fd) in per_q.items():
        last = la / ld if ld else None
        first = fa / fd if fd else None
        want[k] = None if last is None or first is None else last / first
    ratios = sorted((v for v in want.values() if v is not None), reverse=True)
    for r in market.quarter_end_spikes(ads).collect():
        w = want[(r.fetch_year, r.fetch_quarter)]
        assert (r.ratio is None) == (w is None)
        if w is not None:
            assert r.ratio == pytest.approx(w)
            assert r.is_spike == (w > 1.5)
            assert r.spike_rank == 1 + sum(1 for x in ratios if x > w + 1e-12)


def test_record_quality_matches_plain_python(spark, sf001):
    rows = load_records(spark, sf001).collect()
    want = {}
    for r in rows:
        names = {h["name"].lower(): h["value"] for h in r.record_headers}
        if names.get("warc-type", "").lower() != "response":
            continue
        http = {h["name"].lower(): h["value"] for h in (r.http_headers or [])}
        if r.http_status_line is None or r.payload is None:
            want[r.record_id] = "unreadable"
        elif "warc-truncated" in names or (http.get("content-length", "").strip().isdigit()
                                           and len(r.payload) < int(http["content-length"])):
            want[r.record_id] = "truncated"
        else:
            want[r.record_id] = None
    got = {r.record_id: r.error for r in records.record_quality_check(load_records(spark, sf001)).collect()}
    assert got == want
    assert any(v == "truncated" for v in got.values())


def test_fetch_coverage_matches_plain_python(spark, sf001):
    ads = market_jobs.tech_job_index(spark, sf001).collect()
    index = index_jobs.index_scan(spark, sf001)
    recs = records.quality_columns(load_records(spark, sf001)).collect()
    pages = {(r.warc_filename, r.warc_record_offset): r.error for r in recs}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for a in ads:
        w = want[a.crawl]
        w[0] += 1
        key = (a.warc_filename, a.warc_record_offset)
        if key in pages:
            w[1] += 1
            w[2] += pages[key] is not None
    got = {r.crawl: r for r in page_jobs.fetch_coverage(spark, sf001).collect()}
    for crawl, (n, with_page, damaged) in want.items():
        assert (got[crawl].ads, got[crawl].ads_with_page, got[crawl].ads_damaged) == (n, with_page, damaged)
    assert sum(r.captures for r in got.values()) == index.count()


def test_poster_volume_quantiles_are_within_rank_bound(spark, sf001):
    ads = market_jobs.tech_job_index(spark, sf001)
    per = collections.defaultdict(list)
    for r in ads.groupBy("crawl", "url_host_2nd_last_part").count().collect():
        per[r.crawl].append(r["count"])
    for r in approx.approx_poster_volume_quantiles(ads).collect():
        vals = sorted(per[r.crawl])
        n = len(vals)
        assert r.max_ads == vals[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            exact = max(0, min(n - 1, int(-(-q * n // 1)) - 1))
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1
