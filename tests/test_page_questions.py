"""Questions about the pages behind ads, against plain Python over the same tables."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from jobscope.plans import index_jobs, page_jobs, reports
from jobscope.vocab import QUALIFICATION_TERMS, TECH_TERMS

RULE = {"subset": "warc", "content_languages": "eng", "url_host_tld": "com", "fetch_status": 200, "content_mime_type": "text/html"}


def _is_ad(row):
    path = row["url_path"]
    tokens = set(re.split(r"[/_%\-?=()&+.]", path.lower()))
    return all(row[k] == v for k, v in RULE.items()) and ("job" in path or "career" in path) and bool(tokens & set(TECH_TERMS))


def _joined(lines):
    found = {}
    for h in lines or []:
        found.setdefault(h["name"].lower(), []).append(h["value"])
    return {n: ", ".join(v) for n, v in found.items()}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """The ads, the response records by pointer, and html and text by record_id."""
    index = pq.read_table(f"{sf001}/url_index.parquet").to_pylist()
    records = pq.read_table(f"{sf001}/warc_records.parquet").to_pylist()
    responses = {(r["warc_filename"], r["warc_record_offset"]): r for r in records if _joined(r["record_headers"])["warc-type"] == "response"}
    html = {r.record_id: r.html for r in page_jobs.payload_html(spark, sf001).collect()}
    text = {r.record_id: (r.title, r.text) for r in page_jobs.page_text(spark, sf001).collect()}
    return index, [r for r in index if _is_ad(r)], records, responses, html, text


@pytest.fixture(scope="module")
def with_page(tables):
    """Each ad with its record's id and headers."""
    _, ads, _, responses, _, _ = tables
    found = [(a, responses[p]) for a in ads if (p := (a["warc_filename"], a["warc_record_offset"])) in responses]
    assert len(found) > 400
    return found


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _utc(value):
    return value.replace(tzinfo=None)


def test_pages_behind_ads(spark, sf001, tables, with_page):
    text = tables[5]
    expected = Counter((a["url"], _utc(a["fetch_time"]), r["record_id"], *text[r["record_id"]]) for a, r in with_page)
    assert _rows(page_jobs.tech_job_pages(spark, sf001)) == expected
    fetched = Counter((a["url"], _utc(a["fetch_time"]), r["record_id"], r["payload"]) for a, r in with_page)
    found = page_jobs.warc_fetch(spark, sf001).collect()
    assert Counter((r.url, r.fetch_time, r.record_id, r.payload and bytes(r.payload)) for r in found) == fetched


def test_coverage_of_the_index_by_records(spark, sf001, tables, with_page):
    index, ads, *_ = tables
    damaged = {r.record_id for r in page_jobs.record_quality_check(spark, sf001).where("error IS NOT NULL").collect()}
    counts = [Counter(r["crawl"] for r in index), Counter(r["crawl"] for r in ads), Counter(a["crawl"] for a, _ in with_page),
              Counter(a["crawl"] for a, r in with_page if r["record_id"] in damaged)]
    assert [tuple(r) for r in page_jobs.fetch_coverage(spark, sf001).collect()] == [(c, *(n[c] for n in counts)) for c in sorted(counts[0])]


def test_entry_level_ads_that_ask_for_experience(spark, sf001, tables, with_page):
    text, entry, experienced = tables[5], Counter(), Counter()
    for ad, record in with_page:
        page = text[record["record_id"]][1]
        if re.search("[Ee]ntry[- ][Ll]evel", page):
            entry[ad["crawl"]] += 1
            experienced[ad["crawl"]] += bool(re.search("[Ee]xperience", page)) and not re.search("[Nn]o [Ee]xperience", page)
    total = page_jobs.entry_level_experience(spark, sf001).first()
    assert (total.entry_level, total.require_experience) == (entry.total(), experienced.total())
    assert total.pct == pytest.approx(100 * experienced.total() / entry.total())
    found = {r.crawl: (r.entry_level, r.require_experience) for r in reports.entry_level_report(spark, sf001).collect()}
    assert found == {a["crawl"]: (entry[a["crawl"]], experienced[a["crawl"]]) for a, _ in with_page}


def test_qualifications(spark, sf001, tables, with_page):
    html, counts = tables[4], Counter()
    for _, record in with_page:
        lines = html[record["record_id"]].split("\n")
        first = next((i for i, line in enumerate(lines) if re.search("[Qq]ualification", line)), len(lines))
        for line in lines[first : first + 20]:
            pieces = re.split(r"<.*?>|[-:; ]|[(].*?[)]", line.lower())
            counts.update(p for p in (re.sub("[^a-z0-9_]", "", x) for x in pieces) if p in QUALIFICATION_TERMS)
    expected = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in page_jobs.qualification_counts(spark, sf001).collect()] == expected and expected
    assert [tuple(r) for r in reports.qualification_report(spark, sf001).collect()] == expected


def test_words_by_day_and_tech_terms(spark, sf001, tables, with_page):
    text, daily = tables[5], Counter()
    for _, record in with_page:
        day = dt.date.fromisoformat(_joined(record["record_headers"])["warc-date"][:10])
        daily.update((day, w) for w in text[record["record_id"]][1].split(" ") if w)
    words, trend = Counter(), Counter()
    for (day, word), n in daily.items():
        words[word] += n
        trend[day] += n * word.lower().startswith(tuple(TECH_TERMS))
    expected = [(d, n) for d, n in sorted(trend.items()) if n]
    assert {r.word: r["count"] for r in page_jobs.word_count(spark, sf001).collect()} == words
    for query in (page_jobs.word_count_by_date, reports.daily_word_counts):
        assert {(r.date, r.word): r["count"] for r in query(spark, sf001).collect()} == daily
    for query in (page_jobs.tech_term_trend, reports.tech_term_trend_report):
        assert [tuple(r) for r in query(spark, sf001).collect()] == expected


def test_words_under_job_folders(spark, sf001, tables):
    index, _, _, responses, _, text = tables
    words = Counter()
    for row in index:
        record = responses.get((row["warc_filename"], row["warc_record_offset"]))
        if record and row["subset"] == "warc" and row["content_languages"] == "eng" and re.search("/(jobs?|careers?)/", row["url_path"]):
            words.update(w for w in text[record["record_id"]][1].split(" ") if w)
    assert {r.word: r["count"] for r in reports.job_segment_word_count(spark, sf001).collect()} == words


def test_fields_of_records(spark, sf001, tables):
    expected, lines = {}, {}
    for r in tables[2]:
        warc, http = _joined(r["record_headers"]), _joined(r["http_headers"])
        kind = warc["warc-type"].lower()
        status = re.match(r"\S+\s+(\d+)", r["http_status_line"] or "") if kind == "response" else None
        mime = http.get("content-type", "").split(";")[0].strip().lower() or None
        time = dt.datetime.fromisoformat(warc["warc-date"]).replace(tzinfo=None)
        expected[r["record_id"]] = (kind, warc.get("warc-target-uri"), time, status and int(status[1]), mime, warc)
        lines[r["record_id"]] = (r["http_status_line"], http, http.get("content-type"))
    fields = page_jobs.record_fields(spark, sf001).collect()
    assert {r.record_id: (r.warc_type, r.url, r.warc_date, r.status, r.mime, r.record_headers) for r in fields} == expected
    assert {r.record_id: r.header for r in fields} == {i: x[-1].get("warc-payload-digest") for i, x in expected.items()}
    assert {r.record_id: (r.http_status_line, r.http_headers, r.header) for r in page_jobs.http_fields(spark, sf001).collect()} == lines
    for row in page_jobs.record_json(spark, sf001).collect():
        found, (kind, url, _, status, mime, warc) = json.loads(row.json), expected[row.record_id]
        assert [found[k] for k in ("warc_type", "url", "status", "mime", "record_headers")] == [kind, url, status, mime, warc]
        assert [found[k] for k in ("http_status_line", "http_headers")] == list(lines[row.record_id][:2])


def test_archive_pointer_lines(spark, sf001, tables):
    def line(a):
        fields = [a["url_surtkey"], f"{a['fetch_time']:%Y%m%d%H%M%S}", a["url"], a["content_mime_type"], a["fetch_status"], a["content_digest"],
                  a["fetch_redirect"], "-", a["warc_record_length"], a["warc_record_offset"], a["warc_filename"]]
        return " ".join("-" if f is None else str(f) for f in fields)

    assert Counter(r.line for r in page_jobs.cdx_lines(spark, sf001).collect()) == Counter(map(line, tables[1]))


def test_first_rows_of_each_shard(spark, sf001):
    shards = {}
    for row in index_jobs.shard_scan(spark, sf001).collect():
        shards.setdefault(row.crawl, []).append((row.url, row.fetch_time))
    found = {}
    for row in index_jobs.shard_sample(spark, sf001, n=7).collect():
        found.setdefault(row.crawl, []).append((row.url, row.fetch_time))
    assert {c: sorted(rows) for c, rows in found.items()} == {c: sorted(rows)[:7] for c, rows in shards.items()}
