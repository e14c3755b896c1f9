"""Archive files: reading them in parts, after damage, by single records, and the jobs on top."""

import base64
import datetime as dt
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from jobscope.operators import records as record_views
from jobscope.operators.selection import tech_job_index
from jobscope.plans import archive_jobs, page_jobs
from jobscope.plans.data import load_index, load_records
from jobscope.schemas import RECORD_SCHEMA
from jobscope.sources import members as M
from jobscope.sources.warc import SHARED_BYTES, _fetched, _shared, fetch_records, read_archives, read_warc, write_archives


def _record(number: int, kind: str = "response", body: bytes = b"", http: str = "", more: str = "") -> bytes:
    """A made-up archive record; its status line is missing if http is None."""
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-target-uri: http://a.com/jobs/{number}\r\n{more}WARC-Record-ID: <{number}>\r\n\r\n"
    start = "" if http is None else "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + http + "\r\n"
    return (head + start).encode() + body + b"\r\n\r\n"


def _source(data: bytes, request: int = M.REQUEST) -> M.ByteSource:
    return M.ByteSource(lambda size, at: data[at : at + size], len(data), request)


@pytest.fixture(scope="module")
def damaged():
    """A made-up file with a member cut off in the middle, noise between members, and a changed byte."""
    bodies = [b"".join(hashlib.sha256(b"%d %d" % (i, j)).digest() for j in range(20 + i)) for i in range(12)]
    parts = [gzip.compress(_record(i, body=b)) for i, b in enumerate(bodies)]
    parts[3] = parts[3][: len(parts[3]) // 2]
    parts[5] += b"\x1f\x8b\x08 noise" * 3
    parts[7] = parts[7][:-6] + bytes([parts[7][-6] ^ 1]) + parts[7][-5:]
    parts[11] = parts[11][:-20]
    return b"".join(parts), bodies


def test_reading_goes_on_after_damage(damaged):
    data, bodies = damaged
    rows = [M.record_row(m, "f") for m in M.members(_source(data))]
    assert [r.get("record_id") for r in rows] == [f"<{i}>" for i in range(6)] + [None] + [f"<{i}>" for i in range(6, 12)]
    assert [r["error"] for r in rows] == [None] * 3 + ["truncated"] + [None] * 2 + ["unreadable", None, "truncated"] + [None] * 3 + ["truncated"]
    for row in rows:
        if row["error"] is None:
            assert row["payload"] == bodies[int(row["record_id"][1:-1])]
        elif row.get("record_id"):
            assert row["payload"] and bodies[int(row["record_id"][1:-1])].startswith(row["payload"][:100])
    assert sum(r["warc_record_length"] for r in rows) == len(data)


@pytest.mark.parametrize("request_size", [700, M.REQUEST])
def test_parts_of_any_size_give_each_record_once(damaged, request_size):
    data, _ = damaged
    whole = list(M.members(_source(data)))
    for split in (1, 97, 500, 1777, len(data) - 1):
        parts = range(0, len(data), split) if split > 1 else range(0, len(data), 61)
        ends = [*parts[1:], len(data)]
        assert [m for a, b in zip(parts, ends) for m in M.members(_source(data, request_size), a, b)] == whole


def test_records_of_an_uncompressed_file_are_framed_by_their_length():
    bodies = [b"x" * 9000, b"WARC/1.0\r\n\r\nwithin", b""]
    http = len("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n")
    records = [_record(i, body=b, more=f"Content-Length: {len(b) + http}\r\n") for i, b in enumerate(bodies)]
    found = [M.record_row(m, "f") for m in M.members(_source(b"".join(records)))]
    assert [(r["payload"], r["error"]) for r in found] == [(b, None) for b in bodies]
    cut = [M.record_row(m, "f") for m in M.members(_source(b"".join(records)[:9000]))]
    assert [r["error"] for r in cut] == ["truncated"]
    assert list(M.members(_source(b"".join(records)), start=10)) == []


def test_errors_follow_from_headers_and_length():
    cases = {
        "Content-Length: 3\r\n": None,
        "Content-Length: 4\r\n": "truncated",
        "content-length: many\r\n": None,
        "Content-Length: 4\r\ncontent-length: 4\r\n": None,
    }
    for http, error in cases.items():
        assert M.record_row(M.Member(0, 1, _record(1, body=b"abc", http=http), True), "f")["error"] == error
    assert M.record_row(M.Member(0, 1, _record(1, more="warc-TRUNCATED: length\r\n"), True), "f")["error"] == "truncated"
    bare = M.record_row(M.Member(0, 1, _record(1, http=None), True), "f")
    assert (bare["error"], bare["http_status_line"], bare["http_headers"], bare["payload"]) == ("truncated", None, [], b"")
    assert M.record_row(M.Member(0, 1, _record(1, kind="metadata", http=None, body=b"a: b"), True), "f")["error"] is None


def test_header_lines_with_broken_characters_and_odd_colons():
    # Made up: cut-off characters before a colon, a line end and the end; a line without a colon.
    head = b"a\xe2\x82: caf\xc3\xa9 \r\nno colon\r\n: b\xf0\x9f\r\nc::\xff\xc3"
    assert M.header_lines(head) == [("a\ufffd", "caf\u00e9"), ("", "b\ufffd"), ("c", ":\ufffd\ufffd")]


def test_short_records_are_not_read_far_beyond_their_end():
    data, asked = b"".join(gzip.compress(_record(i, body=os.urandom(400))) for i in range(500)), []

    class Noted(M.ByteSource):
        def bytes(self, offset, length):
            asked.append(len(found := super().bytes(offset, length)))
            return found

    assert len(list(M.members(Noted(lambda size, at: data[at : at + size], len(data))))) == 500
    assert sum(asked) < 500 * 10_000


def test_only_pointed_ranges_are_read():
    """Made up: a file that notes what is asked of it."""
    parts = [gzip.compress(_record(i, body=os.urandom(40_000))) for i in range(10)]
    starts = [sum(map(len, parts[:i])) for i in range(11)]
    data, asked = b"".join(parts), []

    class Noted:
        size = staticmethod(lambda: len(data))

        def read_at(self, size, at):
            asked.append((at, at + size))
            return data[at : at + size]

    wanted = [1, 2, 2, 9]
    spots = [(starts[i], len(parts[i])) for i in wanted] + [(starts[9] + 5, 100), (len(data) + 50, 100)]
    rows = list(_fetched(Noted(), spots, "f"))
    assert [r.get("record_id") for r in rows] == ["<1>", "<2>", "<2>", "<9>", None, None]
    assert [r["error"] for r in rows] == [None] * 4 + ["missing"] * 2
    assert asked == [(starts[1], starts[3]), (starts[9], len(data))]
    assert [s.pointers for s in M.joined_ranges([(0, 10), (12, 10), (30, 10)], gap=2, most=100)] == [[0, 1], [2]]
    assert [s.pointers for s in M.joined_ranges([(0, 10), (10, 10), (20, 10)], gap=0, most=20)] == [[0, 1], [2]]


def test_small_files_share_a_task_and_parts_of_large_ones_do_not():
    spans = [("a", 0, 3), ("b", 0, 4), ("c", 0, 10), ("c", 10, 20), ("c", 20, 22), ("d", 0, 6), ("e", 0, 9)]
    assert list(_shared(spans, 8)) == [spans[:2], spans[2:3], spans[3:4], spans[4:6], spans[6:]]
    assert list(_shared([], 8)) == []


# ------------------------------------------------------------------ over the stored records


@pytest.fixture(scope="module")
def archive(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    return root, write_archives(load_records(spark, sf0001), root)


def _pointed(rows, places):
    """Index rows with the places of the written files; those without a record point into the middle of one."""
    at = places.select("warc_filename", F.col("source_offset").alias("warc_record_offset"), F.struct("warc_record_offset", "warc_record_length").alias("at"))
    joined = rows.join(at, ["warc_filename", "warc_record_offset"], "left")
    return joined.withColumns({"warc_record_offset": F.coalesce("at.warc_record_offset", F.lit(7)), "warc_record_length": F.coalesce("at.warc_record_length", F.lit(50))}).drop("at")


def _equal(left, right):
    left, right = left.collect(), right.collect()
    assert sorted(left, key=repr) == sorted(right, key=repr) and left


def test_written_records_read_back_as_stored(spark, archive, sf0001):
    root, places = archive
    stored = load_records(spark, sf0001)
    no_status = F.col("http_status_line").isNull()
    expected = stored.withColumns(
        {
            "http_headers": F.when(no_status | F.col("http_headers").isNull(), F.array()).otherwise(F.col("http_headers")),
            "payload": F.coalesce("payload", F.lit(b"")),
        }
    )
    names = [c for c in RECORD_SCHEMA.names if c not in ("warc_record_offset", "warc_record_length")]
    found = read_archives(spark, root, split_bytes=10_000)
    own = F.slice("record_headers", 1, F.size("record_headers") - 1).alias("record_headers")
    _equal(found.withColumn("record_headers", own).select(names), expected.select(names))
    _equal(found.select("record_id", "warc_record_offset", "warc_record_length"), places.select("record_id", "warc_record_offset", "warc_record_length"))
    assert found.select(F.element_at("record_headers", -1)["value"] == F.col("record_id")).distinct().collect() == [(True,)]


def test_many_small_files_are_read_by_few_tasks(spark, archive):
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(archive[0]) for f in names]
    assert len(sizes) > 10
    assert read_archives(spark, archive[0], ["record_id"]).rdd.getNumPartitions() <= 2 * sum(sizes) // SHARED_BYTES + 1


def test_scan_gives_fields_maps_and_errors(spark, archive, sf0001):
    scanned = read_warc(spark, archive[0])
    fields = page_jobs.record_fields(spark, sf0001).where("warc_type = 'response'")
    _equal(scanned.select("record_id", "url", "warc_date", "status"), fields.select("record_id", "url", "warc_date", "status"))
    quality = page_jobs.record_quality_check(spark, sf0001).select("record_id", F.col("error").isNotNull())
    _equal(scanned.select("record_id", F.col("error").isNotNull()), quality)
    assert read_warc(spark, archive[0], types=["request"]).where("url IS NULL").count() == 0


def test_fetched_records_equal_the_looked_up_ones(spark, archive, sf0001, scratch_dir):
    root, places = archive
    index = load_index(spark, sf0001).where("url_path like '%job%'")
    rows = _pointed(index.union(index.limit(5)), places)
    missing = os.path.join(scratch_dir, "missing")
    found = archive_jobs.archive_fetch(rows, root, missing)
    responses = record_views.response_records(load_records(spark, sf0001))
    key = ["warc_filename", "warc_record_offset"]
    expected = index.union(index.limit(5)).select("url", "fetch_time", *key).join(responses, key)
    _equal(found.select("url", "fetch_time", "record_id", "payload"), expected.select("url", "fetch_time", "record_id", F.coalesce("payload", F.lit(b""))))
    assert found.count() + spark.read.parquet(missing).count() == rows.count()


def test_pointers_that_lead_nowhere(spark, archive):
    name = os.path.relpath(next(os.path.join(d, f[0]) for d, _, f in os.walk(archive[0]) if f), archive[0])
    # Made up: no such file, null parts, a negative place, one behind the end, one within a record.
    rows = [("no-such-file.warc.gz", 0, 10), (None, 0, 10), (name, None, 10), (name, -5, 10), (name, 10**9, 10), (name, 0, None), (name, 3, 500)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, warc_filename string, warc_record_offset long, warc_record_length long")
    found = {r.n: r.error for r in fetch_records(table, archive[0], keep=["n"]).collect()}
    assert found == {n: "missing" for n in range(len(rows))}
    assert fetch_records(table.limit(0), archive[0]).count() == 0
    with pytest.raises(ValueError, match="payload"):
        fetch_records(table, archive[0], keep=["payload"])


def test_index_of_files_leads_back_to_every_response(spark, archive):
    index = archive_jobs.archive_index(spark, archive[0])
    found = archive_jobs.archive_fetch(index, archive[0])
    responses = read_archives(spark, archive[0], types=["response"]).where("warc_type = 'response'")
    _equal(found.select("record_id", "payload"), responses.select("record_id", "payload"))
    digests = {r.record_id: base64.b32encode(hashlib.sha1(r.payload).digest()).decode() for r in found.collect()}
    assert {r.record_id: r.content_digest for r in index.collect()} == digests
    row = index.where("fetch_status = 200").first()
    assert isinstance(row.fetch_time, dt.datetime) and len(row.content_digest) == 32 and row.url.startswith("http")


def test_text_of_archive_files_equals_page_text(spark, archive, sf0001):
    found = archive_jobs.archive_page_text(spark, archive[0]).select("record_id", "title", "body_text", "text")
    _equal(found, page_jobs.page_text(spark, sf0001))


def test_page_store_grows_without_fetching_again(spark, archive, sf0001, scratch_dir):
    root, places = archive
    ads = _pointed(tech_job_index(load_index(spark, sf0001)), places)
    at_once = archive_jobs.job_page_store(ads.union(ads.limit(3)), root)
    crawls = sorted(r.crawl for r in at_once.select("crawl").distinct().collect())
    store, pages = os.path.join(scratch_dir, "store"), page_jobs.tech_job_pages(spark, sf0001)
    archive_jobs.job_page_store(ads, root, store, crawls[:2])
    first = {f: os.stat(f).st_mtime_ns for f in _files(store)}
    later = archive_jobs.job_page_store(ads, root, store)
    _equal(later, at_once)
    _equal(later.select("url", "fetch_time", "record_id", "title", "text"), pages.distinct())
    assert first.items() <= {f: os.stat(f).st_mtime_ns for f in _files(store)}.items()
    # Without the archive files, a further run still finds all it needs in the store.
    again = archive_jobs.job_page_store(ads.join(later.select("url", "fetch_time"), ["url", "fetch_time"], "left_semi"), "/no-such-folder", store)
    _equal(again, at_once)


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
