"""Page text rules on built rows, and page text of stored records against an independent model."""

from __future__ import annotations

import html as pyhtml
import re

import pytest
from pyspark.sql import functions as F

from jobscope.functions import html as H
from jobscope.functions import records as R
from jobscope.operators import content, records
from jobscope.plans.data import load_records


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


def test_title_and_body_text(spark):
    page = ("<html><head><title>A &amp;amp; B</title></head><BODY class=x>Hi &#38;lt; &lt;b&gt; &#x41;"
            "&amp x&nbsp;y &copy; <script>var a='</p>';</script><!-- c --> <p>end</p></body><p>after")
    assert _one(spark, H.page_title(F.col("v")), page) == "A &amp; B"
    assert _one(spark, H.page_body_text(F.col("v")), page) == "Hi &lt; <b> A& x y &copy; end"


def test_body_without_end_tag_runs_to_the_end(spark):
    assert _one(spark, H.page_body_text(F.col("v")), "<body><p>one</p>\n<p>two") == "one two"
    assert _one(spark, H.page_body_text(F.col("v")), "<p>no body</p>") == ""


def test_text_joins_title_and_body_with_one_space(spark):
    df = spark.createDataFrame([("Dev", "Apply now"), ("", "x"), ("t", "")], "t string, b string")
    assert [r[0] for r in df.select(H.join_text(F.col("t"), F.col("b"))).collect()] == ["Dev Apply now", "x", "t"]


def test_first_element(spark):
    page = "<HTML><Body id=1>a<table>t</table></BODY><body>b</body>"
    assert _one(spark, H.first_element(F.col("v"), "body"), page) == "<Body id=1>a<table>t</table></BODY>"
    assert _one(spark, H.first_element(F.col("v"), "table"), page) == "<table>t</table>"
    assert _one(spark, H.first_element(F.col("v"), "div"), page) is None
    assert _one(spark, H.first_element(F.col("v"), "p"), "<p>open") == "<p>open"


@pytest.mark.parametrize("raw", [b"caf\xc3\xa9", b"caf\xe9 x", b"\xe2\x82", b"a\xff\xfeb", b"\xed\xa0\x80", b""])
def test_utf8_decoding_replaces_each_bad_sequence(spark, raw):
    got = _one(spark, R.decode_payload(F.col("v"), F.lit("utf-8")), raw, "v binary")
    assert got == raw.decode("utf-8", "replace")


def test_windows_1252_and_latin1(spark):
    raw = bytes(range(0x80, 0x100))
    assert _one(spark, R.decode_payload(F.col("v"), F.lit("windows-1252")), raw, "v binary") == raw.decode(
        "cp1252", "replace")
    assert _one(spark, R.decode_payload(F.col("v"), F.lit("iso-8859-1")), raw, "v binary") == raw.decode("latin-1")


def test_declared_charset(spark):
    df = spark.createDataFrame([("text/html; Charset=\"Windows-1252\"",), ("text/html",), (None,)], "v string")
    assert [r[0] for r in df.select(R.declared_charset(F.col("v"))).collect()] == ["windows-1252", None, None]


def test_header_map_merges_repeats_and_ignores_case(spark):
    # Header lines made up for the test.
    df = spark.createDataFrame(
        [([("Set-Cookie", "a=1"), ("content-type", "text/html"), ("set-cookie", "b=2")],)],
        "h array<struct<name:string,value:string>>")
    m = df.select(R.header_map(F.col("h")).alias("m"))
    r = m.select(R.header_value(F.col("m"), "Set-Cookie").alias("c"), R.header_value(F.col("m"), "Content-Type").alias("t"),
                 R.header_value(F.col("m"), "Server").alias("s")).first()
    assert (r.c, r.t, r.s) == ("a=1, b=2", "text/html", None)


def test_header_map_of_odd_lines(spark):
    # Header lines made up for the test: null names, values and lines, with and without a repeated name.
    cases = [
        ([("B", "1"), ("a", None)], {"b": "1", "a": ""}),
        ([("B", "1"), (None, "2"), ("a", None), ("b", None), ("A", "3")], {"b": "1", "a": "3"}),
        ([("", "1"), None], {"": "1"}),
        ([], {}),
        (None, {}),
    ]
    df = spark.createDataFrame([(i, lines) for i, (lines, _) in enumerate(cases)], "i int, h array<struct<name:string,value:string>>")
    found = {r.i: r.m for r in df.select("i", R.header_map(F.col("h")).alias("m")).collect()}
    assert found == {i: headers for i, (_, headers) in enumerate(cases)}


def test_header_map_pairs_names_and_values_without_a_lookup(spark):
    df = spark.createDataFrame([([("a", "1")],)], "h array<struct<name:string,value:string>>").repartition(1)
    plan = df.select(R.header_map(F.col("h")))._jdf.queryExecution().executedPlan().toString()
    assert "map_from_arrays(transform(h" in plan


@pytest.mark.parametrize("text,entry,experience", [
    ("Entry-level, experienced staff", True, True),
    ("entry level. Experience helps. No experience needed", True, False),
    ("ENTRY LEVEL", False, False),
    ("Entry level\nexperience", True, True),
    ("Senior role. Experience required", False, False),
])
def test_entry_level_flags(spark, text, entry, experience):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(content.entry_level(F.col("t")).alias("e"), content.requires_experience(F.col("t")).alias("x")).first()
    assert (r.e, r.x) == (entry, experience)


@pytest.mark.parametrize("line,terms", [
    ("<li>Bachelor's degree</li>", ["bachelors", "degree"]),
    ("High-school diploma", ["high", "school", "diploma"]),
    ("Ph.D. (or Masters)", ["phd"]),
    ("college/university", []),
])
def test_qualification_terms(spark, line, terms):
    df = spark.createDataFrame([([line],)], "l array<string>")
    assert df.select(content.qualification_terms(F.col("l"))).first()[0] == terms


def test_section_lines(spark):
    html = "\n".join(["x", "<h2>Qualifications</h2>"] + [f"l{i}" for i in range(30)])
    lines = _one(spark, content.section_lines(F.col("v")), html)
    assert lines[0] == "<h2>Qualifications</h2>" and len(lines) == 20 and lines[-1] == "l18"
    assert _one(spark, content.section_lines(F.col("v")), "<h2>QUALIFICATIONS</h2>\nBachelor") == []


def _model_text(page: str) -> tuple[str, str]:
    """Independent model of the page text rules, with Python's re and a small entity table."""
    def clean(s):
        s = re.sub(r"(?is)<(script|style)(?:\s[^>]*)?>.*?(?:</\1\s*>|\Z)", "", s)
        s = re.sub(r"(?s)<!--.*?(?:-->|\Z)", "", s)
        s = re.sub(r"<[^>]*>", " ", s)
        table = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&", "&amp": "&"}

        def ent(m):
            e = m.group(0)
            if e in table:
                return table[e]
            n = int(e[3:-1], 16) if e[2] in "xX" else int(e[2:-1])
            return chr(n) if 0 <= n <= 0x10FFFF and not 0xD800 <= n <= 0xDFFF else "�"
        s = re.sub(r"&(?:amp;?|lt;|gt;|quot;|nbsp;|#[0-9]{1,8};|#[xX][0-9a-fA-F]{1,8};)", ent, s)
        return re.sub(r"\s+", " ", s).strip(" ")

    t = re.search(r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>", page)
    b = re.search(r"(?i)<body(?:\s[^>]*)?>", page)
    body = ""
    if b:
        rest = page[b.end():]
        end = rest.lower().find("</body>")
        body = rest if end < 0 else rest[:end]
    return clean(t.group(1) if t else ""), clean(body)


def test_page_text_matches_independent_model(spark, sf0001):
    recs = load_records(spark, sf0001)
    html = records.payload_html(records.response_records(recs)).collect()
    text = {r.record_id: (r.title, r.body_text) for r in records.page_text(recs).collect()}
    assert len(text) == len(html) > 0
    for r in html:
        if "\x1c" in r.html or "\x1d" in r.html or "\x1e" in r.html or "\x1f" in r.html:
            continue
        assert text[r.record_id] == _model_text(r.html), r.record_id


def test_html_module_unescape_agrees_on_listed_entities(spark):
    s = "a &lt; b &gt; c &quot;d&quot; &#39;e&#39; &#x263A;"
    assert _one(spark, H.decode_entities(F.col("v")), s) == pyhtml.unescape(s)
