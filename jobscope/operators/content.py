"""What the pages of tech job ads say: entry level, qualifications and words.

Page-level results are computed once per pointed archive record and then
weighted by how many ad rows point at the record, so a page repeated in the
index counts again without being processed again. Counts are summed with
partial aggregation before each shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.pages import POINTER, pages_behind, per_ad, pointer_columns
from jobscope.operators.records import html_column, response_records, with_text
from jobscope.operators.selection import sample_order
from jobscope.vocab import (
    ENTRY_LEVEL_PATTERN,
    EXPERIENCE_PATTERN,
    NO_EXPERIENCE_PATTERN,
    QUALIFICATION_LINE_PATTERN,
    QUALIFICATION_SECTION_LINES,
    QUALIFICATION_SPLIT_PATTERN,
    QUALIFICATION_TERMS,
    TECH_TERMS,
)


# ---------------------------------------------------------------- column rules

def entry_level(text: Column) -> Column:
    """The text mentions entry level ([Ee]ntry[- ][Ll]evel, searched anywhere)."""
    return F.coalesce(text.rlike(ENTRY_LEVEL_PATTERN), F.lit(False))


def requires_experience(text: Column) -> Column:
    """Entry level, mentions experience, and nowhere says 'no experience'."""
    return (entry_level(text) & F.coalesce(text.rlike(EXPERIENCE_PATTERN), F.lit(False))
            & ~F.coalesce(text.rlike(NO_EXPERIENCE_PATTERN), F.lit(False)))


def section_lines(html: Column, pattern: str = QUALIFICATION_LINE_PATTERN,
                  n_lines: int = QUALIFICATION_SECTION_LINES) -> Column:
    """The first line matching pattern and the lines after it, n_lines in all; [] if none.

    Lines are the pieces of the raw HTML split on '\\n'. One regex search finds
    the first match; the section starts at the beginning of that line, and
    only n_lines pieces are split off, so long pages are not cut into lines.
    """
    pieces = F.split(html, pattern, 2)
    before = F.get(pieces, F.lit(0))
    back = F.locate("\n", F.reverse(before))
    start = F.when(back == 0, F.lit(1)).otherwise(F.length(before) - back + 2)
    rest = F.substring(html, start, F.lit(2**31 - 1))
    lines = F.slice(F.split(rest, "\n", n_lines + 1), 1, n_lines)
    return F.when(F.size(pieces) == 2, lines).otherwise(F.array().cast("array<string>"))


def qualification_terms(lines: Column, terms: Sequence[str] = QUALIFICATION_TERMS) -> Column:
    """Qualification terms in section lines, in order, repeats kept.

    Each line is lower-cased and cut at tags, parenthesised text, '-', ':',
    ';' and spaces; characters outside [a-z0-9_] are removed from each piece.
    """
    pieces = F.flatten(F.transform(lines, lambda line: F.split(F.lower(line), QUALIFICATION_SPLIT_PATTERN, -1)))
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, "[^a-z0-9_]", ""))
    vocab = F.array(*[F.lit(t) for t in terms])
    return F.filter(cleaned, lambda p: F.array_contains(vocab, p))


def words(text: Column) -> Column:
    """Pieces of text split on the single space character, empty pieces dropped."""
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


def explode_strings(arr: Column | str, name: str) -> Column:
    """One row per element of a string array, as a generator column named name.

    Written as inline over structs: on arrays built by higher-order functions
    (filter, transform) this runs tens of times faster than explode.
    """
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.inline(F.transform(arr, lambda x: F.struct(x.alias(name))))


def warc_day(record_headers: Column) -> Column:
    """First 10 characters of the WARC-Date header as a DATE (NULL if unparseable)."""
    values = F.transform(F.filter(record_headers, lambda h: F.lower(h["name"]) == "warc-date"), lambda h: h["value"])
    return F.try_to_date(F.substring(F.element_at(values, 1), 1, 10), "yyyy-MM-dd")


def tech_prefix_pattern(terms: Sequence[str] = TECH_TERMS) -> str:
    """Regex matching a lower-cased word that starts with a term (terms taken literally)."""
    alts = "|".join(re.escape(t) for t in sorted(set(terms), key=lambda t: (-len(t), t)))
    return f"^(?:{alts})"


# ------------------------------------------------------------ per-record views

def entry_level_flags(records: DataFrame) -> DataFrame:
    """Per response record: entry_level and require_experience from its page text."""
    text = with_text(_html(response_records(records)), keep=["record_id"])
    return text.select("record_id", entry_level(F.col("text")).alias("entry_level"),
                       requires_experience(F.col("text")).alias("require_experience"))


def section_lines_of(records: DataFrame) -> DataFrame:
    """Per response record: the qualification section of its raw HTML."""
    return _html(response_records(records)).select("record_id", section_lines(F.col("html")).alias("lines"))


def qualification_terms_of(records: DataFrame) -> DataFrame:
    """One row per qualification term occurrence in each response record's section."""
    sec = section_lines_of(records)
    terms = sec.select("record_id", qualification_terms(F.col("lines")).alias("terms"))
    return terms.select("record_id", explode_strings("terms", "term"))


def _html(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return records.select("record_id", *keep, html_column(F.col("payload"), F.col("http_headers")).alias("html"))


# ------------------------------------------------------------- ads with pages

def weighted_pages(ads: DataFrame, records: DataFrame, derive, by: Sequence[str] = ()) -> DataFrame:
    """Derived page columns with the number of ads (n) of each group that by names.

    derive(pages) gets the records behind the ads and returns the column weights with small
    page-level columns.
    """
    derived = derive(pages_behind(ads, records, by))
    return derived.select(*[c for c in derived.columns if c != "weights"], F.inline("weights"))


def text_of(pages: DataFrame, extra: Sequence[Column | str] = ()) -> DataFrame:
    """Title, body_text and text of pages, beside their weights and extra columns."""
    html = pages.select("weights", *extra, html_column(F.col("payload"), F.col("http_headers")).alias("html"))
    return with_text(html)


def tech_job_pages(ads: DataFrame, records: DataFrame) -> DataFrame:
    """One row per ad with a page: url, fetch_time, record_id, title and text."""
    pages = text_of(pages_behind(ads, records, ["url", "fetch_time"]), ["record_id"])
    return per_ad(pages.drop("body_text")).select("url", "fetch_time", "record_id", "title", "text")


def cap_per_group(ads: DataFrame, group: str, cap: int) -> DataFrame:
    """The first cap ads of each group in sample order (a per-task group limit before the shuffle)."""
    w = Window.partitionBy(group).orderBy(*sample_order())
    return ads.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")


def entry_level_experience(ads: DataFrame, records: DataFrame, by_crawl: bool = False, cap: int | None = None) -> DataFrame:
    """Share of entry-level ads that ask for experience, over ads with a page.

    By default one row over all ads; by_crawl gives one row per crawl, and
    cap keeps only the first cap ads of each crawl (or overall) before the
    pages are read.
    """
    by = ["crawl"] if by_crawl else []
    if cap is not None:
        ads = cap_per_group(ads.withColumn("_all", F.lit(1)), "crawl" if by_crawl else "_all", cap).drop("_all")

    def derive(pages: DataFrame) -> DataFrame:
        text = text_of(pages)
        return text.select("weights", entry_level(F.col("text")).alias("el"),
                           requires_experience(F.col("text")).alias("rx"))

    weighted = weighted_pages(ads, records, derive, by)
    out = weighted.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("el"), F.col("n"))), F.lit(0)).cast("bigint").alias("entry_level"),
        F.coalesce(F.sum(F.when(F.col("rx"), F.col("n"))), F.lit(0)).cast("bigint").alias("require_experience"))
    out = out.withColumn("pct", F.when(F.col("entry_level") > 0, F.lit(100.0) * F.col("require_experience")
                                       / F.col("entry_level")))
    return out.orderBy(*by) if by else out


def qualification_counts(ads: DataFrame, records: DataFrame) -> DataFrame:
    """Occurrences of each qualification term over the ads' pages, highest first."""
    def derive(pages: DataFrame) -> DataFrame:
        html = pages.select("weights", html_column(F.col("payload"), F.col("http_headers")).alias("html"))
        sec = html.select("weights", section_lines(F.col("html")).alias("lines"))
        return sec.select("weights", qualification_terms(F.col("lines")).alias("terms"))

    weighted = weighted_pages(ads, records, derive, ())
    return (weighted.select(explode_strings("terms", "term"), "n").groupBy("term")
            .agg(F.sum("n").cast("bigint").alias("count"))
            .orderBy(F.col("count").desc(), F.col("term").asc()))


def _words_derive(with_date: bool):
    def derive(pages: DataFrame) -> DataFrame:
        extra = [warc_day(F.col("record_headers")).alias("date")] if with_date else []
        text = text_of(pages, extra)
        return text.select("weights", *(["date"] if with_date else []), words(F.col("text")).alias("words"))
    return derive


def page_words(ads: DataFrame, records: DataFrame, with_date: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence on the ads' pages, weighted by ad multiplicity n."""
    weighted = weighted_pages(ads, records, _words_derive(with_date), by)
    cols = list(by) + (["date"] if with_date else [])
    return weighted.select(*cols, explode_strings("words", "word"), "n")


def word_count(ads: DataFrame, records: DataFrame) -> DataFrame:
    """Word frequencies over the text of the ads' pages (split on single spaces)."""
    return (page_words(ads, records).groupBy("word")
            .agg(F.sum("n").cast("bigint").alias("count")))


def word_count_by_date(ads: DataFrame, records: DataFrame) -> DataFrame:
    """Word frequencies per WARC-Date day of the ads' pages."""
    return (page_words(ads, records, with_date=True).groupBy("date", "word")
            .agg(F.sum("n").cast("bigint").alias("count")))


def tech_term_trend(daily_words: DataFrame, terms: Sequence[str] = TECH_TERMS, whole_word: bool = False) -> DataFrame:
    """Per date, occurrences of words whose lower case starts with (or equals) a tech term."""
    low = F.lower(F.col("word"))
    if whole_word:
        match = F.array_contains(F.array(*[F.lit(t) for t in sorted(set(terms))]), low)
    else:
        match = low.rlike(tech_prefix_pattern(terms))
    return (daily_words.where(match).groupBy("date").agg(F.sum("count").cast("bigint").alias("count_by_date"))
            .orderBy("date"))


def fetch_coverage(index: DataFrame, is_ad: Column, quality: DataFrame) -> DataFrame:
    """Per crawl: index rows, ads, ads with a response record, and of those, damaged ones.

    is_ad marks the ads of the index; quality has a pointer and error for each response
    record. Rows that are no ads are counted into one row per crawl before the join.
    """
    marked = pointer_columns(index).withColumn("is_ad", F.coalesce(is_ad, F.lit(False)))
    pointer = [F.when(F.col("is_ad"), F.col(c)).alias(c) for c in POINTER]
    counted = marked.groupBy("crawl", *pointer).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_ad").alias("ads"))
    found = pointer_columns(quality).select(*POINTER, F.lit(True).alias("found"), F.col("error").isNotNull().alias("damaged"))

    def total(column: str, where: str | None = None) -> Column:
        return F.sum(F.when(F.col(where), F.col(column)).otherwise(0) if where else F.col(column))

    return (counted.join(found, POINTER, "left").groupBy("crawl")
            .agg(total("n").alias("captures"), total("ads").alias("ads"), total("ads", "found").alias("ads_with_page"),
                 total("ads", "damaged").alias("ads_damaged"))
            .orderBy("crawl"))
