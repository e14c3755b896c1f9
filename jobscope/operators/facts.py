"""Facts that tech job ad pages state, one row per ad, from one reading of each page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.content import (
    entry_level,
    qualification_terms,
    requires_experience,
    section_lines,
    text_of,
    weighted_pages,
)
from jobscope.operators.pages import pages_behind, per_ad
from jobscope.operators.records import html_column
from jobscope.operators.skills import REMOTE_PATTERN, SALARY_PATTERN, named_terms
from jobscope.vocab import TECH_TERMS

_EXPERIENCE = r"(?<![\p{L}\p{N}])experience(?![\p{L}\p{N}])"
# At most 40 characters of one sentence.
_GAP = r"(?:(?!\. )[\s\S]){0,40}"
_RANGE_END = r"(?:\s*[-–]\s*[0-9]+|\s+to\s+[0-9]+)?"


def _years(number: str) -> str:
    return rf"{number}{_RANGE_END}\+?\s*years?(?![\p{{L}}\p{{N}}])"


_NUMBER = "0*(?:30|[12]?[0-9])"
#: Years of experience asked for; the group is the number, or the lower one of a range.
YEARS_PATTERN = (
    rf"(?i)(?<![\p{{L}}\p{{N}}.,])(?={_years(_NUMBER)})"
    rf"(?:(?<={_EXPERIENCE}{_GAP})|(?={_years(_NUMBER)}{_GAP}{_EXPERIENCE})){_years(f'({_NUMBER})')}"
)


def demanded_years(text: Column) -> Column:
    """The most years of experience that a text asks for, 0 if it names none."""
    found = F.transform(F.regexp_extract_all(text, F.lit(YEARS_PATTERN), 1), lambda n: F.right(n, F.lit(2)).cast("int"))
    return F.coalesce(F.array_max(found), F.lit(0))


def required_years(ads: DataFrame, records: DataFrame) -> DataFrame:
    """How many ads ask for how many years of experience, for entry-level ads and for all others."""
    def derive(pages: DataFrame) -> DataFrame:
        return text_of(pages).select("weights", entry_level(F.col("text")).alias("entry_level"), demanded_years(F.col("text")).alias("years"))

    counts = weighted_pages(ads, records, derive).groupBy("entry_level", "years").agg(F.sum("n").alias("ads"))
    whole = F.sum("ads").over(Window.partitionBy("entry_level"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("ads") / whole).orderBy("entry_level", "years")


def ad_facts(ads: DataFrame, records: DataFrame, terms: Sequence[str] = TECH_TERMS) -> DataFrame:
    """One row per ad with a page: who posted it when, and what its page says.

    terms holds the technologies that the page names, each once, and qualifications the
    terms of its qualification section, repeats kept; both are sorted.
    """
    by = ["crawl", "url", "fetch_time", "poster"]
    behind = pages_behind(ads.withColumn("poster", F.col("url_host_2nd_last_part")), records, by)
    html = html_column(F.col("payload"), F.col("http_headers"))
    pages = text_of(behind, ["record_id", qualification_terms(section_lines(html)).alias("found")])
    says = lambda pattern: F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    facts = pages.select(
        "weights", "record_id", "title",
        entry_level(F.col("text")).alias("entry_level"),
        requires_experience(F.col("text")).alias("require_experience"),
        says(REMOTE_PATTERN).alias("mentions_remote"),
        says(SALARY_PATTERN).alias("states_salary"),
        F.coalesce(named_terms(F.col("text"), terms), F.array().cast("array<string>")).alias("terms"),
        F.coalesce(F.array_sort("found"), F.array().cast("array<string>")).alias("qualifications"))
    return per_ad(facts).select(*by, *[c for c in facts.columns if c != "weights"])
