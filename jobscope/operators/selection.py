"""Row selection over the URL index: the definition of a tech job ad and its parts.

Every filter is a native Catalyst predicate, so equality tests and substring
tests reach the Parquet scan as pushed filters and nothing runs in Python.
NULL in a tested column rejects the row, as SQL comparison does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.schemas import INDEX_COLUMNS, POINTER_COLUMNS
from jobscope.vocab import (
    CRAWL_ID_PATTERN,
    JOB_PATH_WORDS,
    JOB_SEGMENTS,
    PAGE_RULE,
    PATH_TOKEN_PATTERN,
    SUBSETS,
    TECH_TERMS,
)


def validate_crawl(crawl: str, allowed: Iterable[str] | None = None) -> str:
    """Raise ValueError unless crawl has the form CC-MAIN-yyyy-ww (and is allowed)."""
    if not isinstance(crawl, str) or re.match(CRAWL_ID_PATTERN, crawl) is None:
        raise ValueError(f"malformed crawl id {crawl!r}; expected CC-MAIN-yyyy-ww")
    if allowed is not None and crawl not in set(allowed):
        raise ValueError(f"crawl {crawl!r} is not in the allow-list")
    return crawl


def validate_subset(subset: str) -> str:
    if subset not in SUBSETS:
        raise ValueError(f"unknown subset {subset!r}; expected one of {SUBSETS}")
    return subset


def crawl_filter(index: DataFrame, crawl: str, subset: str = "warc", allowed: Iterable[str] | None = None,
                 predicate: Column | None = None) -> DataFrame:
    """Rows of one crawl and subset, plus an optional caller predicate.

    Arguments are checked before any plan is built. A NULL predicate result
    drops the row.
    """
    validate_crawl(crawl, allowed)
    validate_subset(subset)
    cond = (F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset))
    if predicate is not None:
        cond = cond & F.coalesce(predicate, F.lit(False))
    return index.where(cond)


def page_condition(rule: dict[str, object] = PAGE_RULE) -> Column:
    """English .com HTML pages fetched with status 200 from the warc subset (exact tests)."""
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in rule.items()])


def page_filter(index: DataFrame, rule: dict[str, object] = PAGE_RULE) -> DataFrame:
    return index.where(page_condition(rule))


def job_path_condition(words: Sequence[str] = JOB_PATH_WORDS) -> Column:
    """url_path contains one of the words as a case-sensitive substring."""
    return reduce(lambda a, b: a | b, [F.col("url_path").contains(w) for w in words])


def job_path_filter(index: DataFrame, words: Sequence[str] = JOB_PATH_WORDS) -> DataFrame:
    return index.where(job_path_condition(words))


def path_tokens(path: Column) -> Column:
    """Lower-cased path split on the path separators (no percent-decoding)."""
    return F.split(F.lower(path), PATH_TOKEN_PATTERN, -1)


def tech_term_condition(terms: Sequence[str] = TECH_TERMS) -> Column:
    """The lower-cased path has a token equal to a vocabulary term.

    arrays_overlap against a literal array runs inside generated code; empty
    tokens never match because no term is empty.
    """
    vocab = F.array(*[F.lit(t.lower()) for t in sorted(set(terms)) if t])
    return F.coalesce(F.arrays_overlap(path_tokens(F.col("url_path")), vocab), F.lit(False))


def tech_term_filter(index: DataFrame, terms: Sequence[str] = TECH_TERMS) -> DataFrame:
    return index.where(F.col("url_path").isNotNull() & tech_term_condition(terms))


def tech_job_condition(terms: Sequence[str] = TECH_TERMS, rule: dict[str, object] = PAGE_RULE,
                       words: Sequence[str] = JOB_PATH_WORDS) -> Column:
    return page_condition(rule) & job_path_condition(words) & tech_term_condition(terms)


def tech_job_index(index: DataFrame, crawls: Iterable[str] | None = None, terms: Sequence[str] = TECH_TERMS,
                   rule: dict[str, object] = PAGE_RULE, words: Sequence[str] = JOB_PATH_WORDS) -> DataFrame:
    """The tech job ads: captures passing the page, path and tech-term rules.

    The cheap equality and substring tests come first and are pushed into the
    scan; the token test runs only on rows that pass them. Repeated rows stay.
    """
    out = index
    if crawls is not None:
        crawls = [validate_crawl(c) for c in crawls]
        out = out.where(F.col("crawl").isin(crawls))
    return out.where(tech_job_condition(terms, rule, words))


def job_segment_filter(index: DataFrame, segments: Sequence[str] = JOB_SEGMENTS) -> DataFrame:
    """English warc rows whose path has a job or career folder segment; 11 pointer columns."""
    seg = reduce(lambda a, b: a | b, [F.col("url_path").contains(s) for s in segments])
    cond = (F.col("subset") == "warc") & (F.col("content_languages") == "eng") & seg
    return index.where(cond).select(*POINTER_COLUMNS)


def cdx_projection(index: DataFrame) -> DataFrame:
    """Index rows as 10-field archive pointers (surt, time, url, mime, status, ...)."""
    return index.select(
        F.col("url_surtkey").alias("surtUrl"),
        F.date_format(F.to_utc_timestamp(F.col("fetch_time"), F.current_timezone()),
                      "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col("url").alias("originalUrl"),
        F.col("content_mime_type").alias("mime"),
        F.col("fetch_status").cast("int").alias("status"),
        F.col("content_digest").alias("digest"),
        F.col("fetch_redirect").alias("redirectUrl"),
        F.lit("-").alias("meta"),
        F.col("warc_record_length").cast("bigint").alias("compressedSize"),
        F.array(F.col("warc_record_offset").cast("string"), F.col("warc_filename")).alias("additionalFields"),
    )


def cdx_lines(pointers: DataFrame, include_additional: bool = True) -> DataFrame:
    """One space-separated CDX line per pointer; NULL fields are written '-'.

    The timestamp is the pointer's 'yyyy-MM-dd HH:mm:ss' text rewritten as 14 digits.
    """
    def field(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("-"))

    parts = [
        field(F.col("surtUrl")),
        field(F.regexp_replace(F.col("timestamp"), "[^0-9]", "")),
        field(F.col("originalUrl")),
        field(F.col("mime")),
        field(F.col("status")),
        field(F.col("digest")),
        field(F.col("redirectUrl")),
        field(F.col("meta")),
        field(F.col("compressedSize")),
    ]
    if include_additional:
        parts += [field(F.col("additionalFields")[0]), field(F.col("additionalFields")[1])]
    return pointers.select(F.concat_ws(" ", *parts).alias("line"))


def sample_order() -> list[Column]:
    """The fixed order of samples: url, fetch_time, file, offset (ascending)."""
    return [F.col("url").asc(), F.col("fetch_time").asc(), F.col("warc_filename").asc(),
            F.col("warc_record_offset").asc()]


def index_sample(ads: DataFrame, n: int = 1000) -> DataFrame:
    """The first n rows in sample order (a top-n sort, no full sort)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return ads.orderBy(*sample_order()).limit(n)


def shard_sample(shards: DataFrame, n: int = 100, shard_col: str = "shard") -> DataFrame:
    """The first n rows of each shard in sample order.

    row_number() <= n over the shard window is planned with a per-task group
    limit before the shuffle, so at most n rows per shard and task move.
    """
    from pyspark.sql import Window

    if n < 0:
        raise ValueError("n must be >= 0")
    w = Window.partitionBy(shard_col).orderBy(*sample_order())
    return shards.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def merge_indexes(*tables: DataFrame | Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of index tables by column name, in the first table's column order.

    Raises on no input and on tables whose column names or types differ.
    """
    dfs: list[DataFrame] = []
    for t in tables:
        if isinstance(t, DataFrame):
            dfs.append(t)
        else:
            dfs.extend(t)
    if not dfs:
        raise ValueError("merge_indexes needs at least one table")
    first = {f.name: f.dataType for f in dfs[0].schema.fields}
    for d in dfs[1:]:
        other = {f.name: f.dataType for f in d.schema.fields}
        if other != first:
            raise ValueError(f"tables differ in columns or types: {sorted(first)} vs {sorted(other)}")
    cols = dfs[0].columns
    return reduce(lambda a, b: a.unionByName(b), [d.select(*cols) for d in dfs])


__all__ = [
    "INDEX_COLUMNS",
    "cdx_lines",
    "cdx_projection",
    "crawl_filter",
    "index_sample",
    "job_path_filter",
    "job_segment_filter",
    "merge_indexes",
    "page_filter",
    "shard_sample",
    "tech_job_index",
    "tech_term_filter",
]
