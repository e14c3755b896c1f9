"""Job-market counts over tech job ads: by time, language, poster and host.

Each function takes the ads (rows of tech_job_index) and returns a small
result. All are single grouped plans with partial aggregation before the
shuffle, so a hot key (a job board holding a large share of the rows) is
combined inside each map task and never piles up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.dates import utc_date, utc_month, utc_quarter, utc_year
from jobscope.vocab import DEFAULT_MAX_POST, LANGUAGES, TREND_KEYWORDS

POSTER = "url_host_2nd_last_part"


def postings_by_month(ads: DataFrame) -> DataFrame:
    """Ads per UTC year and month of fetch time, in time order."""
    return (ads.select(utc_year("fetch_time").alias("fetch_year"), utc_month("fetch_time").alias("fetch_month"))
            .groupBy("fetch_year", "fetch_month").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("fetch_year", "fetch_month"))


def postings_by_quarter(ads: DataFrame) -> DataFrame:
    """Ads per UTC year and quarter of fetch time, in time order."""
    return (ads.select(utc_year("fetch_time").alias("fetch_year"),
                       utc_quarter("fetch_time").alias("fetch_quarter"))
            .groupBy("fetch_year", "fetch_quarter").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("fetch_year", "fetch_quarter"))


def language_flags(url: Column, languages: Sequence[str] = LANGUAGES) -> dict[str, Column]:
    """Substring tests on the lower-cased URL; java excludes URLs with javascript."""
    low = F.lower(url)
    flags = {}
    for lang in languages:
        test = low.contains(lang)
        if lang == "java":
            test = test & ~low.contains("javascript")
        flags[lang] = F.coalesce(test, F.lit(False))
    return flags


def language_counts(ads: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """One row of URL counts per language; zeros on empty input (global aggregate)."""
    flags = language_flags(F.col("url"), languages)
    return ads.agg(*[F.count_if(flags[lang]).alias(lang) for lang in languages])


def language_trend_by_month(ads: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """The language counts per UTC year and month of fetch time."""
    flags = language_flags(F.col("url"), languages)
    return (ads.select(utc_year("fetch_time").alias("fetch_year"), utc_month("fetch_time").alias("fetch_month"),
                       *[flags[lang].alias(lang) for lang in languages])
            .groupBy("fetch_year", "fetch_month")
            .agg(*[F.count_if(F.col(lang)).alias(lang) for lang in languages])
            .orderBy("fetch_year", "fetch_month"))


def _daily_counts(ads: DataFrame) -> DataFrame:
    return (ads.select(utc_date("fetch_time").alias("fetch_date"))
            .groupBy("fetch_date").agg(F.count(F.lit(1)).alias("count")))


def daily_postings(ads: DataFrame) -> DataFrame:
    """Ads per UTC day of fetch time; days without ads are absent."""
    return _daily_counts(ads).orderBy("fetch_date")


def daily_postings_by_keyword(ads: DataFrame, keywords: Sequence[str] = TREND_KEYWORDS) -> DataFrame:
    """Per keyword and day: ads whose url_path contains the keyword (case-sensitive).

    The matching keywords of each row are exploded, so all series come from
    one scan and one grouped aggregate.
    """
    matched = F.filter(F.array(*[F.when(F.col("url_path").contains(k), F.lit(k)) for k in keywords]),
                       lambda x: x.isNotNull())
    return (ads.select(utc_date("fetch_time").alias("fetch_date"), F.explode(matched).alias("keyword"))
            .groupBy("keyword", "fetch_date").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("keyword", "fetch_date"))


def daily_series(ads: DataFrame, keywords: Sequence[str] = TREND_KEYWORDS) -> DataFrame:
    """The overall daily series ('all') and one per path keyword, as one long table."""
    matched = F.filter(F.array(F.lit("all"), *[F.when(F.col("url_path").contains(k), F.lit(k)) for k in keywords]),
                       lambda x: x.isNotNull())
    return (ads.select(utc_date("fetch_time").alias("fetch_date"), F.explode(matched).alias("series"))
            .groupBy("series", "fetch_date").agg(F.count(F.lit(1)).alias("count"))
            .select("series", "fetch_date", "count"))


def poster_totals(ads: DataFrame, poster: str = POSTER) -> DataFrame:
    """Per crawl and poster (NULL is one poster): ads and non-NULL poster count.

    count(poster) is 0 for the NULL poster, which therefore always counts as
    infrequent.
    """
    return ads.groupBy("crawl", F.col(poster).alias("poster")).agg(
        F.count(F.lit(1)).alias("ads"), F.count(F.col(poster)).alias("total"))


def distinct_posters(ads: DataFrame, poster: str = POSTER) -> DataFrame:
    """Distinct poster values per crawl, NULL counted as one poster."""
    return (ads.select("crawl", F.col(poster).alias("poster")).distinct()
            .groupBy("crawl").agg(F.count(F.lit(1)).alias("posters")))


def check_max_post(max_post) -> int:
    """The infrequent-poster threshold: an integer >= 1, else ValueError."""
    if isinstance(max_post, bool) or not isinstance(max_post, int):
        try:
            if isinstance(max_post, str) and max_post.strip().lstrip("+").isdigit():
                max_post = int(max_post)
            else:
                raise ValueError
        except ValueError:
            raise ValueError(f"max_post must be an integer >= 1, got {max_post!r}") from None
    if max_post < 1:
        raise ValueError(f"max_post must be an integer >= 1, got {max_post!r}")
    return max_post


def infrequent_posters(ads: DataFrame, max_post=DEFAULT_MAX_POST, poster: str = POSTER) -> DataFrame:
    """Posters with at most max_post ads in a crawl (inclusive)."""
    max_post = check_max_post(max_post)
    return (poster_totals(ads, poster).where(F.col("total") <= max_post)
            .select("crawl", "poster", "total"))


def infrequent_poster_share(ads: DataFrame, calendar: DataFrame | None = None, max_post=DEFAULT_MAX_POST,
                            poster: str = POSTER) -> DataFrame:
    """Percent of each crawl's posters that are infrequent, labelled by the crawl's month.

    Both counts come from one two-level aggregate: per (crawl, poster), then
    per crawl. The calendar is one row per crawl; the join to it runs after
    the per-crawl aggregate, so it is small on both sides.
    """
    max_post = check_max_post(max_post)
    per_crawl = (poster_totals(ads, poster).groupBy("crawl")
                 .agg(F.count(F.lit(1)).alias("posters"),
                      F.count_if(F.col("total") <= max_post).alias("infrequent")))
    out = per_crawl.select("crawl", (F.lit(100.0) * F.col("infrequent").cast("double")
                                     / F.col("posters").cast("double")).alias("pct_infrequent"))
    if calendar is None:
        return out.select("crawl", F.col("crawl").alias("month"), "pct_infrequent")
    cal = calendar.select(F.col("crawl").alias("_cal_crawl"), F.col("month_label"))
    return (out.join(cal, out["crawl"] == cal["_cal_crawl"], "left")
            .select("crawl", F.coalesce(F.col("month_label"), F.col("crawl")).alias("month"), "pct_infrequent"))


def top_by_count(ads: DataFrame, key: str, k: int, alias: str | None = None,
                 drop_null_key: bool = False) -> DataFrame:
    """The k keys with most rows, ties broken by key ascending (a top-k, not a full sort)."""
    if k < 0:
        raise ValueError("k must be >= 0")
    name = alias or key
    src = ads.where(F.col(key).isNotNull()) if drop_null_key else ads
    return (src.groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(name).asc_nulls_last()).limit(k))


def top_posters(ads: DataFrame, key: str = "url_host_name", k: int = 20) -> DataFrame:
    """The k host names with the most ads."""
    return top_by_count(ads, key, k)


def top_companies(ads: DataFrame, key: str = POSTER, k: int = 3) -> DataFrame:
    """The k companies (2nd-last host label) with the most ads; NULL is not a company."""
    return top_by_count(ads, key, k, alias="company", drop_null_key=True)


def top_posters_by_crawl(ads: DataFrame, key: str = "url_host_name", k: int = 20) -> DataFrame:
    """Per crawl, the k hosts with the most ads, ranked 1..k.

    row_number() <= k is planned as a group limit inside each task before the
    final window, so a crawl's many hosts never meet in one task whole.
    """
    counts = ads.groupBy("crawl", key).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("crawl").orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("crawl", F.col("rank").cast("int").alias("rank"), key, "count"))


def quarter_end_spikes(ads: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Each quarter's last-month daily ad rate against its first two months, ranked.

    Rates are ads per observed day (a day with at least one ad). The few
    quarter rows are ranked with a global window, which is fine because there
    is one row per quarter.
    """
    days = _daily_counts(ads).select(
        F.year("fetch_date").alias("fetch_year"), F.quarter("fetch_date").alias("fetch_quarter"),
        ((F.month("fetch_date") - 1) % 3 == 2).alias("is_last"), "count")
    per_q = days.groupBy("fetch_year", "fetch_quarter").agg(
        F.sum(F.when(F.col("is_last"), F.col("count"))).alias("last_ads"),
        F.count_if(F.col("is_last")).alias("last_days"),
        F.sum(F.when(~F.col("is_last"), F.col("count"))).alias("first_ads"),
        F.count_if(~F.col("is_last")).alias("first_days"))
    last_rate = F.when(F.col("last_days") > 0, F.col("last_ads").cast("double") / F.col("last_days"))
    first_rate = F.when(F.col("first_days") > 0, F.col("first_ads").cast("double") / F.col("first_days"))
    rated = per_q.select("fetch_year", "fetch_quarter", last_rate.alias("last_rate"),
                         first_rate.alias("first_rate"))
    rated = rated.withColumn("ratio", F.col("last_rate") / F.col("first_rate"))
    w = Window.orderBy(F.col("ratio").desc())
    return (rated.withColumn("is_spike", F.when(F.col("ratio").isNotNull(), F.col("ratio") > F.lit(threshold)))
            .withColumn("spike_rank", F.when(F.col("ratio").isNotNull(),
                                             F.rank().over(w)).cast("int"))
            .select(F.col("fetch_year").cast("int"), F.col("fetch_quarter").cast("int"), "last_rate",
                    "first_rate", "ratio", "is_spike", "spike_rank")
            .orderBy("fetch_year", "fetch_quarter"))


def posting_trend(ads: DataFrame, windows: Sequence[int] = (365, 30)) -> DataFrame:
    """Least-squares slope and r2 of daily ad counts over the last N days, per window.

    Days are those with ads, up to the latest such day L, with L - N < d <= L.
    L is a scalar subquery, and all windows come from one aggregate over the
    daily counts: each window's statistics only see the days inside it.
    """
    days = _daily_counts(ads).select(F.unix_date("fetch_date").alias("d"), F.col("count").cast("double").alias("c"))
    latest = days.select(F.max("d")).scalar()
    aggs, rows = [], []
    for i, w in enumerate(windows):
        inside = (F.col("d") > latest - F.lit(int(w))) & (F.col("d") <= latest)
        c, d = F.when(inside, F.col("c")), F.when(inside, F.col("d").cast("double"))
        aggs += [F.count_if(inside).alias(f"days{i}"), F.regr_slope(c, d).alias(f"slope{i}"),
                 F.regr_r2(c, d).alias(f"r2{i}"), F.var_pop(c).alias(f"vc{i}")]
        n = F.col(f"days{i}")
        rows.append(F.struct(
            F.lit(int(w)).alias("window_days"), n.cast("bigint").alias("days"),
            F.when(n >= 2, F.col(f"slope{i}")).alias("slope"),
            F.when((n >= 2) & (F.col(f"vc{i}") > 0), F.col(f"r2{i}")).alias("r2")))
    return days.agg(*aggs).select(F.inline(F.array(*rows)))


def repeat_capture_report(ads: DataFrame) -> DataFrame:
    """Per crawl: ads, distinct URLs, distinct digests and exact whole-row repeats."""
    whole_rows = ads.groupBy(*ads.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = whole_rows.groupBy("crawl").agg(F.sum(F.col("_n") - 1).alias("exact_repeats"))
    base = ads.groupBy("crawl").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_distinct("content_digest").alias("distinct_digests"))
    return (base.join(repeats, "crawl", "left")
            .select("crawl", "ads", "distinct_urls", "distinct_digests",
                    F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("bigint").alias("exact_repeats"))
            .orderBy("crawl"))


def distinct_ads_by_month(ads: DataFrame) -> DataFrame:
    """Per UTC month: captures and distinct URLs (a URL in two months counts in both)."""
    return (ads.select(utc_year("fetch_time").alias("fetch_year"), utc_month("fetch_time").alias("fetch_month"), "url")
            .groupBy("fetch_year", "fetch_month")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("url").alias("urls"))
            .orderBy("fetch_year", "fetch_month"))


def poster_stays(ads: DataFrame, index: DataFrame, poster: str = POSTER) -> DataFrame:
    """Each crawl's posters and whether they are gone in the next crawl of the index.

    The last crawl is left out. A poster has at most one row per crawl in its window.
    """
    crawls = index.select("crawl").distinct()
    crawls = crawls.withColumn("next_crawl", F.lead("crawl").over(Window.partitionBy(F.lit(0)).orderBy("crawl")))
    seen = ads.select("crawl", F.col(poster).alias("poster")).distinct()
    seen = seen.withColumn("seen_again", F.lead("crawl").over(Window.partitionBy("poster").orderBy("crawl")))
    return seen.join(crawls.where("next_crawl IS NOT NULL"), "crawl").select(
        "crawl", "next_crawl", "poster", (~F.col("seen_again").eqNullSafe(F.col("next_crawl"))).alias("gone"))


def poster_churn(stays: DataFrame) -> DataFrame:
    """Per crawl, how many of its posters have no ad in the next crawl, from poster_stays."""
    return (stays.groupBy("crawl", "next_crawl").agg(F.count("*").alias("posters"), F.count_if("gone").alias("gone"))
            .withColumn("churn_pct", F.lit(100.0) * F.col("gone") / F.col("posters")).orderBy("crawl"))
