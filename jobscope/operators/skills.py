"""What tech job ad pages say about remote work, pay and technologies.

Every page is read once and weighted by how many ads point at it. What a page
says is reduced to a flag, a number or terms of a fixed vocabulary before it is
joined with the ads, so no page text is shuffled after that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.dates import utc_date, utc_month, utc_year
from jobscope.operators.content import explode_strings, text_of, weighted_pages
from jobscope.operators.market import language_flags
from jobscope.operators.selection import path_tokens
from jobscope.vocab import LANGUAGES, TECH_TERMS

REMOTE_PATTERN = r"(?i)(?<![\p{L}\p{N}])(?:remote|remotely|work from home)(?![\p{L}\p{N}])"

_PAY_WORD = r"(?<![\p{L}\p{N}_])(?i:salary|wage|pay|compensation)(?![\p{L}\p{N}_])"
# At most 40 characters of one sentence.
_GAP = r"(?:(?!\. )[\s\S]){0,40}"
_AMOUNT = r"[$£€]\s*[0-9]"
SALARY_PATTERN = f"{_PAY_WORD}{_GAP}{_AMOUNT}|{_AMOUNT}{_GAP}{_PAY_WORD}"
#: A dollar amount near a pay word; its group is the number, with k for thousands.
DOLLARS_PATTERN = (
    rf"(?=\$)(?:(?<={_PAY_WORD}{_GAP})|(?=\$\s*[0-9]{_GAP}{_PAY_WORD}))\$\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?[kK]?)"
)
YEARLY_SALARY = (10_000, 1_000_000)


def _with_month(ads: DataFrame) -> DataFrame:
    return ads.withColumns({"fetch_year": utc_year("fetch_time"), "fetch_month": utc_month("fetch_time")})


def _percent(part: str, whole: str) -> Column:
    return F.lit(100.0) * F.col(part) / F.col(whole)


def remote_share(ads: DataFrame, records: DataFrame, pattern: str = REMOTE_PATTERN) -> DataFrame:
    """Per month, how many ads with a page mention remote work, and their share in percent."""
    def derive(pages: DataFrame) -> DataFrame:
        return text_of(pages).select("weights", F.col("text").rlike(pattern).alias("remote"))

    months = ["fetch_year", "fetch_month"]
    return (weighted_pages(_with_month(ads), records, derive, months).groupBy(*months)
            .agg(F.sum("n").alias("pages"), F.sum(F.when(F.col("remote"), F.col("n")).otherwise(0)).alias("remote_pages"))
            .withColumn("pct", _percent("remote_pages", "pages")).orderBy(*months))


def salary_mentions(ads: DataFrame, records: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per month and programming language in the URL ('all' for every ad), how many pages state a salary."""
    def derive(pages: DataFrame) -> DataFrame:
        return text_of(pages).select("weights", F.col("text").rlike(SALARY_PATTERN).alias("salary"))

    flags = language_flags(F.col("url"), languages)
    named = F.array_compact(F.array(F.lit("all"), *[F.when(flags[lang], F.lit(lang)) for lang in languages]))
    by = ["fetch_year", "fetch_month", "languages"]
    weighted = weighted_pages(_with_month(ads).withColumn("languages", named), records, derive, by)
    keys = ["fetch_year", "fetch_month", "language"]
    return (weighted.withColumn("language", F.explode("languages")).groupBy(*keys)
            .agg(F.sum("n").alias("pages"), F.sum(F.when(F.col("salary"), F.col("n")).otherwise(0)).alias("with_salary"))
            .withColumn("pct", _percent("with_salary", "pages")).orderBy(*keys))


def yearly_salary(text: Column, bounds: tuple[int, int] = YEARLY_SALARY) -> Column:
    """Mean of the lowest and the highest yearly dollar salary that a text states (NULL if none)."""
    def value(number: Column) -> Column:
        whole = F.regexp_replace(number, r",|\.[0-9]+|[kK]", "").cast("double")
        return F.when(F.lower(number).endswith("k"), whole * 1000).otherwise(whole)

    values = F.transform(F.regexp_extract_all(text, F.lit(DOLLARS_PATTERN), 1), value)
    yearly = F.filter(values, lambda v: v.between(*bounds))
    return (F.array_min(yearly) + F.array_max(yearly)) / 2


def salary_by_skill(ads: DataFrame, records: DataFrame, terms: Sequence[str] = TECH_TERMS) -> DataFrame:
    """Per technology in the ads' URL paths: ads that state a yearly salary, and the exact median."""
    def derive(pages: DataFrame) -> DataFrame:
        return text_of(pages).select("weights", yearly_salary(F.col("text")).alias("salary")).where("salary IS NOT NULL")

    named = F.array_sort(F.array_intersect(path_tokens(F.col("url_path")), _vocabulary(terms)))
    weighted = weighted_pages(ads.withColumn("terms", named), records, derive, ["terms"])
    return (weighted.select(F.explode("terms").alias("term"), "salary", "n").groupBy("term")
            .agg(F.sum("n").alias("ads"), F.percentile("salary", 0.5, F.col("n")).alias("median_salary")).orderBy("term"))


def _vocabulary(terms: Sequence[str]) -> Column:
    return F.array(*[F.lit(t) for t in sorted(set(terms))])


def named_terms(text: Column, terms: Sequence[str] = TECH_TERMS) -> Column:
    """The vocabulary terms that a text names, each once and in byte order."""
    return F.array_sort(F.array_intersect(F.split(F.lower(text), r"[^\p{L}\p{N}#]+"), _vocabulary(terms)))


def _named_terms(terms: Sequence[str]):
    """Each page's vocabulary terms in byte order, after '' which stands for the page itself."""
    def derive(pages: DataFrame) -> DataFrame:
        named = named_terms(F.col("text"), terms)
        return text_of(pages).select("weights", F.concat(F.array(F.lit("")), named).alias("terms"))
    return derive


def skill_pairs(ads: DataFrame, records: DataFrame, terms: Sequence[str] = TECH_TERMS) -> DataFrame:
    """Pairs of technologies named on the same pages, and how much more often than by chance (lift).

    Pairs with '' count the pages, and pairs of a term with itself the pages that name
    it. So one aggregate holds all counts; it has at most one row for each two terms.
    """
    weighted = weighted_pages(ads, records, _named_terms(terms))
    pairs = F.flatten(F.transform("terms", lambda a, i: F.transform(
        F.slice("terms", i + 1, F.size("terms")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b")))))
    counts = weighted.select(F.inline(pairs), "n").groupBy("term_a", "term_b").agg(F.sum("n").alias("pages"))
    same = F.when(F.col("term_a") == F.col("term_b"), F.col("pages"))
    counts = counts.withColumns({
        "all_pages": F.max(F.when(F.col("term_b") == "", F.col("pages"))).over(Window.partitionBy(F.lit(0))),
        "pages_a": F.max(same).over(Window.partitionBy("term_a")),
        "pages_b": F.max(same).over(Window.partitionBy("term_b"))})
    lift = F.col("pages").cast("double") * F.col("all_pages") / (F.col("pages_a").cast("double") * F.col("pages_b"))
    return (counts.where("term_a <> '' AND term_a <> term_b")
            .select("term_a", "term_b", "pages", lift.alias("lift")).orderBy("term_a", "term_b"))


def rising_skills(ads: DataFrame, records: DataFrame, terms: Sequence[str] = TECH_TERMS, days: int = 365) -> DataFrame:
    """Per technology, its share of the pages of the latest `days` days and of as many days before.

    The windows run over daily counts per term, not over pages.
    """
    dated = ads.withColumn("date", utc_date("fetch_time"))
    weighted = weighted_pages(dated, records, _named_terms(terms), ["date"])
    daily = weighted.select(explode_strings("terms", "term"), "date", "n").groupBy("term", "date").agg(F.sum("n").alias("n"))
    everything = Window.partitionBy(F.lit(0))
    age = F.date_diff(F.max("date").over(everything), F.col("date"))
    periods = daily.withColumn("age", age).groupBy("term").agg(
        F.sum(F.when(F.col("age") < days, F.col("n")).otherwise(0)).alias("recent_pages"),
        F.sum(F.when((F.col("age") >= days) & (F.col("age") < 2 * days), F.col("n")).otherwise(0)).alias("earlier_pages"))

    def share(pages: str) -> Column:
        total = F.max(F.when(F.col("term") == "", F.col(pages))).over(everything)
        return F.when(total > 0, F.col(pages) / total)

    return (periods.withColumns({"recent_share": share("recent_pages"), "earlier_share": share("earlier_pages")})
            .where("term <> '' AND recent_pages + earlier_pages > 0")
            .withColumn("change", F.col("recent_share") - F.col("earlier_share"))
            .select("term", "recent_pages", "earlier_pages", "recent_share", "earlier_share", "change")
            .orderBy(F.col("change").desc_nulls_last(), "term"))
