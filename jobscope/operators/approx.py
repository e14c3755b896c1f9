"""Approximate answers with bounded error: distinct posters, volume quantiles, top words.

Distinct counts and quantiles trade exactness for small, fixed-size state:
HyperLogLog++ sketches and Greenwald-Khanna summaries, merged across tasks.
Frequent words are counted exactly; only where their list ends is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.market import POSTER


def approx_distinct_posters(ads: DataFrame, rsd: float = 0.01, poster: str = POSTER) -> DataFrame:
    """Estimated distinct posters per crawl (NULL counted as one poster), relative error about rsd."""
    return (ads.groupBy("crawl")
            .agg((F.approx_count_distinct(F.col(poster), rsd)
                  + F.max(F.col(poster).isNull().cast("int"))).cast("bigint").alias("posters_est"))
            .orderBy("crawl"))


def approx_poster_volume_quantiles(ads: DataFrame, accuracy: int = 10_000, poster: str = POSTER) -> DataFrame:
    """Approximate p50, p90 and p99 of ads per poster in each crawl, with the exact maximum.

    The rank error of percentile_approx is at most 1/accuracy of the number
    of posters.
    """
    per_poster = ads.groupBy("crawl", F.col(poster).alias("poster")).agg(F.count(F.lit(1)).alias("ads"))
    q = F.percentile_approx("ads", [0.5, 0.9, 0.99], accuracy)
    return (per_poster.groupBy("crawl").agg(q.alias("q"), F.max("ads").alias("max_ads"))
            .select("crawl", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"), F.col("max_ads").cast("bigint").alias("max_ads"))
            .orderBy("crawl"))


def approx_top_words(weighted_words: DataFrame, support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Words whose count is at least (support - error) * T, with their exact counts.

    weighted_words has one row per word occurrence group: word and weight n.
    T is the sum of all weights. Rows without a word do not count.
    """
    counts = weighted_words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("bigint").alias("count_est"))
    threshold = F.lit(support - error) * counts.select(F.sum("count_est")).scalar()
    return counts.where(F.col("count_est") >= threshold).orderBy(F.col("count_est").desc(), F.col("word").asc())
