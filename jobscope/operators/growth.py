"""Growth of tech job ads between crawls, on the hosts that both crawls visited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def like_for_like_growth(index: DataFrame, is_ad: Column) -> DataFrame:
    """One row per crawl and the next one: ads and captures on their shared hosts, and the growth.

    A crawl that visits more hosts finds more ads without anybody hiring more. So ads are
    counted on shared hosts only and set against the captures there: growth is the ads per
    capture of the next crawl divided by those of this one (NULL without ads in this one).
    Hosts are counted once per crawl, and each count then serves its own crawl and the one
    before, so the index is read and shuffled once.
    """
    crawls = index.select("crawl").distinct()
    # One row per crawl: a window over all of them is small.
    order = Window.partitionBy(F.lit(0)).orderBy("crawl")
    crawls = crawls.select("crawl", F.lead("crawl").over(order).alias("next"), F.lag("crawl").over(order).alias("previous"))
    hosts = (index.where("subset = 'warc' AND url_host_name IS NOT NULL").groupBy("crawl", "url_host_name")
             .agg(F.count(F.lit(1)).alias("captures"), F.count_if(is_ad).alias("ads")))
    sides = F.array(F.struct(F.col("crawl").alias("crawl"), F.col("next").alias("next_crawl"), F.lit(False).alias("later")),
                    F.struct(F.col("previous").alias("crawl"), F.col("crawl").alias("next_crawl"), F.lit(True).alias("later")))
    dealt = hosts.join(crawls, "crawl").select("url_host_name", "captures", "ads", F.inline(sides))

    def side(column: str, later: bool) -> Column:
        return F.sum(F.when(F.col("later") == later, F.col(column)))

    shared = (dealt.where("crawl IS NOT NULL AND next_crawl IS NOT NULL").groupBy("crawl", "next_crawl", "url_host_name")
              .agg(side("captures", False).alias("captures"), side("ads", False).alias("ads"),
                   side("captures", True).alias("next_captures"), side("ads", True).alias("next_ads"))
              .where("captures IS NOT NULL AND next_captures IS NOT NULL"))
    sums = [F.sum(c).alias(c) for c in ("captures", "ads", "next_captures", "next_ads")]
    growth = (F.col("next_ads") / F.col("next_captures")) / (F.col("ads") / F.col("captures"))
    return (shared.groupBy("crawl", "next_crawl").agg(F.count(F.lit(1)).alias("hosts"), *sums)
            .withColumn("growth", F.when(F.col("ads") > 0, growth)).orderBy("crawl"))
