"""Syndicated ads: the same posting seen under several URLs and hosts.

Two ads are linked when they share a URL or a page digest. Each URL is linked to
the smallest URL of its digest, so no pair of URLs within a group is ever built,
and the connected components of these links are the groups. The number of rounds
grows with the logarithm of the longest chain of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.components import component_labels
from jobscope.operators.market import POSTER
from jobscope.session import stored

#: Tasks that share the URLs of one digest, such as that of an error page.
DIGEST_PARTS = 32


def shared_page_links(ads: DataFrame) -> DataFrame:
    """Links (a, b) from each URL to the smallest URL with the same digest; NULL digests link nothing."""
    pages = ads.where("url IS NOT NULL AND content_digest IS NOT NULL").select("url", "content_digest").distinct()
    pages = stored(pages, "ad-digests")
    shared = pages.groupBy("content_digest").agg(F.min("url").alias("b"), F.count("*").alias("urls")).where("urls > 1")
    part = F.pmod(F.xxhash64("url"), F.lit(DIGEST_PARTS))
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DIGEST_PARTS - 1).cast("long"))))
    linked = pages.withColumn("part", part).join(shared, ["content_digest", "part"])
    return linked.where("url <> b").select(F.col("url").alias("a"), "b")


def grouped_urls(ads: DataFrame) -> DataFrame:
    """Each distinct URL of the ads and group_id, the smallest URL of its group."""
    urls = ads.where("url IS NOT NULL").select("url").distinct()
    labels = component_labels(shared_page_links(ads))
    return urls.join(labels, F.col("url") == F.col("node"), "left").select(
        "url", F.coalesce("component", "url").alias("group_id"))


def syndicated_ad_groups(ads: DataFrame, poster: str = POSTER) -> DataFrame:
    """One row per distinct URL: its group (smallest URL), the group's URL count and distinct posters."""
    labels = stored(grouped_urls(ads), "ad-groups")
    url_posters = ads.where(F.col("url").isNotNull()).select("url", F.col(poster).alias("poster")).distinct()
    per_group = (labels.join(url_posters, "url").groupBy("group_id")
                 .agg(F.count_distinct("url").alias("group_urls"), F.count_distinct("poster").alias("group_posters")))
    return (labels.join(per_group, "group_id")
            .select("url", "group_id", F.col("group_urls").cast("bigint"), F.col("group_posters").cast("bigint"))
            .orderBy("url"))


def ad_lifetime(ads: DataFrame) -> DataFrame:
    """First and last capture of each group of syndicated ads, its captures, and the days between."""
    captures = ads.groupBy("url").agg(
        F.min("fetch_time").alias("first"), F.max("fetch_time").alias("last"), F.count("*").alias("n"))
    groups = captures.join(grouped_urls(ads), "url").groupBy("group_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.sum("n").alias("captures"))
    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(86_400_000_000)
    return groups.withColumn("days", days)
