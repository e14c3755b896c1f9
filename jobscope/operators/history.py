"""What each ad page said when: versions of a page from its captures.

A version is a run of captures with the same content digest. An older crawl that is added
later can fall into the middle of a run and split it, so a history keeps the sightings
that its versions come from: one small row for each page, time and content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sightings(ads: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per url, fetch_time and content_digest, with the smallest archive position (place)."""
    place = F.min(F.struct("warc_filename", "warc_record_offset")).alias("place")
    return ads.groupBy(*by, "url", "fetch_time", "content_digest").agg(place)


def versions(seen: DataFrame) -> DataFrame:
    """The numbered versions of each url: when each was valid, last seen, and where its first capture lies.

    seen holds sightings, also repeated ones. Content that returns after a change is a new
    version, and NULL digests equal each other. valid_to is NULL for the latest version.
    """
    once = seen.groupBy("url", "fetch_time", "content_digest").agg(F.min("place").alias("place"))
    order = Window.partitionBy("url").orderBy("fetch_time", F.asc_nulls_first("content_digest"))
    changed = (F.row_number().over(order) == 1) | ~F.equal_null("content_digest", F.lag("content_digest").over(order))
    numbered = once.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order).cast("int"))
    runs = numbered.groupBy("url", "version", "content_digest").agg(
        F.min("fetch_time").alias("valid_from"), F.max("fetch_time").alias("last_seen"), F.min(F.struct("fetch_time", "place")).alias("first"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return runs.select("url", "version", "content_digest", "valid_from", valid_to.alias("valid_to"), "last_seen", "first.place.*")
