"""Looking up the archived page behind each index row.

An ad points at its page by (warc_filename, warc_record_offset). The ads are first reduced
to one row per pointer, with how many of them there are for each group that a question
asks for. One join with the archive records then finds the pages, and these counts stay
with the page while its text is read. So payloads move at most once, pages are read once
however many ads they have, and no result is joined back. Spark chooses the join from the
sizes it finds; records that are bucketed by the pointer are joined where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.records import response_records

POINTER = ["warc_filename", "warc_record_offset"]


def pointer_columns(df: DataFrame) -> DataFrame:
    """The pointer columns with the offset widened to a long on both sides."""
    return df.withColumn("warc_record_offset", F.col("warc_record_offset").cast("bigint"))


def pointer_weights(ads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per pointer; weights lists the groups of its ads, each with the number of ads (n).

    Equal ads are counted before the groups of a pointer are listed, so the list is short
    even for a page that very many ads point at.
    """
    counts = pointer_columns(ads).groupBy(*POINTER, *by).agg(F.count(F.lit(1)).alias("n"))
    if not by:
        return counts.select(*POINTER, F.array(F.struct("n")).alias("weights"))
    return counts.groupBy(*POINTER).agg(F.collect_list(F.struct(*by, "n")).alias("weights"))


def pages_behind(ads: DataFrame, records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The response records that ads point at, once each, with weights as in pointer_weights.

    They are dealt out by pointer, since ads lie close together and reading their text is
    the heavy part. Spark drops this step where the join has already dealt them so.
    """
    return pointer_columns(response_records(records)).join(pointer_weights(ads, by), POINTER).repartition(*POINTER)


def per_ad(pages: DataFrame) -> DataFrame:
    """One row per ad: the columns that its weights were grouped by, and the page's other columns."""
    others = [c for c in pages.columns if c != "weights"]
    each = pages.select(*others, F.inline("weights"))
    return each.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).drop("n")


def missing_pointers(ads: DataFrame, records: DataFrame) -> DataFrame:
    """Ad rows whose pointer has no response record (for a side report)."""
    keys = pointer_columns(response_records(records).select(*POINTER))
    return pointer_columns(ads).join(keys, POINTER, "left_anti")
