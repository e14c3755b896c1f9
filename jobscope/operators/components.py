"""Connected components of a table of links, by joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest member (component) of every node's group, for each node of links.

    links has two columns, a and b, of one sortable type. Every round links each
    node's larger neighbours to its smallest one and then each node with its smaller
    neighbours to the smallest of them, until only stars remain. Rounds grow with the
    logarithm of the longest chain. Each round is stored, and no node's neighbours
    are ever gathered in one place. Nodes that link only with themselves don't appear.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        """The smallest neighbour of each a, itself included."""
        return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def round_of(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(edges.join(lowest(both), "a").select("a", F.col("low").alias("b"))).where("a > b").distinct()
        small = large.join(lowest(large), "a")
        return (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b")))
            .where("a > b")
            .distinct()
        )

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    seen = summary(edges)
    while seen[0]:
        edges = stored(round_of(edges), "links")
        now = summary(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
