"""Deal documents to shards of nearly equal bytes.

Documents are ordered by a hash of their text. A size-weighted sample of the keys
gives the boundaries of many small ranges. A range that turned out overfull, because
one text has very many copies, is subdivided by document. The bytes of each part are
then exact, so that each document's place in the whole order is known without sorting
it in one task, and the order is cut into shards of equal bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import stored

SAMPLED_KEYS = 8192
RANGES = 256
#: Equal texts stay in one shard if they hold at most this share of a shard's bytes.
GROUP_SHARE = 0.01


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (its place in the shard, from 0).

    size is the text's UTF-8 bytes plus 1; a null text has none. Shards differ by
    about the largest document or group of equal texts. Repeated rows are dealt
    separately, an empty table gives no rows, and other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    ).withColumn("tie", F.xxhash64("doc_id"))
    rows = stored(rows, "document-sizes")

    # The smallest -ln(u) / size are a sample in which a row's chance follows its size.
    u = (F.pmod(F.xxhash64("tie", "key"), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    sampled = rows.orderBy(-F.log(u) / F.col("size")).limit(SAMPLED_KEYS).select("key").toPandas()["key"].to_numpy(np.int64)
    splitters = np.unique(np.sort(sampled)[np.linspace(0, len(sampled) - 1, RANGES, dtype=int)[1:-1]]) if len(sampled) else sampled

    def find(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for k in keys:
            yield pa.array(np.searchsorted(splitters, k.to_numpy(zero_copy_only=False), "right"), pa.int32())

    ranged = rows.withColumn("range", F.arrow_udf(find, "int")("key"))
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).toPandas()
    mean = max(1.0, full["bytes"].sum() / RANGES)
    parts = np.ones(len(splitters) + 1, int)
    parts[full["range"]] = np.ceil(full["bytes"] / (2 * mean)).astype(int)
    pieces = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("range") + 1)
    ranged = ranged.withColumn("part", F.pmod("tie", pieces).cast("int"))

    # As many rows as there are ranges and parts: a few hundred, whatever the table.
    totals = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toPandas()
    totals = totals.sort_values(["range", "part"])
    all_bytes = int(totals["bytes"].sum())
    totals["bytes_before"] = totals["bytes"].cumsum() - totals["bytes"]
    totals["rows_before"] = totals["n"].cumsum() - totals["n"]
    before = docs.sparkSession.createDataFrame(
        totals[["range", "part", "bytes_before", "rows_before"]].astype("int64").values.tolist(),
        "range int, part int, bytes_before long, rows_before long",
    )

    order = Window.partitionBy("range", "part").orderBy("key", "tie", "text_crc32")
    group = Window.partitionBy("range", "part", "key")
    placed = (
        ranged.withColumns({"at": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), "nth": F.row_number().over(order)})
        .withColumns({"group_at": F.min(F.coalesce("at", F.lit(0))).over(group), "group_size": F.sum("size").over(group)})
        .join(F.broadcast(before), ["range", "part"])
    )
    together = F.col("group_size") <= GROUP_SHARE * all_bytes / shards
    start = F.col("bytes_before") + F.when(together, F.col("group_at")).otherwise(F.coalesce("at", F.lit(0)))
    shard = F.least(F.floor(start * shards / F.lit(max(1, all_bytes))), F.lit(shards - 1)).cast("int")
    placed = placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("nth"))
    placed = stored(placed, "document-places")
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).cast("long").alias("slot")
    )
