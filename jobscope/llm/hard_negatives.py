"""Hard negatives for contrastive training, scored through tables of subset sums.

Components are integers, so a score is a sum over the bits of a row's components. For
each eight dimensions an anchor has a table with the sum of its components for every
subset of them. One byte holds the same bit of eight components of a row and picks the
subset; doubling the running sum from bit to bit gives the full exact score.

Anchors and rows are dealt into blocks of bounded size, and each task scores one block of
anchors against one block of rows. Only the few best rows of each anchor leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import stored

#: Up to here the score of two vectors of 1,024 components fits a long.
COMPONENT_LIMIT = 1 << 26
ROWS_IN_BLOCK, ANCHORS_IN_BLOCK, LEAST_BLOCKS = 65_536, 16_384, 64
#: Anchors and rows scored at a time, so that tables and sums stay in the processor's cache.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 4_096


def bit_planes(components: np.ndarray, bits: int) -> np.ndarray:
    """Rows of bytes: for each bit, from the lowest to the sign, one byte for each eight components."""
    planes = [np.packbits((components >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)]
    return np.concatenate(planes, axis=1)


def subset_sums(components: np.ndarray) -> np.ndarray:
    """For each eight dimensions, each subset of them and each anchor: the sum of the anchor's components in it."""
    anchors, dimensions = components.shape
    groups = -(-dimensions // 8)
    padded = np.zeros((anchors, groups * 8), components.dtype)
    padded[:, :dimensions] = components
    by_group = padded.reshape(anchors, groups, 8).transpose(1, 2, 0)
    sums = np.zeros((groups, 256, anchors), components.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + by_group[:, i, None]
    return sums


def scores(components: np.ndarray, planes: np.ndarray, bits: int) -> np.ndarray:
    """The inner product of every anchor with every row, anchors first."""
    most = int(np.abs(components).max(initial=0)) * components.shape[1] << bits
    kind = np.int32 if most < 1 << 31 else np.int64
    found = np.empty((len(components), len(planes)), kind)
    for a in range(0, len(components), ANCHORS_AT_ONCE):
        tables = subset_sums(components[a : a + ANCHORS_AT_ONCE].astype(kind))
        for r in range(0, len(planes), ROWS_AT_ONCE):
            subsets = planes[r : r + ROWS_AT_ONCE].reshape(-1, bits, len(tables))
            total = np.zeros((len(subsets), tables.shape[2]), kind)
            for bit in reversed(range(bits)):
                total <<= 1
                for group, table in enumerate(tables):
                    sums = table.take(subsets[:, bit, group], axis=0)
                    total += -sums if bit == bits - 1 else sums
            found[a : a + ANCHORS_AT_ONCE, r : r + ROWS_AT_ONCE] = total.T
    return found


def _in_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows by rising vec_id, and their bit planes."""
    rows = rows.sort_by("vec_id")
    return rows, np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8).reshape(len(rows), -1)


def _label_numbers(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    labels = pa.concat_arrays([*anchors.column("label").chunks, *rows.column("label").chunks])
    numbers = labels.dictionary_encode().indices.to_numpy()
    return numbers[: len(anchors)], numbers[len(anchors) :]


def mine_hard_negatives(
    table: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    anchor marks the rows of the table to mine for. A component x counts as floor(scale * x),
    and a row's score is its inner product with the anchor. An anchor's positives are its
    best other rows of the same label. For each of them, the negatives are the best rows of
    other labels that score at most as much, and at least least_percent of it. Equal scores
    go by vec_id. A positive without such rows, as any of a negative score, has none.

    table needs vec_id, label and embedding; other columns are not read. Rows take no part if
    one of these is null, or a component is null, not finite, or 2^26 and more after scaling.
    Vectors are compared with those of as many components. Rows that repeat a vec_id count as
    one, with the smallest label and then vector. An empty table gives no rows.
    """
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) < COMPONENT_LIMIT / scale)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    sound = (
        table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & small)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", whole.alias("components"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", F.col("row.label").cast("string").alias("label"), "row.components", "row.anchor")
    )
    sound = stored(sound, "vectors-to-mine")
    found = sound.agg(
        F.count("*").alias("rows"),
        F.count_if("anchor").alias("anchors"),
        F.max(F.greatest(F.array_max("components"), -F.array_min("components"))).alias("largest"),
    ).first()
    bits = int(found.largest or 0).bit_length() + 1
    row_blocks = max(LEAST_BLOCKS, -(-found.rows // ROWS_IN_BLOCK))
    anchor_blocks = max(1, -(-found.anchors // ANCHORS_IN_BLOCK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("components")
            sizes = pc.list_value_length(lists).to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                values = part.column("components").flatten().to_numpy().reshape(-1, size)
                planes = pa.array([row.tobytes() for row in bit_planes(values, bits)], pa.binary())
                columns = [part.column("vec_id"), part.column("label"), pa.array(np.full(len(part), size, np.int32)), planes]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "size", "planes"])

    packed = stored(
        sound.select("vec_id", "label", "components").mapInArrow(pack, "vec_id long, label string, size int, planes binary"), "bit-planes"
    )
    key, mark = ["size", "row_block", "anchor_block"], F.xxhash64("vec_id")
    rows = packed.withColumns(
        {
            "row_block": F.pmod(mark, F.lit(row_blocks)).cast("int"),
            "anchor_block": F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))),
        }
    )
    anchors = sound.where("anchor").select("vec_id", "label", "components", F.size("components").alias("size"))

    def dealt(anchors: DataFrame) -> DataFrame:
        return anchors.withColumns(
            {
                "anchor_block": F.pmod(mark, F.lit(anchor_blocks)).cast("int"),
                "row_block": F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))),
            }
        )

    def best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            rows, planes = _in_order(rows)
            labels, row_labels = _label_numbers(anchors, rows)
            components = np.array(anchors.column("components").to_pylist(), np.int64)
            ids, row_ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
            for label in np.unique(labels):
                mine, theirs = np.flatnonzero(labels == label), np.flatnonzero(row_labels == label)
                for vec_id, score in zip(ids[mine], scores(components[mine], planes[theirs], bits)):
                    # One more than needed, since the anchor itself may be among them.
                    order = np.argsort(-score, kind="stable")[: positives + 1]
                    order = order[row_ids[theirs[order]] != vec_id][:positives]
                    out.append((np.full(len(order), vec_id), row_ids[theirs[order]], score[order].astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["anchor_id", "positive_id", "positive_score"])

    near = (
        dealt(anchors)
        .groupBy(key)
        .cogroup(rows.groupBy(key))
        .applyInArrow(best_positives, "anchor_id long, positive_id long, positive_score long")
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    )
    with_positives = stored(anchors.join(chosen, "vec_id"), "anchors-with-positives")

    def best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 5]
        if len(anchors) and len(rows):
            rows, planes = _in_order(rows)
            labels, row_labels = _label_numbers(anchors, rows)
            components = np.array(anchors.column("components").to_pylist(), np.int64)
            ids, row_ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
            pairs = list(zip(anchors.column("positive_ids").to_pylist(), anchors.column("positive_scores").to_pylist()))
            for start in range(0, len(ids), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                for vec_id, label, (pos_ids, pos_scores), score in zip(ids[part], labels[part], pairs[part], scores(components[part], planes, bits)):
                    most, least = np.array(pos_scores), np.array([-(-least_percent * s // 100) for s in pos_scores])
                    fitting = np.flatnonzero((score <= most.max()) & (score >= least.min()) & (row_labels != label))
                    fitting = fitting[np.argsort(-score[fitting], kind="stable")]
                    falling = -score[fitting].astype(np.int64)
                    firsts, ends = np.searchsorted(falling, -most, "left"), np.searchsorted(falling, -least, "right")
                    for pos_id, pos_score, first, end in zip(pos_ids, pos_scores, firsts, np.minimum(ends, firsts + negatives)):
                        if first < end:
                            taken = fitting[first:end]
                            same = (np.full(len(taken), x) for x in (vec_id, pos_id, pos_score))
                            out.append((*same, row_ids[taken], score[taken].astype(np.int64)))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([np.concatenate(c) for c in zip(*out)], names=names)

    mined = (
        dealt(with_positives)
        .groupBy(key)
        .cogroup(rows.groupBy(key))
        .applyInArrow(best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        mined.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
