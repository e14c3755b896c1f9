"""Near-duplicate vectors by an exact metric range join.

Vectors of length 1 have a cosine of at least c exactly if their distance is at most
r = sqrt(2 - 2c). Each vector belongs to the cell of its nearest pivot. The points as
near to pivot p as to pivot q form a plane, and by the triangle inequality a vector
within r of the cell of p lies at most r behind each such plane of p. Only such vectors
are copied to the cell. Cells are numbered, and a vector is copied to lower numbers
alone, so that each pair meets in one cell, where one side is at home.

Each cell then finds its links alone. Pivots and cells are those of one number of
components, and there are more of them the more vectors there are. Large cells are cut
into blocks that are compared two by two, in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.components import spanning_links
from jobscope.operators.components import component_labels
from jobscope.session import stored

#: Most pivots for each number of components.
PIVOTS = 64
#: Components of all vectors in a block: 8 MB of doubles.
BLOCK_NUMBERS = 1 << 20


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_size(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each number of components, and the rows that have it."""
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def _cells(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and whether it is in each cell."""
    near = unit @ pivots.T
    home = near.argmax(axis=1)
    inside = np.arange(len(pivots)) <= home[:, None]
    for at, pivot in enumerate(pivots):
        apart = np.sqrt(((pivots - pivot) ** 2).sum(axis=1))
        inside &= near[:, at : at + 1] - near <= radius * apart + 1e-9
    return home, inside


def near_vector_groups(
    table: DataFrame, cosine: float = 0.95, pivots: int = PIVOTS, block_numbers: int = BLOCK_NUMBERS
) -> DataFrame:
    """vec_id, n_links and component_id of every vector; table needs vec_id and embedding.

    n_links counts the other vectors of at least that cosine, and component_id is the
    smallest vec_id reachable over such links. Vectors are compared with those of as many
    components. A vector that is null, empty or zero, or has a null or non-finite component
    links with nothing, and neither does one without a vec_id. Equal vectors are compared
    once. Different vectors of one vec_id share their links and their group. Other columns
    are not read.
    """
    radius = float(np.sqrt(2 - 2 * cosine))
    stored_type = table.schema["embedding"].dataType.simpleString()
    numbers = F.col("embedding").cast(stored_type if stored_type == "array<float>" else "array<double>")
    vectors = table.select(F.col("vec_id").cast("long"), numbers.alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    distinct = stored(
        vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "distinct-vectors"
    )
    mark = F.xxhash64("vec")
    size = F.size("embedding")
    wanted = distinct.groupBy(size.alias("size")).agg(F.least(F.lit(pivots), F.ceil(F.sum(size) / block_numbers)).alias("wanted"))
    marks = (
        distinct.select(size.alias("size"), mark.alias("mark"))
        .join(F.broadcast(wanted), "size")
        .groupBy("size", F.pmod("mark", "wanted"))
        .agg(F.min("mark").alias("mark"))
        .select("mark")
    )
    chosen = distinct.join(F.broadcast(marks), mark == F.col("mark"), "left_semi").select("embedding").toArrow().column(0).combine_chunks()
    centres, n_cells = {}, 0
    for length, rows in _by_size(chosen):
        centres[length] = n_cells, _unit(chosen.take(pa.array(rows)))
        n_cells += len(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_size(batch.column("embedding")):
                first, pivot = centres[length]
                part = batch.take(pa.array(rows))
                home, inside = _cells(_unit(part.column("embedding")), pivot, radius)
                row, cell = np.nonzero(inside)
                bounds = np.searchsorted(row, np.arange(len(part) + 1))
                cells = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(first + cell, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(first + home, pa.int32()), cells], names=[*part.schema.names, "home", "cells"]
                )

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("vec", "copies", "embedding").mapInArrow(place, f"vec long, copies long, embedding {kind}, home int, cells array<int>")
    members = stored(placed, "placed-vectors").withColumn("cell", F.explode("cells")).withColumn("at_home", F.col("cell") == F.col("home"))
    blocks = lambda here: F.ceil(F.sum(F.when(here, size).otherwise(0)) / block_numbers).cast("int")
    cells = members.groupBy("cell").agg(blocks(F.col("at_home")).alias("homes"), blocks(~F.col("at_home")).alias("guests"))
    # Vectors at home meet all blocks of their cell, and guests only those of vectors at home.
    own = F.when(F.col("at_home"), F.pmod(F.xxhash64("vec"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("vec"), "guests"))
    met = F.col("homes") + F.when(F.col("at_home"), F.col("guests")).otherwise(0)
    dealt = (
        members.join(F.broadcast(cells.where("homes > 0")), "cell")
        .select("cell", "vec", "copies", "embedding", own.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
    )

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        block, vec, copies = (group.column(c).to_numpy() for c in ("block", "vec", "copies"))
        unit = _unit(group.column("embedding").combine_chunks())
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        facing = unit[right].T
        links = np.zeros(len(vec), np.int64)
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(left), 512):
            rows = left[at : at + 512]
            x, y = np.nonzero(unit[rows] @ facing >= cosine)
            x, y = rows[x], right[y]
            if low == high:
                x, y = x[x < y], y[x < y]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            a, b = spanning_links(np.concatenate([a, vec[x]]), np.concatenate([b, vec[y]]))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "a": np.concatenate([vec[linked], a]),
                "b": pa.array([None] * len(linked) + b.tolist(), pa.int64()),
                "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)]),
            }
        )

    found = stored(dealt.groupBy("cell", "low", "high").applyInArrow(link, "a long, b long, links long"), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec")).agg(F.sum("links").alias("links"))
    labels = component_labels(found.where("b IS NOT NULL").select("a", "b"))
    groups = (
        distinct.join(counts, "vec", "left")
        .join(labels, F.col("vec") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec").alias("component_id"),
        )
    )
    n_links = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return vectors.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce(n_links, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    )
