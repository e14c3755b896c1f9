"""Clusters of vectors around integer centroids, with most distances never computed.

Each vector's distances to a few fixed pivots are stored once. By the triangle
inequality, a vector is at least as far from a centroid as their distances to any pivot
differ. In each round those differences rule out most centroids, and only the others get
an exact integer distance. All sums are integers, so the result does not depend on how
the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

#: Up to here the squared distance of two vectors of 64 components fits a long.
COMPONENT_LIMIT = 1 << 27
#: Rows from which the pivots are chosen; the choice affects speed only.
PIVOT_SAMPLE = 256


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def spread_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows of the sample, each the farthest from those chosen before it."""
    chosen, nearest = [0], _squared(sample, sample[0])
    while len(chosen) < min(pivots, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(sample, sample[chosen[-1]]))
    return sample[chosen]


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equals), its squared distance, and how many distances that took."""
    bound = np.zeros((len(vectors), len(centroids)))
    for mine, theirs in zip(to_pivots.T, _to_pivots(centroids, pivots).T):
        np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
    nearest = bound.argmin(axis=1)
    distance = _squared(vectors, centroids[nearest])
    guess, computed = nearest.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        # The margin covers the rounding of the stored square roots.
        rows = np.flatnonzero((bound[:, number] <= np.sqrt(distance) * (1 + 1e-12) + 1e-5) & (guess != number))
        found = _squared(vectors[rows], centroid)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < nearest[rows]))
        nearest[rows[better]], distance[rows[better]] = number, found[better]
        computed += len(rows)
    return nearest, distance, computed


def cluster_vectors(
    table: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: str = "3", pivots: int = 8
) -> DataFrame:
    """vec_id, cluster, distance, centroid, cluster_inertia and inertia of every sound vector.

    table needs vec_id and embedding; other columns are not read. A component x counts as
    floor(scale * x). The first centroids are the vectors whose seed and vec_id have the
    smallest SHA-256. Each round moves every centroid that has vectors to the floor of
    their mean. distance is squared, and the inertias sum it over the cluster and over all
    (null beyond a long).

    Left out are vectors that are null, have another number of components, or hold a
    component that is null, not finite, or 2^27 and more after scaling. Repeated rows each
    count. A null vec_id is clustered but starts no centroid. With fewer vectors than
    clusters there are as many clusters as vectors; an empty table gives no rows.
    """
    spark = table.sparkSession
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) < COMPONENT_LIMIT / scale)
    vectors = table.where((F.size("embedding") == components) & small).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(max(clusters, PIVOT_SAMPLE)).select("vec_id", "vector").toArrow()
    sample = np.array(first.column("vector").to_pylist(), np.int64).reshape(-1, components)
    centroids = sample[: min(clusters, len(sample) - first.column("vec_id").null_count)]
    fixed = spread_pivots(sample, pivots) if len(sample) else sample

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _to_pivots(_matrix(batch.column("vector")), fixed)
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(fixed), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "to_pivots"])

    if not len(centroids):
        vectors = vectors.limit(0)
    measured = stored(vectors.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch.column("vector"))
        return values, *nearest_centroids(values, _matrix(batch.column("to_pivots")), centroids, fixed)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; tasks send one sum for each cluster and component."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                values, nearest, _ = assigned(batch, centroids)
                members += np.bincount(nearest, minlength=len(centroids))
                for number in np.unique(nearest):
                    total[number] += values[nearest == number].sum(axis=0)
            cluster, position = np.indices(total.shape)
            columns = [cluster.ravel(), position.ravel(), total.ravel(), np.repeat(members, components)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "position", "total", "members"])

        sums = (
            measured.select("vector", "to_pivots")
            .mapInArrow(add_up, "cluster long, position long, total long, members long")
            .groupBy("cluster", "position")
            .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
            .where("members > 0")
        )
        after = centroids.copy()
        for row in sums.collect():
            after[row.cluster, row.position] = row.total // row.members
        return after

    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = assigned(batch, centroids)
            columns = [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    labelled = stored(measured.mapInArrow(label, "vec_id long, cluster int, distance long"), "clusters")
    found = labelled.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()
    inertia = None if any(r.inertia is None for r in found) else sum(r.inertia for r in found)
    if inertia is not None and inertia >= 1 << 63:
        inertia = None
    summary = spark.createDataFrame(
        [(r.cluster, centroids[r.cluster].tolist(), r.inertia, inertia) for r in found],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long",
    )
    return labelled.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )
