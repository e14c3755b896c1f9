"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits is cut into a ring of distance + 1 segments. If two
fingerprints differ in at most `distance` bits, some segment starts a chain in
which the first l segments together differ in at most l / (distance + 1) of the
budget, for every l. The first two steps of the chain make the join key: the first
segment is equal and the second one differs in no more bits than two segments may.
The rest of the chain and then the full distance are checked on the pairs that meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.components import spanning_links
from jobscope.operators.components import component_labels
from jobscope.session import stored

BITS = 64
#: Rows of one key that a task compares with as many others.
KEY_ROWS = 50_000
#: Pairs compared at a time.
BLOCK = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 values (seed 42) of the text's word shingles.

    Words are lower-cased in A-Z and parted by ASCII white space. A text of fewer
    words is one shingle; one without words, or null, has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a long with the same bits) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


class Ring:
    """The segments of a fingerprint and the bits that chains of them may differ in."""

    def __init__(self, distance: int):
        if not 1 <= distance < BITS // 2:
            raise ValueError(f"the bit distance must be from 1 to {BITS // 2 - 1}")
        self.distance, self.n = distance, distance + 1
        cuts = [BITS * i // self.n for i in range(self.n + 1)]
        self.masks = [sum(1 << b for b in range(x, y)) for x, y in zip(cuts, cuts[1:])]
        self.bits = [range(x, y) for x, y in zip(cuts, cuts[1:])]

    def budget(self, length: int) -> int:
        return length * self.distance // self.n

    def keys(self, values: np.ndarray, probing: bool) -> Iterator[np.ndarray]:
        """Join keys of all chain starts; a probe also tries the second segment's variants."""
        for i in range(self.n):
            second = (i + 1) % self.n
            own = values & np.uint64(self.masks[i] | self.masks[second])
            flips = range(self.budget(2) + 1) if probing else (0,)
            for k in flips:
                for bits in combinations(self.bits[second], k):
                    yield _mixed(own ^ np.uint64(sum(1 << b for b in bits)), i)

    def close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs have a chain within its budgets from some start, and then the distance."""
        apart = a ^ b
        parts = [np.bitwise_count(apart & np.uint64(m)) for m in self.masks]
        some = np.zeros(len(a), bool)
        for i in range(self.n):
            chain, total = np.ones(len(a), bool), np.zeros(len(a), np.uint8)
            for length in range(1, self.n + 1):
                total = total + parts[(i + length - 1) % self.n]
                chain &= total <= self.budget(length)
            some |= chain
        found = np.flatnonzero(some)
        return found[np.bitwise_count(apart[found]) <= self.distance]


def _mixed(values: np.ndarray, start: int) -> np.ndarray:
    """Spread key bits over a long and keep chain starts apart; different keys stay different."""
    x = (values ^ np.uint64(start * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs of distinct fingerprints within distance.

    values has one column, fingerprint. A key with many fingerprints is dealt to a
    grid of tasks, so that each pair of its rows still meets in one of them.
    """
    ring = Ring(distance)

    def keyed(probing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("fingerprint").to_numpy()
                for keys in ring.keys(own.view(np.uint64), probing):
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own)], names=["key", "fingerprint"])

        return values.mapInArrow(run, "key long, fingerprint long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not len(table):
            return
        key, cell, value, probe = (table.column(c).to_numpy() for c in ("key", "cell", "fingerprint", "probe"))
        value = value.view(np.uint64)
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))
        group = np.cumsum(new) - 1
        indexed = np.flatnonzero(~probe)
        n_indexed = np.bincount(group[indexed], minlength=group[-1] + 1)
        first = np.cumsum(n_indexed) - n_indexed
        probes = np.flatnonzero(probe & (n_indexed[group] > 0))
        meets = n_indexed[group[probes]]
        a, b = np.empty(0, np.uint64), np.empty(0, np.uint64)
        ends = np.cumsum(meets)
        at = 0
        while at < len(probes):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK, "right")))
            n, own = meets[at:to], probes[at:to]
            left = np.repeat(own, n)
            step = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            right = indexed[np.repeat(first[group[own]], n) + step]
            x, y = value[left], value[right]
            found = ring.close(x, y)
            found = found[x[found] != y[found]]
            if len(found):
                a, b = spanning_links(np.concatenate([a, x[found]]), np.concatenate([b, y[found]]))
            at = to
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    index = keyed(False)
    grids = index.groupBy("key").count().where(F.col("count") > KEY_ROWS)
    grids = grids.select("key", F.ceil(F.col("count") / KEY_ROWS).cast("int").alias("side"))

    def dealt(rows: DataFrame, probe: bool) -> DataFrame:
        """Put each row of a frequent key into one row or column of the key's grid."""
        side = F.coalesce("side", F.lit(1))
        own = F.pmod(F.xxhash64("fingerprint"), side)
        cell = own * side + F.col("other") if probe else F.col("other") * side + own
        return (
            rows.join(grids, "key", "left")
            .withColumn("other", F.explode(F.sequence(F.lit(0), side - 1)))
            .select("key", cell.alias("cell"), "fingerprint", F.lit(probe).alias("probe"))
        )

    met = dealt(index, False).unionByName(dealt(keyed(True), True)).repartition("key", "cell")
    return met.sortWithinPartitions("key", "cell").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents link when their fingerprints differ in at most `distance` bits, and
    component_id is the smallest doc_id reachable over links. docs needs doc_id and
    text; other columns are not read. Documents without words link with each other.
    A repeated doc_id gives one row for each of its rows.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    labels = component_labels(near_links(groups.select("fingerprint"), distance))
    labelled = groups.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked.join(labelled.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
