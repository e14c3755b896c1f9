"""Hard negatives against a sort of all scores, on small random vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, anchor string"


def _expected(rows, scale, positives=5, negatives=5):
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, v in whole:
        if anchor % 10:
            continue
        order = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in whole if len(w) == len(v))
        for low, positive, _ in [x for x in order if x[2] == label and x[1] != anchor][:positives]:
            fitting = [x for x in order if x[2] != label and 80 * -low <= 100 * -x[0] <= 100 * -low][:negatives]
            out += [(anchor, positive, n + 1, i, -low, -score) for n, (score, i, _) in enumerate(fitting)]
    return sorted(out)


def _found(spark, rows, **kw):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **kw).collect())


def test_scores_from_subset_sums_equal_inner_products():
    rng = np.random.default_rng(3)
    for most, dimensions in ((5, 3), (127, 64), (128, 65), (1 << 25, 20)):
        anchors, rows = (rng.integers(-most, most + 1, (n, dimensions)) for n in (150, 5000))
        bits = most.bit_length() + 1
        found = hard_negatives.scores(anchors, hard_negatives.bit_planes(rows, bits), bits)
        assert (found == anchors @ rows.T).all()


@pytest.mark.parametrize("blocks", [(65_536, 16_384, 64), (20, 7, 1)])
def test_negatives_equal_those_of_a_full_sort(spark, monkeypatch, blocks):
    for name, value in zip(("ROWS_IN_BLOCK", "ANCHORS_IN_BLOCK", "LEAST_BLOCKS"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    # Few different values, so that many scores are equal.
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-2, 5, 9) / 4).tolist()) for i in range(200)]
    rows += [(200 + i, i % 2, [1.0, 0.5]) for i in range(25)]
    # Made up: rows that take no part, and one that repeats a vec_id with a larger label.
    odd = [(300, None, rows[0][2]), (310, 1, None), (320, 1, [1.0, None]), (330, 1, [float("nan"), 1.0]), (340, 1, [float("-inf"), 1.0]), (350, 1, [1e30, 1.0]), (360, 1, []), (None, 1, [1.0, 1.0]), (0, 9, rows[0][2]), rows[10]]
    found = _found(spark, rows + odd, scale=4)
    assert found == _expected(rows, 4) and len({r[0] for r in found}) > 15


def test_no_rows_and_no_anchors(spark):
    assert _found(spark, []) == []
    assert _found(spark, [(1, 0, [1.0]), (2, 1, [1.0])]) == []
    assert _found(spark, [(10, 0, [1.0]), (2, 1, [1.0])]) == []
