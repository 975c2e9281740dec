"""Hard negatives against a version that scores every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.llm import hard_negatives as hn


def brute_force(rows, is_anchor, positives=5, negatives=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            found = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:negatives]
            out += [(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: clusters, a third of all rows equal, large numbers, and rows that take no part."""
    rng = np.random.default_rng(3)
    middle = rng.normal(0, 1, (6, 5))
    made = [(i, [float(x) for x in np.float32(middle[i % 6] + rng.normal(0, 0.3, 5))], int(rng.integers(4))) for i in range(400)]
    made += [(1000 + i, [0.5, 0.25, 0.0, -1.0, 2.0], i % 3) for i in range(200)]
    made += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 5, 1), (2030, [float("inf")] * 5, 1),
             (2040, [1.0] * 5, None), (2050, [0.0] * 5, 2), (2060, [1.0, 2.0], 2), (2070, [3e5] * 5, 3), (2080, [2.9e5] * 5, 1), (None, [1.0] * 5, 1)]
    return made


@pytest.mark.parametrize("block", [7, 8192])
def test_equals_scoring_every_pair(spark, rows, block):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("old"))
    mined = hn.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, block_anchors=block)
    # As the table stores single precision, so must the plain version.
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, mined.collect())) == brute_force(single, lambda i: i % 10 == 0)


def test_only_rows_that_reach_the_window_are_scored():
    rng = np.random.default_rng(4)
    middle = rng.normal(0, 2000, (20, 16))
    rows = np.floor(np.repeat(middle, 50, axis=0) + rng.normal(0, 20, (1000, 16)))
    tree = hn.AnchorTree.grow(np.arange(1000), np.zeros(1000, np.int64), rows)
    least = int(0.9 * (middle ** 2).sum(axis=1).min())
    anchor, row, score = tree.candidates(rows, lambda level, low, high: high >= least)
    exact = tree.vectors @ rows.T
    assert (exact[anchor, row] == score).all() and (exact >= least).sum() == (score >= least).sum()
    assert len(score) < 0.3 * exact.size


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1)], empty.schema)
    assert hn.mine_hard_negatives(one, F.lit(True)).count() == 0
