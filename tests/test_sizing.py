"""Broadcast hints are given only to sides of a known small size."""

from threadscope.operators import sizing


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_small_side_is_hinted(spark):
    small = spark.range(10)
    assert "broadcast" in _plan(spark.range(1000).join(sizing.small_side(small, 64), "id")).lower()


def test_large_side_is_left_to_the_planner(spark):
    side = spark.range(100)
    assert sizing.small_side(side, 64, max_bytes=100) is side
    assert sizing.small_side(side, 64, rows=10**9) is side


def test_known_bound_skips_counting(spark):
    side = spark.range(5)
    hinted = sizing.small_side(side, 64, rows=5)
    assert hinted is not side
