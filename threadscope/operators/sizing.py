"""Broadcast a join side only when its size is known to be small.

A broadcast copies a table into every task, so it is only safe for tables whose
size does not grow with the data. Model tables (a vocabulary, a basis, K
centres) are usually small, but a stored model or an uncapped vocabulary need
not be: here the side's rows are bounded by a known cap or counted, and a side
over the limit is left to the planner, which joins it by shuffling both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is shipped to every task.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def small_side(df: DataFrame, row_bytes: int, rows: int | None = None,
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`df` marked for broadcast when rows x row_bytes fits in max_bytes, else `df` unchanged.

    `rows` is a known upper bound on the rows (such as a vocabulary cap);
    without one the rows are counted, so pass a table that is cheap to count
    (a checkpointed table or a filtered scan of a model table).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n * row_bytes <= max_bytes else df
