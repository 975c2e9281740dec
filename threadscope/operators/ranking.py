"""Distributed dense numbering of a whole table in a total order.

`row_number()` over a window without PARTITION BY moves every row into one
task. Here the rows are range-partitioned on the order key, sorted within each
partition and materialised in the shared checkpoint folder; the only thing the
driver sees is one count per partition, from which each partition's offset
follows. Row k of partition p then gets offset(p) + k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.sources.store import cut_lineage

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole table in `order` (which should be unique)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = cut_lineage(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    mono = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mono", mono)
    counts = (tagged.groupBy(F.shiftright(F.col("_mono"), _SHIFT).alias("p"))
              .count().collect())
    offsets: dict[int, int] = {}
    running = 0
    for p, c in sorted((int(r["p"]), int(r["count"])) for r in counts):
        offsets[p] = running
        running += c
    if not offsets:
        return ranged.withColumn(out, F.lit(None).cast("long")).limit(0)
    part = F.shiftright(F.col("_mono"), _SHIFT)
    offset = F.coalesce(F.element_at(F.create_map(*[x for p, o in offsets.items()
                                                      for x in (F.lit(p), F.lit(o))]), part),
                        F.lit(0).cast("long"))
    within = F.col("_mono") - F.shiftleft(part, _SHIFT)
    return tagged.withColumn(out, (offset + within + F.lit(1)).cast("long")).drop("_mono")
