"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b): the smallest node it can reach.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour. Links
    between nodes only get shorter, and the table ends as one star per component after few rounds. A node with very
    many links meets only minimum aggregations and joins, which Spark splits.
    """
    links = written(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                    .where("low < high").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
                 .where("low < high").distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        links = written(large.join(smallest, "high")
                        .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                        .where("low < high").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % (1 << 40))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
