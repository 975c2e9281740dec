"""Stable topic ids across clusterings: number new clusters after the old topics that they continue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators import posts as po
from threadscope.operators.models import KMEANS_FIXED_START_SQL


def overlaps(labels: DataFrame, posts: DataFrame, k: int) -> tuple[list[int], list[list[int]]]:
    """Posts in each new cluster, and how many of them each old topic holds.

    `labels` is (post_row_id, cluster_id). Only counts per cluster and topic reach the driver.
    """
    members = labels.select(F.col("post_row_id").alias("id"), F.col("cluster_id").alias("new")).distinct()
    counts = members.join(po.valid_labels(posts, k), "id", "left").groupBy("new", "cluster_id").count().collect()
    sizes, shared = [0] * k, [[0] * k for _ in range(k)]
    for r in counts:
        sizes[r["new"]] += r["count"]
        if r["cluster_id"] is not None:
            shared[r["new"]][r["cluster_id"]] = r["count"]
    return sizes, shared


def best_numbering(shared: Sequence[Sequence[int]]) -> list[int]:
    """A different topic id for every cluster, with the largest possible sum of shared posts.

    Of several such numberings it is the one that comes first when compared id by id. Clusters are added one at a time;
    each takes the topic at the end of the cheapest chain of clusters that hand their topics on.
    """
    k = len(shared)
    # Whole numbers: shared posts decide, and the ids themselves, those of the first clusters most, settle ties.
    cost = [[topic * k ** (k - 1 - cluster) - n * k ** k for topic, n in enumerate(row)] for cluster, row in enumerate(shared)]
    holder: list[int | None] = [None] * k
    price = [0] * k
    for cluster in range(k):
        chain = [cost[cluster][t] - price[t] for t in range(k)]
        taken_from: list[int | None] = [None] * k
        open_topics = set(range(k))
        while True:
            topic = min(open_topics, key=chain.__getitem__)
            other = holder[topic]
            if other is None:
                break
            open_topics.remove(topic)
            so_far = chain[topic] - cost[other][topic] + price[topic]
            for t in open_topics:
                if so_far + cost[other][t] - price[t] < chain[t]:
                    chain[t], taken_from[t] = so_far + cost[other][t] - price[t], topic
        for t in set(range(k)) - open_topics:
            price[t] += chain[t] - chain[topic]
        while taken_from[topic] is not None:
            holder[topic] = holder[taken_from[topic]]
            topic = taken_from[topic]
        holder[topic] = cluster
    return [holder.index(cluster) for cluster in range(k)]


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

# Tries all numberings of the eight clusters.
KEPT_TOPIC_IDS_SQL = (
    f"WITH RECURSIVE lab AS MATERIALIZED (SELECT DISTINCT post_row_id AS id, cluster_id AS c FROM ({KMEANS_FIXED_START_SQL})), "
    "cells AS (SELECT a.range AS c, b.range AS t, (SELECT count(*) FROM lab JOIN posts p USING (id) WHERE lab.c = a.range AND p.cluster_id = b.range) AS n "
    "FROM range(8) a, range(8) b), m AS MATERIALIZED (SELECT list(n ORDER BY c, t) AS n FROM cells), "
    "tried(c, ids, total) AS (SELECT 0, CAST([] AS BIGINT[]), CAST(0 AS BIGINT) UNION ALL "
    "SELECT c + 1, list_append(ids, t.range), total + m.n[c * 8 + t.range + 1] FROM tried, range(8) t, m WHERE c < 8 AND NOT list_contains(ids, t.range)), "
    "best AS (SELECT ids FROM tried WHERE c = 8 ORDER BY total DESC, ids LIMIT 1) "
    "SELECT CAST(r.range AS INTEGER) AS new_cluster, CAST(ids[r.range + 1] AS INTEGER) AS topic_id, "
    "(SELECT count(*) FROM lab WHERE lab.c = r.range) AS size, m.n[r.range * 8 + ids[r.range + 1] + 1] AS kept FROM range(8) r, best, m")
