"""Cluster statistics from stored labels: sizes, centres, spreads, distances and representatives.

Per-cluster sums run as grouped aggregations with map-side partial results, so
a cluster holding a third of all points costs one partial vector per task. The
K centres that come back are model-sized (K x dim doubles) and are handed to
the executors as a literal; points are never paired with centres through a join.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.functions import vectors as vx
from threadscope.operators import vectors as vops


def cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))


def members(vectors: DataFrame, posts: DataFrame, version: str, k: int,
            length: int | None) -> DataFrame:
    """Distinct labelled vectors of a version with a label in [0, k) and the version's length."""
    lv = vops.labeled_vectors(vectors, posts, version).where(F.col("cluster_id").between(0, k - 1))
    if length is not None:
        lv = lv.where(F.size("vector") == F.lit(length))
    return lv


def cluster_means(pts: DataFrame, k: int, length: int, label: str = "cluster_id") -> list[tuple[int, list[float]]]:
    """(size, mean vector) for every cluster id in [0, k), zero vector for empty clusters.

    One Summarizer aggregation keyed by label; only k rows reach the driver.
    """
    rows = (pts.groupBy(label)
            .agg(F.count(F.lit(1)).alias("n"),
                 vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("m"))
            .collect())
    got = {int(r[label]): (int(r["n"]), [float(x) for x in r["m"]]) for r in rows}
    return [got.get(c, (0, [0.0] * length)) for c in range(k)]


def _unit(v: list[float]) -> list[float]:
    n = sum(x * x for x in v) ** 0.5
    return [x / (n + vx.EPS) for x in v]


def centroid_model(vectors: DataFrame, posts: DataFrame, version: str, k: int
                   ) -> tuple[int, list[int], list[list[float]]]:
    """(length, sizes, unit-length centroids) of a version's clusters from the stored labels."""
    length = vops.version_length(vectors, version) or 0
    stats = cluster_means(members(vectors, posts, version, k, length), k, length)
    return length, [s for s, _ in stats], [_unit(m) for _, m in stats]


def cluster_sizes(spark: SparkSession, vectors: DataFrame, posts: DataFrame, version: str, k: int = 8) -> DataFrame:
    """Members per cluster id in [0, k), 0 for empty clusters."""
    length = vops.version_length(vectors, version)
    counts = members(vectors, posts, version, k, length).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (cluster_ids(spark, k).join(counts, "cluster_id", "left")
            .select("cluster_id", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")))


def cluster_centroids(spark: SparkSession, vectors: DataFrame, posts: DataFrame, version: str,
                      k: int = 8) -> DataFrame:
    """Each cluster's unit-length mean vector and size; zeros of the version's length when empty."""
    length, sizes, cents = centroid_model(vectors, posts, version, k)
    rows = [(c, sizes[c], cents[c]) for c in range(k)]
    return spark.createDataFrame(rows, "cluster_id int, size bigint, centroid array<double>")


def cluster_inertia(spark: SparkSession, vectors: DataFrame, posts: DataFrame, version: str,
                    k: int = 8) -> DataFrame:
    """Per cluster: members, sum of squared distances to the mean, mean distance (NULL when empty)."""
    length = vops.version_length(vectors, version) or 0
    mem = members(vectors, posts, version, k, length)
    stats = cluster_means(mem, k, length)
    centres = vx.literal_vectors([m for _, m in stats])
    d2 = vx.sq_distance("vector", F.element_at(centres, F.col("cluster_id") + 1))
    agg = (mem.select("cluster_id", d2.alias("d2"))
           .groupBy("cluster_id")
           .agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("sse"),
                F.avg(F.sqrt("d2")).alias("mean_distance")))
    return (cluster_ids(spark, k).join(agg, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse"), "mean_distance"))


def cluster_silhouette(spark: SparkSession, vectors: DataFrame, posts: DataFrame, version: str,
                       k: int = 8) -> DataFrame:
    """Per cluster: members and mean simplified silhouette of its members (NULL when empty).

    A member's value is (b - a) / max(a, b), with a its distance to its own
    cluster's mean and b the distance to the nearest mean of another non-empty
    cluster; it is 0 for the member of a one-member cluster, when there is no
    other cluster, or when both distances are 0. Values near 1 mean
    tight, well separated clusters; comparing the average over several k helps
    choose the number of topics. Each point meets only the K means, so the cost
    is linear in the points, unlike the all-pairs silhouette.
    """
    length = vops.version_length(vectors, version) or 0
    mem = members(vectors, posts, version, k, length)
    stats = cluster_means(mem, k, length)
    d = vx.euclidean_to_each("vector", vx.literal_vectors([m for _, m in stats]))
    empty = F.array(*[F.lit(n == 0) for n, _ in stats])
    single = F.array(*[F.lit(n == 1) for n, _ in stats])
    a = F.element_at(d, F.col("cluster_id") + 1)
    b = F.array_min(F.transform(d, lambda x, i: F.when(
        (i != F.col("cluster_id")) & ~F.element_at(empty, i + 1), x)))
    top = F.greatest(a, b)
    alone = F.element_at(single, F.col("cluster_id") + 1)
    sil = F.when(alone | b.isNull() | (top == 0), F.lit(0.0)).otherwise((b - a) / top)
    agg = (mem.select("cluster_id", sil.alias("s"))
           .groupBy("cluster_id")
           .agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette")))
    return (cluster_ids(spark, k).join(agg, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "silhouette"))


def distances_to_centres(pts: DataFrame, centres: list[list[float]]) -> DataFrame:
    """One row per point and centre with the Euclidean distance."""
    d = vx.euclidean_to_each("vector", vx.literal_vectors(centres))
    return (pts.select("*", F.posexplode(d).alias("cluster_id", "distance"))
            .withColumn("cluster_id", F.col("cluster_id").cast("int")))


def centroid_distances(vectors: DataFrame, posts: DataFrame, version: str, k: int = 8) -> DataFrame:
    """Distance from every distinct stored vector of the version (with a post) to every centroid."""
    length, _, cents = centroid_model(vectors, posts, version, k)
    pts = vops.points(vectors, posts, version, length)
    return distances_to_centres(pts, cents).select("post_row_id", "cluster_id", "distance")


def representatives(vectors: DataFrame, posts: DataFrame, version: str, k: int = 8, topn: int = 3,
                    members_only: bool = False) -> DataFrame:
    """The topn points nearest each centroid; ties (12 significant digits) by post_row_id.

    The per-cluster top-n is a window with a rank limit, which Spark evaluates
    as a partial top-n in every task before the shuffle, so only k x topn rows
    per task move.
    """
    length, _, cents = centroid_model(vectors, posts, version, k)
    pts = vops.points(vectors, posts, version, length, post_cols=("title", "cluster_id"))
    pts = pts.withColumnRenamed("cluster_id", "label")
    d = distances_to_centres(pts, cents)
    if members_only:
        d = d.where(F.col("label") == F.col("cluster_id"))
    w = Window.partitionBy("cluster_id").orderBy(vx.round_sig("distance"), "post_row_id")
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= topn)
            .select("cluster_id", "rank", "post_row_id", "distance",
                    tx.snippet("title", 120).alias("title_snip")))


def stored_topics(topics: DataFrame, version: str, k: int) -> DataFrame:
    """Stored keyword rows of one (version, k), one per cluster id."""
    return (topics.where((F.col("model_version") == F.lit(version)) & (F.col("k") == F.lit(k)))
            .dropDuplicates(["cluster_id"]).select("cluster_id", "top_terms"))


def topic_lookup(spark: SparkSession, topics: DataFrame, version: str, k: int = 12) -> DataFrame:
    """Stored keywords of every cluster id in [0, k) for (version, k), '' when none are stored."""
    t = stored_topics(topics, version, k)
    return (cluster_ids(spark, k).join(F.broadcast(t), "cluster_id", "left")
            .select("cluster_id", F.coalesce("top_terms", F.lit("")).alias("top_terms")))


def all_cluster_slots(spark: SparkSession, vectors: DataFrame, posts: DataFrame, topics: DataFrame,
                      version: str, k: int = 12) -> DataFrame:
    """Every cluster id in [0, k) with its size (0 when empty) and stored keywords ('' when none)."""
    lv = vops.labeled_vectors(vectors, posts, version).where(F.col("cluster_id").between(0, k - 1))
    counts = lv.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (topic_lookup(spark, topics, version, k).join(counts, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "top_terms"))


def recent_cluster_posts(posts: DataFrame, k: int = 8, n: int = 5) -> DataFrame:
    """Each cluster's n newest posts by post time (NULL times last, then id descending)."""
    w = Window.partitionBy("cluster_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return (posts.where(F.col("cluster_id").between(0, k - 1))
            .select("cluster_id", "id", "title", "post_url", "created_at")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("cluster_id", "rank", "id", "title", "post_url"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def _centre_sql(version: str, k: int) -> str:
    return (vops.version_ctes_sql(version, k) +
            ", el AS (SELECT cluster_id, i, avg(x) AS m FROM (SELECT cluster_id, "
            "unnest(generate_series(1, len(vector))) AS i, unnest(vector) AS x FROM mem) GROUP BY 1, 2), "
            "nrm AS (SELECT cluster_id, sqrt(sum(m * m)) AS nn FROM el GROUP BY 1), "
            "cent AS (SELECT el.cluster_id, list(el.m / (nrm.nn + 1e-12) ORDER BY el.i) AS centroid "
            "FROM el JOIN nrm USING (cluster_id) GROUP BY 1), "
            "sizes AS (SELECT cluster_id, count(*) AS size FROM mem GROUP BY 1), "
            f"allc AS (SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(s.size, 0) AS size, "
            "coalesce(c.centroid, list_transform(range((SELECT n FROM vlen)), lambda x: 0.0::DOUBLE)) AS centroid "
            f"FROM range({k}) r LEFT JOIN sizes s ON s.cluster_id = r.range LEFT JOIN cent c ON c.cluster_id = r.range)")


CLUSTER_CENTROIDS_SQL = _centre_sql("tfidf_svd_v2", 8) + " SELECT cluster_id, size, centroid FROM allc"

CLUSTER_SIZES_SQL = _centre_sql("tfidf_svd_v2", 8) + " SELECT cluster_id, size FROM allc"

CENTROID_DISTANCES_SQL = (_centre_sql("tfidf_svd_v2", 8) +
                          " SELECT pts.post_row_id, allc.cluster_id, list_distance(pts.vector, allc.centroid) AS distance"
                          " FROM pts, allc")

CLUSTER_INERTIA_SQL = (vops.version_ctes_sql("tfidf_svd_v2", 8) +
                       ", el AS (SELECT cluster_id, i, avg(x) AS m FROM (SELECT cluster_id, "
                       "unnest(generate_series(1, len(vector))) AS i, unnest(vector) AS x FROM mem) GROUP BY 1, 2), "
                       "mean AS (SELECT cluster_id, list(m ORDER BY i) AS m FROM el GROUP BY 1), "
                       "d AS (SELECT mem.cluster_id, list_distance(mem.vector, mean.m) AS dist FROM mem JOIN mean "
                       "USING (cluster_id)), agg AS (SELECT cluster_id, count(*) AS size, sum(dist * dist) AS sse, "
                       "avg(dist) AS mean_distance FROM d GROUP BY 1) "
                       "SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(a.size, 0) AS size, "
                       "coalesce(a.sse, 0.0) AS sse, a.mean_distance FROM range(8) r LEFT JOIN agg a "
                       "ON a.cluster_id = r.range")


CLUSTER_SILHOUETTE_SQL = (vops.version_ctes_sql("tfidf_svd_v2", 8) +
                          ", el AS (SELECT cluster_id, i, avg(x) AS m FROM (SELECT cluster_id, "
                          "unnest(generate_series(1, len(vector))) AS i, unnest(vector) AS x FROM mem) GROUP BY 1, 2), "
                          "mean AS (SELECT cluster_id, list(m ORDER BY i) AS m FROM el GROUP BY 1), "
                          "sizes AS (SELECT cluster_id, count(*) AS size FROM mem GROUP BY 1), "
                          "ab AS (SELECT mem.cluster_id, list_distance(mem.vector, own.m) AS a, "
                          "(SELECT min(list_distance(mem.vector, o.m)) FROM mean o WHERE o.cluster_id <> mem.cluster_id) "
                          "AS b FROM mem JOIN mean own USING (cluster_id)), "
                          "s AS (SELECT ab.cluster_id, CASE WHEN sizes.size = 1 OR b IS NULL OR greatest(a, b) = 0 "
                          "THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab JOIN sizes USING (cluster_id)), "
                          "agg AS (SELECT cluster_id, count(*) AS size, avg(s) AS silhouette FROM s GROUP BY 1) "
                          "SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(a.size, 0) AS size, a.silhouette "
                          "FROM range(8) r LEFT JOIN agg a ON a.cluster_id = r.range")


def _reps_sql(members_only: bool) -> str:
    cond = " WHERE pl.cluster_id = allc.cluster_id" if members_only else ""
    return (_centre_sql("tfidf_svd_v2", 8) +
            ", pl AS (SELECT pts.post_row_id, pts.vector, p.cluster_id, p.title FROM pts JOIN posts p "
            "ON p.id = pts.post_row_id), "
            "d AS (SELECT allc.cluster_id, pl.post_row_id, list_distance(pl.vector, allc.centroid) AS distance, "
            f"pl.title FROM pl, allc{cond}) "
            "SELECT cluster_id, rank, post_row_id, distance, title_snip FROM (SELECT cluster_id, "
            "CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY round(distance, 12), post_row_id) AS INTEGER) "
            "AS rank, post_row_id, distance, substring(coalesce(title, ''), 1, 120) AS title_snip FROM d) "
            "WHERE rank <= 3")


CLUSTER_REPRESENTATIVES_SQL = _reps_sql(False)

REPRESENTATIVES_MEMBERS_ONLY_SQL = _reps_sql(True)

TOPIC_LOOKUP_SQL = ("SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(t.top_terms, '') AS top_terms "
                    "FROM range(12) r LEFT JOIN (SELECT DISTINCT cluster_id, top_terms FROM cluster_topics "
                    "WHERE model_version = 'tfidf_svd_v2' AND k = 12) t ON t.cluster_id = r.range")

ALL_CLUSTER_SLOTS_SQL = ("WITH dv AS (SELECT DISTINCT * FROM post_vectors WHERE model_version = 'tfidf_svd_v2'), "
                         "m AS (SELECT p.cluster_id FROM dv JOIN posts p ON p.id = dv.post_row_id "
                         "WHERE p.cluster_id BETWEEN 0 AND 11), s AS (SELECT cluster_id, count(*) AS size FROM m "
                         "GROUP BY 1), t AS (SELECT DISTINCT cluster_id, top_terms FROM cluster_topics "
                         "WHERE model_version = 'tfidf_svd_v2' AND k = 12) "
                         "SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(s.size, 0) AS size, "
                         "coalesce(t.top_terms, '') AS top_terms FROM range(12) r "
                         "LEFT JOIN s ON s.cluster_id = r.range LEFT JOIN t ON t.cluster_id = r.range")

RECENT_CLUSTER_POSTS_SQL = ("SELECT cluster_id, rank, id, title, post_url FROM (SELECT cluster_id, "
                            "CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY created_at DESC NULLS LAST, "
                            "id DESC) AS INTEGER) AS rank, id, title, post_url FROM posts "
                            "WHERE cluster_id BETWEEN 0 AND 7) WHERE rank <= 5")
