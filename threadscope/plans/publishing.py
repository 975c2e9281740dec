"""Jobs that keep a folder of tables up to date for later jobs and searches.

Both take the folder as an argument and can run again and again: a clustering run replaces the stored run of the
same version and k, and a sync embeds only what has changed since the last one. All tables of a run become
visible together, so readers never see labels without their centres or posts without their vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import vectors as vx
from threadscope.operators import clusters as cl
from threadscope.operators import keywords as kw
from threadscope.operators import merge as mg
from threadscope.operators import models as md
from threadscope.operators import posts as po
from threadscope.operators import tfidf
from threadscope.operators import vectors as vo
from threadscope.operators.sizing import small_side
from threadscope.plans.jobs import DEFAULT_VERSION, run_timestamp
from threadscope.plans.modeling import METHOD, version_points, vectors_after_refit
from threadscope.sources import store
from threadscope.sources.tables import CLUSTER_TOPICS, POST_VECTORS, POSTS, Tables

ASSIGNMENTS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("post_row_id", T.LongType()),
    T.StructField("cluster_id", T.IntegerType()),
])

CENTRES = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("centre", T.ArrayType(T.DoubleType())),
])

# Estimated bytes of one post id when shipped to every task.
ID_ROW_BYTES = 24


# ---- clustering runs ---------------------------------------------------------------------------

def assignments(spark: SparkSession, root: str, version: str, k: int) -> DataFrame | None:
    """Labels of the stored run; a post whose stored vectors differ can be in two clusters."""
    return store.read_snapshot(spark, root, ASSIGNMENTS, f"assignments/{version}/k{k}")


def centres(spark: SparkSession, root: str, version: str, k: int) -> DataFrame | None:
    """Centre and size of every cluster of the stored run; the centre of an empty one is NULL."""
    return store.read_snapshot(spark, root, CENTRES, f"centres/{version}/k{k}")


def topics(spark: SparkSession, root: str) -> DataFrame | None:
    """The topic table with the keywords of all runs."""
    return store.read_snapshot(spark, root, CLUSTER_TOPICS, "cluster_topics")


def publish_clustering_run(spark: SparkSession, vectors: DataFrame, posts: DataFrame, model_terms: DataFrame, start_topics: DataFrame,
                           root: str, version: str = DEFAULT_VERSION, k: int = 12, topn: int = 10, stop_words=None) -> None:
    """Cluster every stored vector of a version and store labels, centres and keywords under (version, k).

    Keywords go into the topic table, which begins as `start_topics`. Runs of other versions and k stay as they are.
    """
    pts = store.cut_lineage(version_points(vectors, posts, version))
    if pts.isEmpty():
        labelled = pts.withColumn("cluster_id", F.lit(None).cast("int"))
    else:
        labelled = store.cut_lineage(md.kmeans_dense(pts, k)[0])
    stats = cl.cluster_means(labelled.select("vector", "cluster_id"), k, vo.version_length(vectors, version) or 0)
    members = labelled.select(F.col("post_row_id").alias("id"), "cluster_id").distinct()
    texts = posts.select("id", "clean_text").join(members, "id", "left_semi")
    ranked = kw.rank_keywords(kw.term_means(texts, members, model_terms, version, stop_words), topn)

    def of_run(df: DataFrame) -> DataFrame:
        return df.withColumns({"model_version": F.lit(version), "k": F.lit(k)})

    new_topics = of_run(kw.format_terms(spark, ranked, k)).withColumn("created_at", F.lit(run_timestamp()).cast("timestamp_ntz"))
    sizes = spark.createDataFrame([(c, n, mean if n else None) for c, (n, mean) in enumerate(stats)],
                                  "cluster_id int, size bigint, centre array<double>")
    stored = topics(spark, root)
    store.write_together({
        f"assignments/{version}/k{k}": of_run(labelled).select(*ASSIGNMENTS.fieldNames()),
        f"centres/{version}/k{k}": of_run(sizes).select(*CENTRES.fieldNames()),
        "cluster_topics": mg.upsert_by_key(start_topics if stored is None else stored, store.cut_lineage(new_topics),
                                           ["model_version", "k", "cluster_id"]),
    }, root)


def run_topic_index(spark: SparkSession, root: str, posts: DataFrame, version: str, k: int, n_recent: int = 5) -> DataFrame:
    """The stored run as a topic index, from which `search.answer` routes searches and describes their topics."""
    labels = assignments(spark, root, version, k)
    recent = (cl.recent_cluster_posts(mg.with_run_labels(posts, labels), k, n_recent).groupBy("cluster_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "title", "post_url"))).alias("r"))
              .select("cluster_id", F.transform("r", lambda s: F.struct(s["title"].alias("title"), s["post_url"].alias("post_url"))).alias("recent")))
    stored = centres(spark, root, version, k)
    width = stored.agg(F.max(F.size("centre"))).first()[0] or 0
    return (stored.join(cl.topic_lookup(spark, topics(spark, root), version, k), "cluster_id").join(recent, "cluster_id", "left")
            .select("cluster_id", F.coalesce(vx.l2_normalize("centre"), vx.zero_vector_col(width)).alias("centroid"), "size", "top_terms",
                    F.coalesce("recent", F.array().cast("array<struct<title:string,post_url:string>>")).alias("recent")))


def publish_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Size, centre and keywords of each of the 12 clusters that a run over all stored vectors finds and publishes."""
    t = Tables(spark, base)
    root = store.work_root(spark, "publish_clustering")
    publish_clustering_run(spark, t.post_vectors, t.posts, t.model_terms, t.cluster_topics, root, DEFAULT_VERSION, 12, 10)
    return (centres(spark, root, DEFAULT_VERSION, 12).join(cl.topic_lookup(spark, topics(spark, root), DEFAULT_VERSION, 12), "cluster_id")
            .select("cluster_id", "size", "centre", "top_terms"))


# ---- incremental embedding -----------------------------------------------------------------------

def due_posts(posts: DataFrame, before: DataFrame, vectors: DataFrame, version: str) -> DataFrame:
    """(id, clean_text) of eligible posts that are new, have another text than `before`, or have no vector of the version."""
    old = before.select("id", F.coalesce("clean_text", F.lit("")).alias("old_text"))
    embedded = vo.version_slice(vectors, version).select(F.col("post_row_id").alias("id"), F.lit(True).alias("embedded")).distinct()
    return (po.eligible_posts(posts).join(old, "id", "left").join(embedded, "id", "left")
            .where(F.col("embedded").isNull() | ~F.col("old_text").eqNullSafe(F.col("clean_text")))
            .select("id", "clean_text"))


def sync_embeddings_run(spark: SparkSession, posts: DataFrame, updates: DataFrame, vectors: DataFrame, model_terms: DataFrame,
                        root: str, version: str = DEFAULT_VERSION, stop_words=None) -> DataFrame:
    """Merge the change feed into the post store and embed what it made new, changed or left without a vector.

    The stored model is used as it is. Publishes the merged store and the version's vectors, in which new vectors replace
    all older ones of their posts, and returns the new vectors. Unusable deliveries are stored as `quarantine`.
    """
    merged = store.cut_lineage(mg.merge_posts(posts, mg.ok_updates(updates), ["update_id"]))
    due = store.cut_lineage(due_posts(merged, posts, vectors, version))
    fresh = store.cut_lineage(
        tfidf.embed_texts(due, model_terms, version, "id", "clean_text", stop_words)
        .select(F.col("id").alias("post_row_id"), F.lit(METHOD).alias("method"), F.size("vector").alias("dim"), "vector",
                F.lit(version).alias("model_version")))
    replaced = small_side(fresh.select("post_row_id"), ID_ROW_BYTES)
    kept = vo.version_slice(vectors, version).join(replaced, "post_row_id", "left_anti").select(*POST_VECTORS.fieldNames())
    stamped = fresh.withColumn("created_at", F.lit(run_timestamp()).cast("timestamp_ntz"))
    store.write_together({"posts": merged, f"post_vectors/{version}": kept.unionByName(stamped), "quarantine": mg.bad_updates(updates)}, root)
    return fresh


def synced_tables(spark: SparkSession, root: str, posts: DataFrame, vectors: DataFrame, version: str) -> tuple[DataFrame, DataFrame]:
    """Posts and vectors as the last sync left them; the given ones before the first."""
    stored = store.read_snapshot(spark, root, POSTS, "posts")
    return (posts if stored is None else stored), vectors_after_refit(vectors, root, version)


def sync_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The vectors that one sync of the stored tables with the change feed has to make."""
    t = Tables(spark, base)
    return sync_embeddings_run(spark, t.posts, t.post_updates, t.post_vectors, t.model_terms, store.work_root(spark, "sync_embeddings"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_DUE_SQL = (f"SELECT s.id, s.clean_text FROM ({mg.APPLY_POST_UPDATES_SQL}) s LEFT JOIN posts p USING (id) WHERE s.clean_text <> '' AND NOT "
            "coalesce(s.is_ad, false) AND (p.id IS NULL OR coalesce(p.clean_text, '') <> s.clean_text OR s.id NOT IN "
            f"(SELECT post_row_id FROM post_vectors WHERE model_version = '{DEFAULT_VERSION}'))")

SYNC_EMBEDDINGS_SQL = (f"WITH due AS MATERIALIZED ({_DUE_SQL}), " + tfidf.embed_sql("SELECT * FROM due", "id", "clean_text", DEFAULT_VERSION) +
                       f" SELECT id AS post_row_id, '{METHOD}' AS method, CAST(len(vector) AS INTEGER) AS dim, vector, "
                       f"'{DEFAULT_VERSION}' AS model_version FROM emb")
