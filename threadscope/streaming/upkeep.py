"""Corpus statistics kept current from the change feed, without recounting the corpus.

Every post contributes something to the totals: its words to the vocabulary, its vector to a topic's centre. When a
newer update of a post arrives, what the post contributed before is subtracted and what it contributes now is added.
A batch therefore costs its own posts and one filtered read of what these posts contributed; older and repeated
updates change nothing, and the totals do not depend on how updates fall into batches.

Each batch first appends its changes to the totals and then its posts' states, once per batch id. A batch that is
replayed after a stop finds the states as they were before it, or its changes already in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions import vectors as vx
from threadscope.operators import clusters as cl
from threadscope.operators import merge as mg
from threadscope.operators import search as se
from threadscope.operators import tfidf
from threadscope.operators import vectors as vo
from threadscope.operators.posts import not_ad
from threadscope.operators.sizing import small_side
from threadscope.sources import store
from threadscope.sources.tables import POST_UPDATES
from threadscope.streaming import changes
from threadscope.streaming.feeds import file_stream, run_batches

# The update id of a stored post that no update has touched yet.
BEFORE_UPDATES = -(1 << 63)


def newest_states(rows: DataFrame) -> DataFrame:
    """Per post, the state after its newest update."""
    values = [c for c in rows.columns if c != "post_id"]
    return (rows.groupBy("post_id").agg(F.max_by(F.struct(*values), F.col("update_id")).alias("s"))
            .select("post_id", *[F.col(f"s.{c}").alias(c) for c in values]))


def _turnover(fresh: DataFrame, root: str) -> DataFrame:
    """States that `fresh` brings (sign 1) and those they replace (sign -1); outdated updates bring nothing."""
    spark = fresh.sparkSession
    keys = small_side(fresh.select("post_id"), mg.KEY_ROW_BYTES)

    def of_these(rows: DataFrame) -> DataFrame:
        return newest_states(rows.join(keys, "post_id", "left_semi"))

    stored = store.read_snapshot(spark, root, snapshot="start")
    since = changes.read(spark, f"{root}/states", of_these)
    old = store.cut_lineage(of_these(stored if since is None else stored.unionByName(since)))
    at = old.select("post_id", F.col("update_id").alias("old_id"))
    newer = fresh.join(at, "post_id", "left").where("old_id IS NULL OR update_id > old_id").drop("old_id")
    gone = old.join(newer.select("post_id"), "post_id", "left_semi")
    return newer.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))


def totals(spark: SparkSession, root: str, add_up: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The totals with every change so far."""
    start = store.read_snapshot(spark, root, snapshot="totals")
    since = changes.read(spark, f"{root}/totals", add_up)
    return start if since is None else add_up(start.unionByName(since))


def keep_totals(spark: SparkSession, landing: str, state: Callable[[DataFrame], DataFrame], measure: Callable[[DataFrame], DataFrame],
                add_up: Callable[[DataFrame], DataFrame], publish: Callable[[str], None], root: str, checkpoint: str,
                max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Follow the change feed in `landing` and keep totals of the posts' states.

    `state` turns the latest updates of some posts into states (post_id, update_id, ...), `measure` turns states with a
    `sign` into changes of the totals, `add_up` sums changes, and `publish` writes a result named after the batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = store.cut_lineage(state(mg.latest_update_per_post(mg.ok_updates(batch))))
        if not changes.is_appended(spark, f"{root}/totals", batch_id):
            changes.append(add_up(measure(_turnover(fresh, root))), f"{root}/totals", batch_id, add_up)
        if not changes.is_appended(spark, f"{root}/states", batch_id):
            changes.append(fresh, f"{root}/states", batch_id, newest_states)
        publish(store.batch_name(batch_id))

    return run_batches(file_stream(spark, landing, POST_UPDATES, max_files), handle, checkpoint, available_now)


def _seed(root: str, start: DataFrame, measure: Callable[[DataFrame], DataFrame], add_up: Callable[[DataFrame], DataFrame],
          **more: DataFrame) -> None:
    """Publish the states of the stored posts and their totals, once."""
    if store.snapshot_path(start.sparkSession, root, "start") is None:
        start = store.cut_lineage(start)
        store.write_together({"start": start, "totals": add_up(measure(start.withColumn("sign", F.lit(1)))), **more}, root)


# ---- vocabulary --------------------------------------------------------------------------------

def _text_states(posts: DataFrame) -> DataFrame:
    """A post's model text; NULL while it has none or is an ad, and so is not part of the corpus."""
    return posts.select("post_id", "update_id", F.when(not_ad() & (F.col("clean_text") != ""), F.col("clean_text")).alias("text"))


def _add_terms(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df")).where("df != 0 OR cf != 0")


def _term_changes(states: DataFrame, stop_words: Sequence[str] | None) -> DataFrame:
    """(term, cf, df) that the texts add or take away; the row without a term counts the texts themselves."""
    texts = states.where("text IS NOT NULL").select(F.struct("post_id", "sign").alias("doc"), "text")
    counts = tfidf.doc_term_counts(texts, "doc", "text", stop_words)
    terms = counts.select("term", (F.col("count") * F.col("doc.sign")).alias("cf"), F.col("doc.sign").cast("long").alias("df"))
    return terms.unionByName(texts.select(F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("cf"),
                                          F.col("doc.sign").cast("long").alias("df")))


def vocabulary_stream(spark: SparkSession, landing: str, posts: DataFrame, root: str, checkpoint: str, min_df: int = 5,
                      max_df: float | None = 0.7, max_features: int | None = 5000, stop_words: Sequence[str] | None = None,
                      max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the vocabulary of the post store current; `current_vocabulary` reads it after any batch.

    An edited post counts with its latest text only; a post that becomes an ad or loses its text leaves the corpus.
    """
    def measure(states: DataFrame) -> DataFrame:
        return _term_changes(states, stop_words)

    def publish(name: str) -> None:
        counted = totals(spark, root, _add_terms)
        texts = counted.where("term IS NULL").first()
        kept = tfidf.select_terms(counted.where("term IS NOT NULL"), texts["df"] if texts else 0, min_df, max_df, max_features)
        store.write_snapshot(kept, f"{root}/vocabulary", name, once=True)

    _seed(root, _text_states(posts.withColumn("update_id", F.lit(BEFORE_UPDATES))), measure, _add_terms)
    publish("before-updates")
    return keep_totals(spark, landing, _text_states, measure, _add_terms, publish, root, checkpoint, max_files, available_now)


def current_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """(term, term_idx, cf, df, idf) after the last batch."""
    return store.read_snapshot(spark, f"{root}/vocabulary")


# ---- topic centres -----------------------------------------------------------------------------

def _vector_sum(vector: Column) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def _add_members(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cluster_id").agg(F.sum("size").alias("size"), F.sum("streamed").alias("streamed"), _vector_sum(F.col("total")).alias("total"))


def _member_changes(states: DataFrame) -> DataFrame:
    """What the posts' vectors add to their topics or take away; posts outside all topics have no cluster_id."""
    return (states.where("cluster_id IS NOT NULL")
            .select("cluster_id", *[(F.col(c) * F.col("sign")).alias(c) for c in ("size", "streamed")],
                    F.transform("total", lambda x: x * F.col("sign")).alias("total")))


def centres_stream(spark: SparkSession, landing: str, posts: DataFrame, vectors: DataFrame, model_terms: DataFrame, root: str,
                   checkpoint: str, version: str, k: int = 8, stop_words: Sequence[str] | None = None,
                   max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the centres of a stored clustering current without a refit; `current_centres` reads them after any batch.

    A post's first update takes its stored vectors out of its topic. Its latest text is then embedded with the stored
    model and joins the nearest of the stored centres, unless the post is an ad or has no known term.
    """
    if store.snapshot_path(spark, root, "start") is None:
        length = vo.version_length(vectors, version) or 0
        members = cl.members(vectors, posts, version, k, length)
        of_posts = (members.groupBy("post_row_id", "cluster_id").agg(F.count(F.lit(1)).alias("size"), _vector_sum(F.col("vector")).alias("total"))
                    .join(posts.select(F.col("id").alias("post_row_id"), "post_id"), "post_row_id")
                    .select("post_id", F.lit(BEFORE_UPDATES).alias("update_id"), "cluster_id", "size", F.lit(0).cast("long").alias("streamed"), "total"))
        _seed(root, of_posts, _member_changes, _add_members, centres=cl.cluster_centroids(spark, vectors, posts, version, k))
    stored = store.cut_lineage(store.read_snapshot(spark, root, snapshot="centres"))
    routes = se.centroids(stored)

    def states(latest: DataFrame) -> DataFrame:
        latest = store.cut_lineage(latest.select("post_id", "update_id", "clean_text", not_ad().alias("counts")))
        embedded = tfidf.embed_texts(latest.where("counts"), model_terms, version, "post_id", "clean_text", stop_words)
        routed = se.route(embedded.where("matched"), routes)
        one = F.when(F.col("cluster_id").isNotNull(), F.lit(1).cast("long"))
        return (latest.join(routed, "post_id", "left")
                .select("post_id", "update_id", "cluster_id", one.alias("size"), one.alias("streamed"), F.col("vector").alias("total")))

    def publish(name: str) -> None:
        now = totals(spark, root, _add_members).where("size > 0")
        width = len(routes[0]) if routes else 0
        mean = F.transform("total", lambda x: x / F.col("now.size"))
        kept = (stored.alias("stored").join(F.broadcast(now).alias("now"), "cluster_id", "left")
                .select("cluster_id", *[F.coalesce(f"now.{c}", F.lit(0)).cast("long").alias(c) for c in ("size", "streamed")],
                        F.coalesce(vx.l2_normalize(mean), vx.zero_vector_col(width)).alias("centroid"), F.col("stored.centroid").alias("before")))
        moved = F.element_at(vx.cosine_distance_to_each("centroid", F.array("before")), 1)
        store.write_snapshot(kept.select("cluster_id", "size", "streamed", "centroid", moved.alias("moved")), f"{root}/current", name, once=True)

    publish("before-updates")
    return keep_totals(spark, landing, states, _member_changes, _add_members, publish, root, checkpoint, max_files, available_now)


def current_centres(spark: SparkSession, root: str) -> DataFrame:
    """Per topic after the last batch: size, members that came from updates, centre, and cosine distance to the stored centre."""
    return store.read_snapshot(spark, f"{root}/current")
