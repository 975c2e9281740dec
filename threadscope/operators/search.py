"""Topic search: route texts to the nearest cluster centre of a stored model and describe it.

The model (vocabulary, idf and basis rows, capped at the vocabulary size) and
the K centroids are model-sized; the texts stream past them row by row with no
shuffle beyond the per-text term counting, so the same plan serves a batch of
queries, a micro-batch of a stream, or every post of the store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import text as tx
from threadscope.functions import vectors as vx
from threadscope.functions.arrays import matrix_of, significant, unit_rows
from threadscope.functions.leaders import Leaders
from threadscope.operators import clusters as cl
from threadscope.operators import tfidf
from threadscope.operators import vectors as vo
from threadscope.operators.posts import eligible_posts
from threadscope.operators.sizing import small_side
from threadscope.sources.store import cut_lineage


def route(embedded: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add cluster_id and distance: least cosine distance, ties (12 digits) to the lowest id.

    A task compares many vectors with all centres in one matrix product; a zero vector is at distance 1 from each.
    """
    schema = T.StructType([*embedded.schema.fields, T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    centres = unit_rows(np.array(centroids, np.float64).reshape(len(centroids), -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit_rows(matrix_of(batch.column("vector")))
            # Without a stored model or labelled vectors, one side has no dimensions and is like zero vectors.
            alike = vectors @ centres.T if vectors.shape[1] and centres.shape[1] else np.zeros((len(vectors), len(centres)))
            distances = 1 - alike
            best = np.argmin(significant(distances), axis=1)
            found = [pa.array(best.astype(np.int32)), pa.array(distances[np.arange(len(best)), best])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)

    return embedded.mapInArrow(run, schema)


def nearest_topic(texts: DataFrame, model_terms: DataFrame, centres: list[list[float]], version: str,
                  key: str = "query_id", text: str = "text", stop_words: Sequence[str] | None = None) -> DataFrame:
    """(key, cluster_id, distance, matched) for every text, given the centres of a stored model."""
    emb = tfidf.embed_texts(texts, model_terms, version, key, text, stop_words)
    return route(emb, centres).select(key, "cluster_id", "distance", "matched")


def nearest_cluster(texts: DataFrame, model_terms: DataFrame, vectors: DataFrame, posts: DataFrame,
                    version: str, k: int = 8, key: str = "query_id", text: str = "text",
                    stop_words: Sequence[str] | None = None) -> DataFrame:
    """(key, cluster_id, distance, matched) for every text, blank and NULL ones included."""
    _, _, cents = cl.centroid_model(vectors, posts, version, k)
    return nearest_topic(texts, model_terms, cents, version, key, text, stop_words)


def topic_index(spark: SparkSession, vectors: DataFrame, posts: DataFrame, topics: DataFrame,
                version: str, k: int, n_recent: int = 5) -> DataFrame:
    """One row per cluster id in [0, k): centroid, size, stored keywords and newest posts as (title, post_url).

    Stored beside a model, it is all that a search needs besides the vocabulary.
    """
    kw = cl.topic_lookup(spark, topics, version, k)
    recent = (cl.recent_cluster_posts(posts, k, n_recent)
              .groupBy("cluster_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "title", "post_url"))).alias("r"))
              .select("cluster_id", F.transform("r", lambda s: F.struct(s["title"].alias("title"),
                                                                         s["post_url"].alias("post_url")))
                      .alias("recent")))
    empty = F.array().cast("array<struct<title:string,post_url:string>>")
    return (cl.cluster_centroids(spark, vectors, posts, version, k)
            .join(kw, "cluster_id").join(recent, "cluster_id", "left")
            .select("cluster_id", "centroid", "size", "top_terms", F.coalesce("recent", empty).alias("recent")))


def centroids(index: DataFrame) -> list[list[float]]:
    """The k centres of a topic index, by cluster id."""
    return [r["centroid"] for r in index.select("cluster_id", "centroid").orderBy("cluster_id").collect()]


def answer(queries: DataFrame, model_terms: DataFrame, index: DataFrame, version: str,
           stop_words: Sequence[str] | None = None) -> DataFrame:
    """Each query's topic with its distance, size, keywords and newest posts, from a topic index of k rows."""
    routed = nearest_topic(queries, model_terms, centroids(index), version, stop_words=stop_words)
    return (routed.join(F.broadcast(index.drop("centroid")), "cluster_id", "left")
            .select("query_id", "cluster_id", "distance", "matched", "size", "top_terms", "recent"))


def topic_search(spark: SparkSession, queries: DataFrame, model_terms: DataFrame, vectors: DataFrame,
                 posts: DataFrame, topics: DataFrame, version: str, k: int = 8,
                 stop_words: Sequence[str] | None = None) -> DataFrame:
    """Each query's topic with its distance, size, keywords and five newest posts, from the stored labels."""
    index = cut_lineage(topic_index(spark, vectors, posts, topics, version, k))
    return answer(queries, model_terms, index, version, stop_words)


# More than single-precision cosines of unit vectors can be wrong by.
SINGLE_ERROR = 1e-5

# Search texts that are sent to every task at once, and posts that a task compares with them at once.
BLOCK_QUERIES, SLICE_POSTS = 16_384, 256


def nearest_posts(queries: DataFrame, model_terms: DataFrame, vectors: DataFrame, posts: DataFrame, version: str, n: int = 5,
                  stop_words: Sequence[str] | None = None, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, id, title, post_url, distance): the n stored posts closest in meaning to each search text.

    Distance is 1 - cosine, to 12 decimals; ties go to the lower id. A post with several vectors counts once, at its
    least distance. A text without a known term finds nothing.

    Equal texts are searched once. They come in blocks of bounded size, each sent to every task; a task multiplies
    its posts' vectors with the whole block and keeps n posts per text, so no row is made per text and post.
    """
    texts = queries.select("query_id", tx.lower_squeezed("text").alias("norm"))
    embedded = tfidf.embed_texts(texts.select("norm").distinct(), model_terms, version, "norm", "norm", stop_words)
    searches = cut_lineage(cut_lineage(embedded.where("matched")).select(F.monotonically_increasing_id().alias("search"), "norm", "vector"))
    width = tfidf.basis_width(model_terms, version)
    stored = (vo.version_slice(vectors, version).where((F.size("vector") == width) & ~vx.is_zero("vector"))
              .join(posts.select(F.col("id").alias("post_row_id")), "post_row_id", "left_semi"))
    candidates = cut_lineage(stored.groupBy("post_row_id").agg(F.collect_set("vector").alias("vectors")))

    blocks = -(-searches.count() // block_queries)
    found = queries.sparkSession.createDataFrame([], "search long, id long, distance double")
    for block in range(blocks):
        some = searches.where(F.pmod(F.xxhash64("norm"), F.lit(blocks)) == block).select("search", "vector").toArrow()
        if some.num_rows:
            found = found.union(_closest(candidates, some, n))
    order = Window.partitionBy("search").orderBy("distance", "id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return (top.join(posts.select("id", "title", "post_url"), "id")
            .join(searches.select("search", "norm"), "search").join(texts, "norm")
            .select("query_id", "rank", "id", "title", "post_url", "distance"))


def _closest(candidates: DataFrame, searches: pa.Table, n: int) -> DataFrame:
    """(search, id, distance): each task's n closest posts for every search of a block.

    Single-precision products rule out most pairs; the others get their exact distance.
    """
    names = searches["search"].to_numpy()
    matrix = searches["vector"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)
    shared = candidates.sparkSession.sparkContext.broadcast((names, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = shared.value
        rough = wanted.astype(np.float32)
        best = Leaders(len(names), n, np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_POSTS):
                part = batch.slice(start, SLICE_POSTS)
                own = part.column("vectors")
                rows = own.flatten().flatten().to_numpy().reshape(-1, wanted.shape[1])
                rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                post_of = np.repeat(np.arange(part.num_rows), np.diff(own.offsets.to_numpy()))
                least = (1 - best.limits - SINGLE_ERROR).astype(np.float32)
                search, row = np.nonzero(rough @ rows.astype(np.float32).T >= least[:, None])
                if not len(search):
                    continue
                if len(search) * 32 > len(names) * len(rows):
                    cosine = (wanted @ rows.T)[search, row]
                else:
                    cosine = np.einsum("ij,ij->i", wanted[search], rows[row])
                # A post with several vectors counts at its least distance.
                cell = search * part.num_rows + post_of[row]
                firsts = np.flatnonzero(np.diff(cell, prepend=-1))
                search, post = np.divmod(cell[firsts], part.num_rows)
                best.add(search, np.minimum.reduceat(np.round(1 - cosine, 12), firsts), part.column("post_row_id").to_numpy()[post])
        search, ids, distance = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[search], ids, distance)], names=["search", "id", "distance"])

    return candidates.mapInArrow(run, "search long, id long, distance double")


def query_topic_counts(spark: SparkSession, queries: DataFrame, model_terms: DataFrame, vectors: DataFrame,
                       posts: DataFrame, version: str, k: int = 8,
                       stop_words: Sequence[str] | None = None) -> DataFrame:
    """Per cluster id in [0, k): matched queries routed there and their distinct normalised texts."""
    # Materialised: the joins below would otherwise filter on cluster_id, and so route every text again for each filter.
    routed = cut_lineage(nearest_cluster(queries, model_terms, vectors, posts, version, k, "query_id", "text", stop_words)
                         .where("matched").select("query_id", "cluster_id"))
    q = queries.select("query_id", tx.lower_squeezed("text").alias("norm"))
    counts = (routed.join(q, "query_id")
              .groupBy("cluster_id")
              .agg(F.count(F.lit(1)).alias("n_queries"), F.countDistinct("norm").alias("n_distinct_texts")))
    return (cl.cluster_ids(spark, k).join(counts, "cluster_id", "left")
            .select("cluster_id", F.coalesce("n_queries", F.lit(0)).cast("long").alias("n_queries"),
                    F.coalesce("n_distinct_texts", F.lit(0)).cast("long").alias("n_distinct_texts")))


def unmatched_queries(queries: DataFrame, model_terms: DataFrame, version: str,
                      stop_words: Sequence[str] | None = None) -> DataFrame:
    """Non-blank normalised search texts sharing no term with the version's vocabulary."""
    q = queries.select("query_id", "text", "submitted_at", tx.lower_squeezed("text").alias("text_norm"))
    q = q.where(F.col("text_norm") != F.lit(""))
    known = (tfidf.doc_term_counts(q, "query_id", "text", stop_words)
             .join(small_side(tfidf.stored_model(model_terms, version).select("term"), tfidf.TERM_ROW_BYTES),
                   "term", "left_semi")
             .select("query_id").distinct())
    return (q.join(known, "query_id", "left_anti")
            .groupBy("text_norm")
            .agg(F.count(F.lit(1)).alias("n_queries"), F.min("submitted_at").alias("first_submitted_at")))


def assign_new_posts(posts: DataFrame, model_terms: DataFrame, vectors: DataFrame, version: str,
                     k: int = 8, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Unlabelled eligible posts routed to the stored model's nearest centroid, without refitting."""
    unl = posts.where(F.col("cluster_id").isNull())
    texts = eligible_posts(unl)
    return nearest_cluster(texts, model_terms, vectors, posts, version, k, "id", "clean_text", stop_words)


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def _routed_sql(texts: str, key: str, text: str, version: str = "tfidf_svd_v2", k: int = 8) -> str:
    """CTEs up to routed (key, cluster_id, distance, matched)."""
    centres = cl._centre_sql(version, k)
    emb = tfidf.embed_sql(texts, key, text, version)
    return (centres + ", " + emb +
            f", cd AS (SELECT embm.{key}, allc.cluster_id, embm.matched, CASE WHEN NOT embm.matched OR "
            "list_bool_and(list_transform(allc.centroid, lambda x: x = 0)) THEN 1.0 ELSE 1.0 - "
            "list_dot_product(embm.vector, allc.centroid) / (sqrt(list_sum(list_transform(embm.vector, lambda x: x * x))) "
            "* sqrt(list_sum(list_transform(allc.centroid, lambda x: x * x)))) END AS distance FROM embm, allc), "
            f"routed AS (SELECT {key}, cluster_id, distance, matched FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY round(distance, 12), cluster_id) AS rn FROM cd) WHERE rn = 1)")


NEAREST_CLUSTER_SQL = (_routed_sql("SELECT query_id, text FROM topic_queries", "query_id", "text") +
                       " SELECT query_id, cluster_id, distance, matched FROM routed")

ASSIGN_NEW_POSTS_SQL = (_routed_sql("SELECT id, clean_text FROM posts WHERE cluster_id IS NULL AND clean_text IS NOT "
                                    "NULL AND clean_text <> '' AND NOT coalesce(is_ad, false)", "id", "clean_text") +
                        " SELECT id, cluster_id, distance, matched FROM routed")

QUERY_TOPIC_COUNTS_SQL = (_routed_sql("SELECT query_id, text FROM topic_queries", "query_id", "text") +
                          ", qn AS (SELECT query_id, " + tx.NORMALIZE_SQL.format(x="lower(coalesce(text, ''))") +
                          " AS norm FROM topic_queries), agg AS (SELECT cluster_id, count(*) AS n_queries, "
                          "count(DISTINCT norm) AS n_distinct_texts FROM routed JOIN qn USING (query_id) WHERE matched "
                          "GROUP BY 1) SELECT CAST(r.range AS INTEGER) AS cluster_id, coalesce(a.n_queries, 0) AS "
                          "n_queries, coalesce(a.n_distinct_texts, 0) AS n_distinct_texts FROM range(8) r LEFT JOIN "
                          "agg a ON a.cluster_id = r.range")

SEARCH_POSTS_SQL = ("WITH " + tfidf.embed_sql("SELECT query_id, text FROM topic_queries", "query_id", "text", "tfidf_svd_v2") +
                    ", cand AS (SELECT post_row_id AS id, vector FROM post_vectors WHERE model_version = 'tfidf_svd_v2' AND "
                    "post_row_id IN (SELECT id FROM posts) AND len(vector) = (SELECT n FROM width) AND NOT "
                    "list_bool_and(list_transform(vector, lambda x: x = 0))), d AS (SELECT query_id, id, "
                    "min(round(1 - list_cosine_similarity(e.vector, c.vector), 12)) AS distance FROM embm e, cand c WHERE matched "
                    "GROUP BY 1, 2), r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d) "
                    "SELECT query_id, rank, id, title, post_url, distance FROM r JOIN posts USING (id) WHERE rank <= 5")

UNMATCHED_QUERIES_SQL = ("WITH q AS (SELECT query_id, text, submitted_at, " +
                         tx.NORMALIZE_SQL.format(x="lower(coalesce(text, ''))") + " AS text_norm FROM topic_queries), "
                         "qq AS (SELECT * FROM q WHERE text_norm <> ''), "
                         "known AS (SELECT DISTINCT query_id FROM (SELECT query_id, unnest(" + tx.tokens_sql("text") +
                         ") AS term FROM qq) JOIN (SELECT term FROM model_terms WHERE model_version = 'tfidf_svd_v2') "
                         "USING (term)) SELECT text_norm, count(*) AS n_queries, min(submitted_at) AS "
                         "first_submitted_at FROM qq WHERE query_id NOT IN (SELECT query_id FROM known) GROUP BY 1")
