"""Model jobs: embed, cluster, describe and project topics, and the full refresh cycle.

Each job reads stored tables, fits on Spark, and writes its outputs as new
published snapshots under a work folder of the shared checkpoint directory.
"""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.functions import vectors as vx
from threadscope.operators import clusters as cl
from threadscope.operators import continuity, cooccurrence
from threadscope.operators import keywords as kw
from threadscope.operators import merge as mg
from threadscope.operators import models as md
from threadscope.operators import posts as po
from threadscope.operators import search as se
from threadscope.operators import tfidf
from threadscope.operators import vectors as vo
from threadscope.operators.sizing import small_side
from threadscope.plans.jobs import DEFAULT_VERSION, run_timestamp
from threadscope.sources import store
from threadscope.sources.tables import MODEL_TERMS, POST_VECTORS, Tables

log = logging.getLogger(__name__)

METHOD = "tfidf+svd"

# Estimated bytes of one (id, cluster_id) label row when shipped to every task.
LABEL_ROW_BYTES = 32


@contextmanager
def stage(name: str, timings: dict | None = None):
    """Log (and record) how long one stage of a job took."""
    t0 = time.time()
    yield
    took = time.time() - t0
    if timings is not None:
        timings[name] = took
    log.info("stage %s took %.1f s", name, took)


class CorpusTooSmall(ValueError):
    """Raised by fits that need at least two documents and two dimensions."""


# ---- truncated SVD of TF-IDF ------------------------------------------------------------------

def fit_lsa(docs: DataFrame, dim: int = 128, min_df: int = 5, max_df: float | None = 0.7,
            max_features: int | None = 5000, stop_words=None):
    """Fit vocabulary and basis on a corpus (id, clean_text).

    Returns (vocabulary rows, weights, basis DataFrame (term, term_idx, loading), width, n)
    or raises CorpusTooSmall when dim = min(DIM, n - 1, m - 1) is below 2.
    """
    spark = docs.sparkSession
    voc, counts = tfidf.corpus_vocabulary(docs, min_df, max_df, max_features, stop_words, materialize=True)
    vocab = store.cut_lineage(voc.terms)
    terms = vocab.select("term", "term_idx").orderBy("term_idx").collect()
    n, m = voc.n, len(terms)
    width = min(dim, n - 1, m - 1)
    if n < 2 or width < 2:
        raise CorpusTooSmall(f"cannot fit {dim} dimensions on {n} documents and {m} terms")
    weights = store.cut_lineage(tfidf.weigh(counts, vocab, max_terms=m))
    basis, _ = md.randomized_svd_basis(md.sparse_rows(weights), m, width)
    rows = [(t["term"], int(t["term_idx"]), [float(x) for x in basis[int(t["term_idx"])]]) for t in terms]
    basis_df = spark.createDataFrame(rows, "term string, term_idx int, loading array<double>")
    return vocab, weights, basis_df, width, n


def lsa_fit(spark: SparkSession, base: str) -> DataFrame:
    """Basis rows (term, term_idx, loading) of an uncentred truncated SVD of the eligible posts' TF-IDF."""
    docs = po.eligible_posts(Tables(spark, base).posts)
    try:
        _, _, basis, _, _ = fit_lsa(docs, 128)
    except CorpusTooSmall:
        return spark.createDataFrame([], "term string, term_idx int, loading array<double>")
    return basis


def embed(docs: DataFrame, version: str, dim: int = 128, stop_words=None):
    """(vectors (post_row_id, method, dim, vector, model_version), model rows) for a corpus."""
    vocab, weights, basis, width, _ = fit_lsa(docs, dim, stop_words=stop_words)
    z = tfidf.project(weights, basis, "id", width)
    vecs = (docs.select("id").join(z, "id", "left")
            .select(F.col("id").alias("post_row_id"), F.lit(METHOD).alias("method"),
                    F.lit(width).alias("dim"),
                    F.coalesce(vx.l2_normalize("z"), vx.zero_vector_col(width)).alias("vector"),
                    F.lit(version).alias("model_version")))
    model = (vocab.join(basis.select("term_idx", "loading"), "term_idx")
             .select(F.lit(version).alias("model_version"), "term", "term_idx", "df", "idf", "loading"))
    return vecs, model


def embed_corpus_job(spark: SparkSession, posts: DataFrame, root: str, version: str, limit: int | None = 5000,
                     dim: int = 128, stop_words=None) -> DataFrame | None:
    """Embed the newest eligible posts, store vocabulary, idf and basis under `version`, replace its vectors.

    Model and vectors become visible together, as vectors mean nothing in another basis. Returns the new vectors, or None (and writes nothing) when the corpus is too small.
    """
    corpus = po.latest_posts(posts, limit).select("id", "clean_text")
    if limit is not None:
        # The fit reads its corpus several times; `posts` may be a merge of the whole store, which is then done once.
        corpus = store.cut_lineage(corpus)
    try:
        vecs, model = embed(corpus, version, dim, stop_words)
    except CorpusTooSmall as e:
        log.warning("embedding skipped: %s", e)
        return None
    ts = run_timestamp()
    vecs = store.cut_lineage(vecs)
    new_rows = vecs.withColumn("created_at", F.lit(ts).cast("timestamp_ntz"))
    # Each version is its own table, so a refit replaces one version and rewrites nothing else.
    store.write_together({f"model_terms/{version}": model,
                          f"post_vectors/{version}": new_rows.select(*[f.name for f in POST_VECTORS.fields])}, root)
    return vecs


def stored_model_terms(spark: SparkSession, root: str, version: str) -> DataFrame | None:
    """The vocabulary and basis that the last embedding job stored under `version`."""
    return store.read_snapshot(spark, root, MODEL_TERMS, f"model_terms/{version}")


def vectors_after_refit(stored_vectors: DataFrame, root: str, version: str) -> DataFrame:
    """The vector table as readers see it after a refit: other versions as stored, `version` refitted."""
    spark = stored_vectors.sparkSession
    new = store.read_snapshot(spark, root, POST_VECTORS, f"post_vectors/{version}")
    others = stored_vectors.where(F.col("model_version") != F.lit(version))
    return others if new is None else others.unionByName(new)


def embed_corpus(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    root = store.work_root(spark, "embed_corpus")
    out = embed_corpus_job(spark, t.posts, root, DEFAULT_VERSION, 5000, 128)
    if out is None:
        return spark.createDataFrame([], "post_row_id bigint, method string, dim int, vector array<double>, "
                                         "model_version string")
    return out


# ---- K-Means ---------------------------------------------------------------------------------

def version_points(vectors: DataFrame, posts: DataFrame, version: str) -> DataFrame:
    length = vo.version_length(vectors, version)
    return vo.points(vectors, posts, version, length)


def kmeans_embeddings(spark: SparkSession, base: str, version: str = DEFAULT_VERSION, k: int = 12) -> DataFrame:
    """K-Means on every distinct stored vector of a version (with a post) at the version's length."""
    t = Tables(spark, base)
    pts = store.cut_lineage(version_points(t.post_vectors, t.posts, version))
    labelled, _, _ = md.kmeans_dense(pts, k)
    return labelled.select("post_row_id", "cluster_id")


def kmeans_fixed_start(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    pts = version_points(t.post_vectors, t.posts, DEFAULT_VERSION)
    return md.lloyd_fixed_start(pts, 8, 10)


def keep_topic_ids_job(spark: SparkSession, posts: DataFrame, vectors: DataFrame, root: str, version: str = DEFAULT_VERSION,
                       k: int = 8, iterations: int = 10) -> DataFrame:
    """Cluster a version's vectors anew, and number the clusters after the old topics they share most posts with.

    Writes the post store with the new labels; a post with vectors in several clusters takes the lowest of their ids.
    Returns (new_cluster, topic_id, size, kept): the posts in each cluster and how many of them keep their label.
    """
    found = md.lloyd_fixed_start(version_points(vectors, posts, version), k, iterations)
    sizes, shared = continuity.overlaps(found, posts, k)
    ids = continuity.best_numbering(shared)
    labels = found.groupBy(F.col("post_row_id").alias("id")).agg(
        F.min(F.element_at(F.array(*[F.lit(i) for i in ids]), F.col("cluster_id") + 1)).alias("cluster_id"))
    store.write_snapshot(mg.update_cluster_ids(posts, small_side(labels, LABEL_ROW_BYTES)), f"{root}/posts", f"{version}-k{k}")
    return spark.createDataFrame([(c, t, sizes[c], shared[c][t]) for c, t in enumerate(ids)],
                                 "new_cluster int, topic_id int, size bigint, kept bigint")


def keep_topic_ids(spark: SparkSession, base: str) -> DataFrame:
    """Recluster the stored vectors and keep topic ids stable, so that trends and keywords stay comparable."""
    t = Tables(spark, base)
    return keep_topic_ids_job(spark, t.posts, t.post_vectors, store.work_root(spark, "keep_topic_ids"))


def term_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Word vectors of the default vocabulary, learned from the words near each other in all eligible posts."""
    docs = po.eligible_posts(Tables(spark, base).posts)
    vocabulary, _ = tfidf.corpus_vocabulary(docs)
    return cooccurrence.term_vectors(docs, vocabulary.terms)


def cluster_balance(spark: SparkSession, pts: DataFrame, ks=(8, 10, 12)) -> DataFrame:
    """Per k: smallest and largest cluster (empty ones count 0), empty clusters and their ratio."""
    pts = store.cut_lineage(pts)
    rows = []
    for k in ks:
        labelled, _, _ = md.kmeans_dense(pts, k)
        got = {int(r["cluster_id"]): int(r["count"]) for r in labelled.groupBy("cluster_id").count().collect()}
        sizes = [got.get(c, 0) for c in range(k)]
        mx, mn = max(sizes), min(sizes)
        rows.append((k, mn, mx, sum(1 for s in sizes if s == 0), (mn / mx) if mx else 0.0))
    return spark.createDataFrame(rows, "k int, min_size bigint, max_size bigint, n_empty bigint, balance double")


def cluster_balance_by_k(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cluster_balance(spark, version_points(t.post_vectors, t.posts, DEFAULT_VERSION), (8, 10, 12))


def spread(rows: DataFrame) -> DataFrame:
    """Rows dealt over all cores: a limit leaves them in one partition, which an iterative fit would keep."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def cluster_embeddings_job(spark: SparkSession, posts: DataFrame, vectors: DataFrame, root: str,
                           version: str = DEFAULT_VERSION, k: int = 8, limit: int | None = 5000,
                           topn: int = 3, write_posts: bool = True) -> DataFrame:
    """Cluster a version's newest vectors, write labels, assignments and representatives; return labels.

    Without `write_posts` the labels are stored as assignments only, and no new post store is written.
    """
    length = vo.version_length(vectors, version)
    pts = vo.vectors_with_titles(vectors, posts, version, limit)
    if length is not None:
        pts = pts.where(F.size("vector") == F.lit(length))
    pts = store.cut_lineage(spread(pts))
    labelled, centres, _ = md.kmeans_dense(pts, k)
    labelled = store.cut_lineage(labelled)
    labels = labelled.select("post_row_id", "cluster_id")
    if write_posts:
        one_label = labels.groupBy("post_row_id").agg(F.min("cluster_id").alias("cluster_id"))
        # At most `limit` labels: shipped to every task when that bound is small, so the store is not shuffled.
        new_posts = mg.update_cluster_ids(posts, small_side(one_label.withColumnRenamed("post_row_id", "id"),
                                                            LABEL_ROW_BYTES, limit))
        store.write_snapshot(new_posts, f"{root}/posts", f"{version}-k{k}")
    store.write_snapshot(labels.select(F.lit(version).alias("model_version"), F.lit(k).alias("k"),
                                       "post_row_id", "cluster_id"), f"{root}/assignments", f"{version}-k{k}")
    reps = representatives_of(labelled, centres, topn)
    store.write_snapshot(reps, f"{root}/representatives", f"{version}-k{k}")
    return labels


def representatives_of(labelled: DataFrame, centres: list[list[float]], topn: int = 3) -> DataFrame:
    """The topn points nearest each fitted centre, with their titles."""
    from pyspark.sql import Window

    d = cl.distances_to_centres(labelled.drop("cluster_id"), centres)
    w = Window.partitionBy("cluster_id").orderBy(vx.round_sig("distance"), "post_row_id")
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= topn)
            .select("cluster_id", "rank", "post_row_id", "distance", tx.snippet("title", 120).alias("title_snip")))


def cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cluster_embeddings_job(spark, t.posts, t.post_vectors, store.work_root(spark, "cluster_embeddings"),
                                  DEFAULT_VERSION, 8, 5000)


def cluster_tfidf_direct_job(spark: SparkSession, posts: DataFrame, root: str, k: int = 5,
                             limit: int | None = 5000, topn: int = 3) -> DataFrame:
    """K-Means on the sparse TF-IDF of the newest posts (3,000 terms, no df bounds); labels written back."""
    from pyspark.sql import Window

    corpus = store.cut_lineage(spread(po.latest_posts(posts, limit).select("id", "clean_text")))
    voc, counts = tfidf.corpus_vocabulary(corpus, 1, None, 3000, materialize=True)
    vocab = store.cut_lineage(voc.terms)
    rows = store.cut_lineage(tfidf.sparse_features(corpus, vocab))
    labelled, centres, _ = md.kmeans_sparse(rows, k)
    labels = store.cut_lineage(labelled.select("id", "cluster_id"))
    store.write_snapshot(mg.update_cluster_ids(posts, small_side(labels, LABEL_ROW_BYTES, limit)), f"{root}/posts",
                         f"direct-k{k}")
    weights = store.cut_lineage(tfidf.weigh(counts, vocab, max_terms=3000))
    d = md.sparse_distances(weights, corpus, centres)
    w = Window.partitionBy("cluster_id").orderBy(vx.round_sig("distance"), "id")
    texts = posts.select("id", "title", "clean_text")
    reps = (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= topn)
            .join(texts, "id")
            .select("cluster_id", "rank", "id", "distance", tx.snippet("title", 120).alias("title_snip"),
                    tx.snippet("clean_text", 220).alias("text_snip")))
    store.write_snapshot(reps, f"{root}/representatives", f"direct-k{k}")
    return labels


def cluster_tfidf_direct(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cluster_tfidf_direct_job(spark, t.posts, store.work_root(spark, "cluster_tfidf_direct"), 5, 5000)


# ---- projection --------------------------------------------------------------------------------

def project_2d(vectors: DataFrame, posts: DataFrame, version: str) -> DataFrame:
    length = vo.version_length(vectors, version)
    pts = vo.labeled_vectors(vectors, posts, version)
    if length is not None:
        pts = pts.where(F.size("vector") == F.lit(length))
    pts = store.cut_lineage(pts)
    out, _, _ = md.pca_2d(pts, length or 0)
    return out.select("post_row_id", "cluster_id", "pc1", "pc2")


def project_clusters_2d(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    coords = project_2d(t.post_vectors, t.posts, DEFAULT_VERSION)
    root = store.work_root(spark, "coordinates")
    store.write_snapshot(coords, root, DEFAULT_VERSION)
    return store.read_snapshot(spark, root)


# ---- stored model round trip ------------------------------------------------------------------

def save_model(model_terms: DataFrame, root: str, version: str, tag: str) -> None:
    """Save the vocabulary and basis rows of `version` under `tag` (a new published snapshot of the tag)."""
    rows = model_terms.where(F.col("model_version") == F.lit(version)).withColumn("model_version", F.lit(tag))
    store.write_snapshot(rows.select(*[f.name for f in MODEL_TERMS.fields]), f"{root}/{tag}",
                         f"{tag}-{run_timestamp():%Y%m%dT%H%M%S}")


def load_model(spark: SparkSession, root: str, tag: str) -> DataFrame | None:
    return store.read_snapshot(spark, f"{root}/{tag}", MODEL_TERMS)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    root = store.work_root(spark, "models")
    save_model(t.model_terms, root, DEFAULT_VERSION, "copy_v2")
    save_model(t.model_terms, root, DEFAULT_VERSION, "copy_v2")
    return load_model(spark, root, "copy_v2")


# ---- full refresh cycle ------------------------------------------------------------------------

def refresh_cycle(spark: SparkSession, pages: DataFrame, posts: DataFrame, vectors: DataFrame,
                  topics: DataFrame, root: str, version: str = DEFAULT_VERSION, k: int = 12,
                  embed_limit: int | None = None, cluster_limit: int | None = None, topn: int = 10,
                  budget: int | None = None, clean_limit: int | None = None,
                  site_base: str = "https://forum.example.com") -> DataFrame:
    """One refresh: ingest pages, clean, embed, cluster, keywords, 2-D projection; publish one snapshot.

    Every landed page, pending post and eligible post is processed unless a limit is given. Returns the
    published topic rows of (version, k). Each stage's output is a snapshot under `root`; the cycle is published
    by a final marker naming them.
    """
    ingest_cycle_pages(spark, pages, posts, f"{root}/posts", budget, clean_limit, site_base)
    return refit_cycle(spark, store.read_snapshot(spark, f"{root}/posts"), vectors, topics, root, version, k,
                       embed_limit, cluster_limit, topn)


def ingest_cycle_pages(spark: SparkSession, pages: DataFrame, posts: DataFrame, posts_root: str, budget: int | None = None,
                       clean_limit: int | None = None, site_base: str = "https://forum.example.com",
                       snapshot: str = "ingest") -> None:
    """Merge landed pages into the post store, clean pending posts, and publish the store under posts_root."""
    from threadscope.operators import ingest
    from threadscope.sources import listing

    timings: dict[str, float] = {}
    with stage("ingest", timings):
        parsed = store.cut_lineage(listing.parse_pages(pages))
        rows = listing.listing_posts(parsed, site_base)
        if budget is not None:
            admitted = store.cut_lineage(ingest.admitted_pages(parsed, budget, 200))
            rows = ingest.admitted_rows(rows, admitted)
            order = ["crawl_id", "visit", "page_no", "page_id", "position"]
        else:
            order = ["page_id", "position"]
        merged = mg.merge_posts(posts, rows, order)
    with stage("clean", timings):
        cleaned, _ = mg.backfill_clean_text(merged, clean_limit, False)
        store.write_snapshot(cleaned, posts_root, snapshot)
    log.info("ingest stages: %s", {k: round(v, 1) for k, v in timings.items()})


def refit_cycle(spark: SparkSession, cur_posts: DataFrame, vectors: DataFrame, topics: DataFrame, root: str,
                version: str = DEFAULT_VERSION, k: int = 12, embed_limit: int | None = None,
                cluster_limit: int | None = None, topn: int = 10, write_posts: bool = True) -> DataFrame:
    """Embed, cluster, describe and project the current posts; publish the cycle and return its topic rows.

    Without `write_posts` the whole of `cur_posts` is read only twice, to choose the corpus and to fetch its posts.
    """
    ts = run_timestamp()
    timings: dict[str, float] = {}
    with stage("embed", timings):
        vecs = embed_corpus_job(spark, cur_posts, root, version, embed_limit, 128)
        if vecs is None:
            raise CorpusTooSmall("refresh found too few posts to embed")
        cur_vectors = vectors_after_refit(vectors, root, version)
        model_terms = stored_model_terms(spark, root, version)
        if not write_posts:
            # Only posts with a vector of this version get a label, and later stages read no others.
            fitted = vo.version_slice(cur_vectors, version).select(F.col("post_row_id").alias("id"))
            cur_posts = store.cut_lineage(cur_posts.join(small_side(fitted, LABEL_ROW_BYTES, embed_limit), "id", "left_semi")
                                          .select(*cur_posts.columns))

    with stage("cluster", timings):
        cluster_embeddings_job(spark, cur_posts, cur_vectors, f"{root}/clusters", version, k, cluster_limit,
                               write_posts=write_posts)
        # Later stages read this run's labels only: the store keeps older labels of posts outside the fit.
        lab_posts = mg.with_run_labels(cur_posts, store.read_snapshot(spark, f"{root}/clusters/assignments"))

    with stage("keywords", timings):
        terms = kw.format_topic_terms(spark, lab_posts, cur_vectors, model_terms, version, k, topn)
        new_topics = terms.select(F.lit(version).alias("model_version"), F.lit(k).alias("k"), "cluster_id",
                                  "top_terms", F.lit(ts).cast("timestamp_ntz").alias("created_at"))
        store.write_snapshot(mg.upsert_by_key(topics, store.cut_lineage(new_topics),
                                              ["model_version", "k", "cluster_id"]),
                             f"{root}/cluster_topics", "refresh")
    with stage("project", timings):
        coords = project_2d(cur_vectors, lab_posts, version)
        store.write_snapshot(coords, f"{root}/coordinates", version)
    with stage("index", timings):
        index = se.topic_index(spark, cur_vectors, lab_posts, store.read_snapshot(spark, f"{root}/cluster_topics"),
                               version, k)
        store.write_snapshot(index, f"{root}/topic_index", version)
    store.publish(spark, f"{root}/cycle", f"{ts:%Y%m%dT%H%M%S}", root)
    log.info("refresh cycle stages: %s", {k: round(v, 1) for k, v in timings.items()})
    return (store.read_snapshot(spark, f"{root}/cluster_topics")
            .where((F.col("model_version") == version) & (F.col("k") == k)))


def refresh_topics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return refresh_cycle(spark, t.listing_pages, t.posts, t.post_vectors, t.cluster_topics,
                         store.work_root(spark, "refresh"), DEFAULT_VERSION, 12)
