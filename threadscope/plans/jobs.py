"""Jobs over a folder of stored tables: each takes (spark, base) and returns a DataFrame.

`base` is the folder holding one Parquet dataset per table (see
`threadscope.sources.tables`). Parameters take the documented defaults; jobs that
read words also take a stop list (MLlib's English one by default). Call the
operators directly for other settings. Jobs that write (snapshots, model
files, quarantine tables) write under a fresh folder of the session's shared
checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators import clusters as cl
from threadscope.operators import ingest
from threadscope.operators import keywords as kw
from threadscope.operators import merge as mg
from threadscope.operators import posts as po
from threadscope.operators import reports as rp
from threadscope.operators import search as se
from threadscope.operators import tfidf
from threadscope.operators import vectors as vo
from threadscope.operators import word_search
from threadscope.sources import listing, store
from threadscope.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_VERSION = "tfidf_svd_v2"
SITE_BASE = "https://forum.example.com"


def run_timestamp() -> _dt.datetime:
    """Wall-clock UTC time of a run, without zone, as the tables store times."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---- selections over the post store ---------------------------------------------------------

def scan_tables(spark: SparkSession, base: str) -> DataFrame:
    """The columns of `posts` that the model jobs read, through the declared schema (only these are scanned)."""
    return Tables(spark, base).posts.select("id", "post_id", "forum", "clean_text", "is_ad", "cluster_id",
                                            "created_at")


def eligible_posts(spark: SparkSession, base: str) -> DataFrame:
    return po.eligible_posts(Tables(spark, base).posts)


def pending_posts(spark: SparkSession, base: str) -> DataFrame:
    return po.pending_posts(Tables(spark, base).posts)


def latest_posts(spark: SparkSession, base: str) -> DataFrame:
    return po.latest_posts(Tables(spark, base).posts, 5000)


def valid_labels(spark: SparkSession, base: str) -> DataFrame:
    return po.valid_labels(Tables(spark, base).posts, 8)


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return po.normalized_titles(Tables(spark, base).posts)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return po.cleaned_bodies(Tables(spark, base).posts)


def compose_text(spark: SparkSession, base: str) -> DataFrame:
    return po.composed_texts(Tables(spark, base).posts)


def detect_image_url(spark: SparkSession, base: str) -> DataFrame:
    return po.image_urls(Tables(spark, base).posts)


def tokenize(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    return po.post_tokens(Tables(spark, base).posts, stop_words)


def snippets(spark: SparkSession, base: str) -> DataFrame:
    return po.post_snippets(Tables(spark, base).posts)


# ---- reports ---------------------------------------------------------------------------------

def ad_rate_by_forum(spark: SparkSession, base: str) -> DataFrame:
    return rp.ad_rate_by_forum(Tables(spark, base).posts)


def topic_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_trend_weekly(Tables(spark, base).posts, 8)


def emerging_terms(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    return rp.emerging_terms(Tables(spark, base).posts, stop_words=stop_words)


def topic_forum_mix(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_forum_mix(Tables(spark, base).posts, 8)


def approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_distinct_authors(Tables(spark, base).post_updates)


def approx_text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_text_length_quantiles(Tables(spark, base).posts)


def approx_top_terms(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    return rp.frequent_terms(Tables(spark, base).posts, stop_words)


# ---- stored embeddings -------------------------------------------------------------------------

def version_slice(spark: SparkSession, base: str) -> DataFrame:
    return vo.version_slice(Tables(spark, base).post_vectors, DEFAULT_VERSION)


def vectors_with_titles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vo.vectors_with_titles(t.post_vectors, t.posts, DEFAULT_VERSION, 5000)


def labeled_vectors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vo.labeled_vectors(t.post_vectors, t.posts, DEFAULT_VERSION)


def labeled_texts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vo.labeled_texts(t.posts, t.post_vectors, DEFAULT_VERSION)


def orphan_embeddings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vo.orphan_embeddings(t.post_vectors, t.posts)


def validate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    q = store.work_root(spark, "validate_embeddings") + "/quarantine"
    return vo.validate_embeddings(t.post_vectors, t.posts, q)


def l2_normalize(spark: SparkSession, base: str) -> DataFrame:
    return vo.normalized_vectors(Tables(spark, base).post_vectors)


def vector_json(spark: SparkSession, base: str) -> DataFrame:
    return vo.vectors_as_json(Tables(spark, base).post_vectors)


# ---- clusters from stored labels ---------------------------------------------------------------

def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.cluster_sizes(spark, t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.cluster_centroids(spark, t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def cluster_inertia(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.cluster_inertia(spark, t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def cluster_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """How well the stored labels separate the posts: mean simplified silhouette per cluster."""
    t = Tables(spark, base)
    return cl.cluster_silhouette(spark, t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def centroid_distances(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.centroid_distances(t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def cluster_representatives(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.representatives(t.post_vectors, t.posts, DEFAULT_VERSION, 8, 3)


def representatives_members_only(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.representatives(t.post_vectors, t.posts, DEFAULT_VERSION, 8, 3, members_only=True)


def topic_lookup(spark: SparkSession, base: str) -> DataFrame:
    return cl.topic_lookup(spark, Tables(spark, base).cluster_topics, DEFAULT_VERSION, 12)


def all_cluster_slots(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cl.all_cluster_slots(spark, t.post_vectors, t.posts, t.cluster_topics, DEFAULT_VERSION, 12)


def recent_cluster_posts(spark: SparkSession, base: str) -> DataFrame:
    return cl.recent_cluster_posts(Tables(spark, base).posts, 8, 5)


# ---- TF-IDF --------------------------------------------------------------------------------

def vocabulary(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    docs = po.eligible_posts(Tables(spark, base).posts)
    voc, _ = tfidf.corpus_vocabulary(docs, 5, 0.7, 5000, stop_words)
    return voc.terms


def idf_weights(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    docs = po.eligible_posts(Tables(spark, base).posts)
    voc, _ = tfidf.corpus_vocabulary(docs, 1, None, 3000, stop_words)
    return voc.terms.select("term", "df", "idf")


def tfidf_matrix(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    docs = po.eligible_posts(Tables(spark, base).posts)
    return tfidf.tfidf_matrix(docs, 5, 0.7, 5000, stop_words)


def tfidf_apply(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return tfidf.apply_stored(t.topic_queries, t.model_terms, DEFAULT_VERSION, "query_id", "text", stop_words) \
        .select("query_id", "term", "weight")


def embed_queries(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return tfidf.embed_texts(t.topic_queries, t.model_terms, DEFAULT_VERSION, "query_id", "text", stop_words) \
        .select("query_id", "vector")


# ---- search ----------------------------------------------------------------------------------

def nearest_cluster(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return se.nearest_cluster(t.topic_queries, t.model_terms, t.post_vectors, t.posts, DEFAULT_VERSION, 8,
                              stop_words=stop_words)


def topic_search(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return se.topic_search(spark, t.topic_queries, t.model_terms, t.post_vectors, t.posts, t.cluster_topics,
                           DEFAULT_VERSION, 8, stop_words)


def search_posts(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """The five stored posts closest in meaning to each search text, across all topics."""
    t = Tables(spark, base)
    return se.nearest_posts(t.topic_queries, t.model_terms, t.post_vectors, t.posts, DEFAULT_VERSION, 5, stop_words)


def keyword_search(spark: SparkSession, base: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """The five posts that match each search's words best, known to the topic model or not."""
    t = Tables(spark, base)
    return word_search.matching_posts(t.topic_queries, t.posts, 5, stop_words=stop_words)


def query_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return se.query_topic_counts(spark, t.topic_queries, t.model_terms, t.post_vectors, t.posts, DEFAULT_VERSION, 8)


def unmatched_queries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return se.unmatched_queries(t.topic_queries, t.model_terms, DEFAULT_VERSION)


def assign_new_posts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return se.assign_new_posts(t.posts, t.model_terms, t.post_vectors, DEFAULT_VERSION, 8)


# ---- keywords ----------------------------------------------------------------------------------

def cluster_term_means(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kw.cluster_term_means(t.posts, t.post_vectors, t.model_terms, DEFAULT_VERSION, 8)


def cluster_keywords(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kw.cluster_keywords(t.posts, t.post_vectors, t.model_terms, DEFAULT_VERSION, 8, 10)


def format_topic_terms(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kw.format_topic_terms(spark, t.posts, t.post_vectors, t.model_terms, DEFAULT_VERSION, 8, 10)


def extract_cluster_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keyword job: store every cluster's top terms for (version, k) in a new topic-table snapshot."""
    t = Tables(spark, base)
    ts = run_timestamp()
    terms = kw.format_topic_terms(spark, t.posts, t.post_vectors, t.model_terms, DEFAULT_VERSION, 8, 10)
    rows = terms.select(F.lit(DEFAULT_VERSION).alias("model_version"), F.lit(8).alias("k"), "cluster_id",
                        "top_terms", F.lit(ts).cast("timestamp_ntz").alias("created_at"))
    root = store.work_root(spark, "cluster_topics")
    written = store.cut_lineage(rows)
    store.write_snapshot(mg.upsert_by_key(t.cluster_topics, written, ["model_version", "k", "cluster_id"]),
                         root, "keywords")
    return written


def topic_drift_between_versions(spark: SparkSession, base: str) -> DataFrame:
    return kw.topic_drift(Tables(spark, base).cluster_topics, ("tfidf_svd_v1", 8), ("tfidf_svd_v2", 8))


# ---- change feed and merges -------------------------------------------------------------------

def validate_post_updates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    q = store.work_root(spark, "post_updates_quarantine")
    mg.bad_updates(t.post_updates).write.parquet(q)
    return mg.validate_post_updates(t.post_updates)


def latest_update_per_post(spark: SparkSession, base: str) -> DataFrame:
    return mg.latest_update_per_post(Tables(spark, base).post_updates)


def post_history(spark: SparkSession, base: str) -> DataFrame:
    return mg.post_history(Tables(spark, base).post_updates)


def cross_forum_post_ids(spark: SparkSession, base: str) -> DataFrame:
    return mg.cross_forum_post_ids(Tables(spark, base).post_updates)


def upsert_posts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mg.merge_posts(t.posts, t.post_updates, ["update_id"])


def apply_post_updates(spark: SparkSession, base: str) -> DataFrame:
    """Batch job: quarantine unusable deliveries, merge the rest, publish the new store snapshot."""
    t = Tables(spark, base)
    root = store.work_root(spark, "posts")
    mg.bad_updates(t.post_updates).write.parquet(root + "/quarantine")
    merged = mg.merge_posts(t.posts, mg.ok_updates(t.post_updates), ["update_id"])
    store.write_snapshot(merged, root, "apply_post_updates")
    return store.read_snapshot(spark, root)


def backfill_clean_text(spark: SparkSession, base: str) -> DataFrame:
    return mg.backfill_clean_text(Tables(spark, base).posts, 2000, False)[0]


def clean_pending_posts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaning job: clean the newest 2,000 pending posts, publish the store, return what changed."""
    root = store.work_root(spark, "posts")
    new_store, cleaned = mg.backfill_clean_text(Tables(spark, base).posts, 2000, False)
    store.write_snapshot(new_store, root, "clean_pending")
    snap = store.read_snapshot(spark, root)
    ids = store.cut_lineage(cleaned.select("id"))
    log.info("cleaned %s posts", ids.count())
    return snap.join(ids, "id", "left_semi").select("id", "clean_text")


# ---- landed listing pages -------------------------------------------------------------------

def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return listing.parse_pages(Tables(spark, base).listing_pages)


def parse_listing_posts(spark: SparkSession, base: str) -> DataFrame:
    return listing.listing_posts(_parsed(spark, base), SITE_BASE)


def listing_next_cursor(spark: SparkSession, base: str) -> DataFrame:
    return listing.next_cursors(_parsed(spark, base))


def parse_created_at(spark: SparkSession, base: str) -> DataFrame:
    return listing.time_attributes(_parsed(spark, base))


def extract_post_id(spark: SparkSession, base: str) -> DataFrame:
    return listing.entry_post_ids(_parsed(spark, base))


def resolve_post_url(spark: SparkSession, base: str) -> DataFrame:
    return listing.entry_post_urls(_parsed(spark, base), SITE_BASE)


def ingest_budget(spark: SparkSession, base: str) -> DataFrame:
    return ingest.admitted_pages(_parsed(spark, base), 200, 200).drop("visit")


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_counts(ingest.admitted_pages(_parsed(spark, base), 200, 200))


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    parsed = store.cut_lineage(_parsed(spark, base))
    return ingest.crawl_coverage(parsed, listing.listing_posts(parsed, SITE_BASE))


def crawl_saturation(spark: SparkSession, base: str) -> DataFrame:
    """How many listed posts are new in each refresh cycle's crawl of a forum, to spot saturated and missed listings."""
    return ingest.crawl_saturation(store.cut_lineage(listing.parse_pages(Tables(spark, base).refresh_pages)))


def crawl_stage_timings(spark: SparkSession, base: str) -> DataFrame:
    return rp.stage_timings(Tables(spark, base).cycle_log)


def scrape_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Crawler job: admit pages by budget, parse entries, merge them into a new post-store snapshot.

    The rows saved per page are kept as a table beside the store; the total is logged.
    """
    t = Tables(spark, base)
    root = store.work_root(spark, "posts")
    parsed = store.cut_lineage(listing.parse_pages(t.listing_pages))
    admitted = store.cut_lineage(ingest.admitted_pages(parsed, 200, 200))
    store.write_snapshot(ingest.page_log(admitted), f"{root}/page_log", "scrape_ingest")
    log.info("total saved or updated rows: %s", admitted.agg(F.sum("n_rows")).first()[0] or 0)
    rows = ingest.admitted_rows(listing.listing_posts(parsed, SITE_BASE), admitted)
    merged = mg.merge_posts(t.posts, rows, ["crawl_id", "visit", "page_no", "page_id", "position"])
    store.write_snapshot(merged, root, "scrape_ingest")
    return store.read_snapshot(spark, root)
