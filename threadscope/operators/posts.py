"""Selections and per-post reports over the post store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.operators.ranking import global_row_number


def not_ad():
    """is_ad is not true; NULL counts as not an ad."""
    return ~F.coalesce(F.col("is_ad"), F.lit(False))


def eligible_posts(posts: DataFrame) -> DataFrame:
    """Posts that may feed a model: clean_text neither NULL nor '' (exactly) and not an ad."""
    return (posts.where(F.col("clean_text").isNotNull() & (F.col("clean_text") != F.lit("")) & not_ad())
            .select("id", "clean_text"))


def pending_posts(posts: DataFrame) -> DataFrame:
    """Non-ad posts still waiting for model text (clean_text NULL or exactly '')."""
    return (posts.where((F.coalesce(F.col("clean_text"), F.lit("")) == F.lit("")) & not_ad())
            .select("id", "title", "body"))


def newest(df: DataFrame, n: int | None, key: str = "id", rank: str = "rank") -> DataFrame:
    """The n rows with the largest unique `key`, with rank 1 for the largest; n=None keeps all.

    With a limit this is a per-partition top-n merged once (TakeOrderedAndProject),
    so at most n rows ever meet in one task.
    """
    if n is None:
        return global_row_number(df, [F.col(key).desc()], out=rank).withColumn(rank, F.col(rank).cast("int"))
    top = df.orderBy(F.col(key).desc()).limit(int(n))
    return top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(key).desc())))


def latest_posts(posts: DataFrame, n: int | None = 5000) -> DataFrame:
    """The n most recently ingested eligible posts, newest (largest id) first."""
    return newest(eligible_posts(posts), n).select("id", "clean_text", "rank")


def valid_labels(posts: DataFrame, k: int = 8) -> DataFrame:
    """Posts whose stored label is usable for a clustering with k clusters."""
    return posts.where(F.col("cluster_id").between(0, k - 1)).select("id", "cluster_id")


def normalized_titles(posts: DataFrame) -> DataFrame:
    return posts.select("id", tx.normalize_whitespace("title").alias("value"))


def cleaned_bodies(posts: DataFrame) -> DataFrame:
    return posts.select("id", tx.clean_text("body").alias("cleaned"))


def composed_texts(posts: DataFrame) -> DataFrame:
    return posts.select("id", tx.compose_text("title", "body").alias("text"))


def ad_flags(texts: DataFrame, key: str, text: str, markers: Sequence[str] = tx.AD_MARKERS) -> DataFrame:
    """Ad flag of each entry text: any promotion marker anywhere, case-insensitive."""
    return texts.select(key, tx.flag_ads(text, markers).alias("flagged"))


def image_urls(posts: DataFrame) -> DataFrame:
    return posts.select("id", tx.detect_image_url("post_url").alias("image_url"))


def post_tokens(posts: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    return posts.select("id", tx.tokenize("clean_text", stop_words).alias("tokens"))


def post_snippets(posts: DataFrame) -> DataFrame:
    return posts.select("id", tx.snippet("title", 120).alias("title_snip"),
                        tx.snippet("clean_text", 220).alias("text_snip"))


def masked_names(names: DataFrame, key: str, name_col: str, salt: str = "") -> DataFrame:
    """Pseudonymise a name column: 'user_NNNNNN', or 'user_unknown' for empty names."""
    return names.select(key, tx.mask_author(name_col, salt).alias("masked"))


# ---- reference SQL (DuckDB, tables as views by name) ------------------------------------------

_ELIGIBLE = "SELECT id, clean_text FROM posts WHERE clean_text IS NOT NULL AND clean_text <> '' " \
            "AND NOT coalesce(is_ad, false)"

MODEL_INPUT_COLUMNS_SQL = "SELECT id, post_id, forum, clean_text, is_ad, cluster_id, created_at FROM posts"

ELIGIBLE_POSTS_SQL = _ELIGIBLE

PENDING_POSTS_SQL = ("SELECT id, title, body FROM posts "
                     "WHERE coalesce(clean_text, '') = '' AND NOT coalesce(is_ad, false)")

LATEST_POSTS_SQL = (f"SELECT id, clean_text, rank FROM (SELECT id, clean_text, "
                    f"CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank FROM ({_ELIGIBLE})) "
                    f"WHERE rank <= 5000")

VALID_LABELS_SQL = "SELECT id, cluster_id FROM posts WHERE cluster_id BETWEEN 0 AND 7"

NORMALIZED_TITLES_SQL = f"SELECT id, {tx.NORMALIZE_SQL.format(x='title')} AS value FROM posts"

CLEANED_BODIES_SQL = f"SELECT id, {tx.CLEAN_SQL.format(x='body')} AS cleaned FROM posts"

COMPOSED_TEXTS_SQL = "SELECT id, coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM posts"

IMAGE_URLS_SQL = ("SELECT id, CASE WHEN post_url <> '' AND (lower(post_url) LIKE '%.jpg' OR lower(post_url) LIKE "
                  "'%.jpeg' OR lower(post_url) LIKE '%.png' OR lower(post_url) LIKE '%.gif' OR lower(post_url) "
                  "LIKE '%.webp' OR contains(lower(post_url), 'i.redd.it/') OR contains(lower(post_url), "
                  "'preview.redd.it/')) THEN post_url END AS image_url FROM posts")

POST_TOKENS_SQL = f"SELECT id, {tx.tokens_sql('clean_text')} AS tokens FROM posts"

POST_SNIPPETS_SQL = ("SELECT id, substring(coalesce(title, ''), 1, 120) AS title_snip, "
                     "substring(coalesce(clean_text, ''), 1, 220) AS text_snip FROM posts")

