"""Declared schemas of the stored tables and readers that apply them.

Reading with a declared schema (instead of inferring one) keeps every job's
plan stable when files are added, and lets Parquet prune columns and push
filters without first touching the footers of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("forum", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("after", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("forum", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("author_masked", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("post_url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("is_ad", T.BooleanType()),
    T.StructField("cluster_id", T.IntegerType()),
])

POST_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("forum", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("author_masked", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("post_url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("is_ad", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

POST_VECTORS = T.StructType([
    T.StructField("post_row_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MODEL_TERMS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_idx", T.IntegerType()),
    T.StructField("df", T.LongType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("loading", T.ArrayType(T.DoubleType())),
])

CLUSTER_TOPICS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("top_terms", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TOPIC_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

CYCLE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "refresh_pages": LISTING_PAGES,
    "cycle_log": CYCLE_LOG,
    "posts": POSTS,
    "post_updates": POST_UPDATES,
    "post_vectors": POST_VECTORS,
    "model_terms": MODEL_TERMS,
    "cluster_topics": CLUSTER_TOPICS,
    "topic_queries": TOPIC_QUERIES,
}

POST_COLUMNS = [f.name for f in POSTS.fields]


def table_path(base: str, name: str) -> str:
    """Location of table `name` under a folder of one-file-per-table Parquet data."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the stored tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
