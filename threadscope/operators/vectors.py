"""Reading, pairing and checking stored embeddings.

Stored vectors are joined to posts on `post_row_id = id`. Exactly repeated
vector rows are collapsed after that join: the join already hash-partitions both
sides on the post id, and that partitioning also satisfies the de-duplication,
so the repeat removal adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions import vectors as vx

VECTOR_COLUMNS = ["post_row_id", "method", "dim", "vector", "model_version", "created_at"]


def version_slice(vectors: DataFrame, version: str) -> DataFrame:
    """Every stored row of one model version, repeats kept."""
    return vectors.where(F.col("model_version") == F.lit(version))


def version_length(vectors: DataFrame, version: str) -> int | None:
    """The most frequent vector length of a version (ties: the larger); None for an unknown version.

    Only one row per distinct length reaches the driver.
    """
    row = (version_slice(vectors, version)
           .groupBy(F.size("vector").alias("n")).count()
           .orderBy(F.desc("count"), F.desc("n")).first())
    return None if row is None else int(row["n"])


def version_lengths(vectors: DataFrame) -> DataFrame:
    """(model_version, length): each version's most frequent vector length, ties to the larger."""
    counts = vectors.groupBy("model_version", F.size("vector").alias("length")).count()
    best = counts.groupBy("model_version").agg(
        F.max(F.struct(F.col("count"), F.col("length"))).alias("b"))
    return best.select("model_version", F.col("b.length").alias("length"))


def _with_posts(vs: DataFrame, posts: DataFrame, cols: list[str]) -> DataFrame:
    p = posts.select(F.col("id").alias("post_row_id"), *cols)
    return vs.join(p, "post_row_id", "inner")


def points(vectors: DataFrame, posts: DataFrame, version: str, length: int | None = None,
           post_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct stored rows of a version whose post exists, of the version's length.

    Columns: post_row_id, vector and any requested post columns.
    """
    vs = version_slice(vectors, version).select(*VECTOR_COLUMNS)
    joined = _with_posts(vs, posts, list(post_cols)).dropDuplicates(VECTOR_COLUMNS)
    if length is not None:
        joined = joined.where(F.size("vector") == F.lit(length))
    return joined.select("post_row_id", "vector", *post_cols)


def labeled_vectors(vectors: DataFrame, posts: DataFrame, version: str) -> DataFrame:
    """Every distinct vector row of a version with its post's non-NULL label, no range check."""
    p = posts.where(F.col("cluster_id").isNotNull())
    return points(vectors, p, version, post_cols=("cluster_id",))


def vectors_with_titles(vectors: DataFrame, posts: DataFrame, version: str, limit: int | None = 5000) -> DataFrame:
    """The newest `limit` distinct vectors of a version that have a post, with the post title ('' for NULL)."""
    pts = points(vectors, posts, version, post_cols=("title",))
    if limit is not None:
        pts = pts.orderBy(F.desc("post_row_id")).limit(int(limit))
    return pts.select("post_row_id", "vector", F.coalesce(F.col("title"), F.lit("")).alias("title"))


def labeled_texts(posts: DataFrame, vectors: DataFrame, version: str) -> DataFrame:
    """Text and label of labelled posts that have at least one vector of the version."""
    v = version_slice(vectors, version).select(F.col("post_row_id").alias("id"))
    return (posts.where(F.col("cluster_id").isNotNull())
            .join(v, "id", "left_semi").select("id", "clean_text", "cluster_id"))


def orphan_embeddings(vectors: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored vectors whose post no longer exists, with the number of such rows per key."""
    p = posts.select(F.col("id").alias("post_row_id"))
    return (vectors.join(p, "post_row_id", "left_anti")
            .groupBy("model_version", "post_row_id").agg(F.count(F.lit(1)).alias("n_rows")))


def normalized_vectors(vectors: DataFrame) -> DataFrame:
    """Every stored vector scaled to unit length; all-zero vectors stay zero."""
    return vectors.select("post_row_id", "model_version", vx.l2_normalize("vector").alias("vector"))


def vectors_as_json(vectors: DataFrame) -> DataFrame:
    """Vectors exported as JSON text, parsed back, with their length and an exact round-trip check."""
    j = vectors.select("post_row_id", "model_version", "vector", vx.vector_to_json("vector").alias("vector_json"))
    parsed = vx.json_to_vector("vector_json")
    return j.select("post_row_id", "model_version", "vector_json",
                    F.size(parsed).alias("parsed_dim"),
                    F.coalesce(parsed == F.col("vector"), F.lit(False)).alias("roundtrip_ok"))


def embedding_checks(vectors: DataFrame, posts: DataFrame) -> DataFrame:
    """Each stored row with its check flags: dimension, length, zero, unit norm, orphan."""
    lengths = version_lengths(vectors)
    p = posts.select(F.col("id").alias("post_row_id"), F.lit(True).alias("_has_post"))
    n = vx.norm("vector")
    return (vectors.join(F.broadcast(lengths), "model_version", "left")
            .join(p, "post_row_id", "left")
            .select(*VECTOR_COLUMNS,
                    (F.col("dim") != F.size("vector")).alias("dim_mismatch"),
                    (F.size("vector") != F.col("length")).alias("off_length"),
                    vx.is_zero("vector").alias("zero"),
                    (~vx.is_zero("vector") & (F.abs(n - F.lit(1.0)) > F.lit(1e-6))).alias("not_unit"),
                    F.col("_has_post").isNull().alias("orphan")))


CHECK_FLAGS = ["dim_mismatch", "off_length", "zero", "not_unit", "orphan"]


def validate_embeddings(vectors: DataFrame, posts: DataFrame,
                        quarantine_path: str | None = None) -> DataFrame:
    """Per version: rows, distinct rows, keys, shared keys and the count failing each check.

    Rows failing any check are written to `quarantine_path` when given. The
    version lengths are one row per version, broadcast by construction.
    """
    checked = embedding_checks(vectors, posts)
    if quarantine_path is not None:
        bad = F.lit(False)
        for f in CHECK_FLAGS:
            bad = bad | F.col(f)
        checked.where(bad).write.mode("errorifexists").parquet(quarantine_path)
    per_row = (checked.groupBy(*VECTOR_COLUMNS)
               .agg(F.count(F.lit(1)).alias("reps"), *[F.first(f).alias(f) for f in CHECK_FLAGS]))
    per_key = (per_row.groupBy("model_version", "post_row_id")
               .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("reps").alias("rows"),
                    *[F.sum(F.when(F.col(f), F.col("reps")).otherwise(0)).alias(f) for f in CHECK_FLAGS]))
    return (per_key.groupBy("model_version")
            .agg(F.sum("rows").cast("long").alias("n_rows"),
                 F.sum("distinct_rows").cast("long").alias("n_distinct_rows"),
                 F.count(F.lit(1)).alias("n_keys"),
                 F.count(F.when(F.col("distinct_rows") >= 2, 1)).alias("n_shared_keys"),
                 *[F.sum(f).cast("long").alias("n_" + f) for f in CHECK_FLAGS])
            .select("model_version", "n_rows", "n_distinct_rows", "n_keys", "n_shared_keys",
                    "n_dim_mismatch", "n_off_length", "n_zero", "n_not_unit",
                    F.col("n_orphan").alias("n_orphans")))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def version_ctes_sql(version: str, k: int | None = None) -> str:
    """CTEs: vlen (the version's length), dv (distinct rows), pts (with a post, of that length), mem (labelled)."""
    mem = ""
    if k is not None:
        mem = (f", mem AS (SELECT dv.post_row_id, dv.vector, p.cluster_id FROM dv JOIN posts p ON p.id = dv.post_row_id "
               f"WHERE p.cluster_id BETWEEN 0 AND {k - 1} AND len(dv.vector) = (SELECT n FROM vlen))")
    return (f"WITH vlen AS (SELECT len(vector) AS n FROM post_vectors WHERE model_version = '{version}' "
            f"GROUP BY 1 ORDER BY count(*) DESC, n DESC LIMIT 1), "
            f"dv AS (SELECT DISTINCT * FROM post_vectors WHERE model_version = '{version}'), "
            f"pts AS (SELECT dv.post_row_id, dv.vector FROM dv JOIN posts p ON p.id = dv.post_row_id "
            f"WHERE len(dv.vector) = (SELECT n FROM vlen)){mem}")


VERSION_SLICE_SQL = "SELECT * FROM post_vectors WHERE model_version = 'tfidf_svd_v2'"

LABELED_VECTORS_SQL = ("WITH dv AS (SELECT DISTINCT * FROM post_vectors WHERE model_version = 'tfidf_svd_v2') "
                       "SELECT dv.post_row_id, dv.vector, p.cluster_id FROM dv JOIN posts p ON p.id = dv.post_row_id "
                       "WHERE p.cluster_id IS NOT NULL")

LABELED_TEXTS_SQL = ("SELECT id, clean_text, cluster_id FROM posts WHERE cluster_id IS NOT NULL AND id IN "
                     "(SELECT post_row_id FROM post_vectors WHERE model_version = 'tfidf_svd_v2')")

ORPHAN_EMBEDDINGS_SQL = ("SELECT model_version, post_row_id, count(*) AS n_rows FROM post_vectors v "
                         "WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = v.post_row_id) GROUP BY 1, 2")

NORMALIZED_VECTORS_SQL = ("SELECT post_row_id, model_version, "
                          "list_transform(vector, lambda x: x / (sqrt(list_sum(list_transform(vector, lambda y: y * y))) + 1e-12)) "
                          "AS vector FROM post_vectors")

VALIDATE_EMBEDDINGS_SQL = """
WITH lens AS (
  SELECT model_version, len(vector) AS n, count(*) AS c FROM post_vectors GROUP BY 1, 2),
vlen AS (
  SELECT model_version, arg_max(n, c * 100000 + n) AS n FROM lens GROUP BY 1),
chk AS (
  SELECT v.*, len(v.vector) <> v.dim AS dim_mismatch, len(v.vector) <> l.n AS off_length,
         list_bool_and(list_transform(v.vector, lambda x: x = 0)) AS zero,
         NOT list_bool_and(list_transform(v.vector, lambda x: x = 0))
           AND abs(sqrt(list_sum(list_transform(v.vector, lambda x: x * x))) - 1) > 1e-6 AS not_unit,
         NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = v.post_row_id) AS orphan
  FROM post_vectors v JOIN vlen l USING (model_version)),
keys AS (
  SELECT model_version, post_row_id, count(DISTINCT (method, dim, vector, created_at)) AS d FROM post_vectors GROUP BY 1, 2)
SELECT c.model_version, count(*) AS n_rows,
       (SELECT sum(d) FROM keys k WHERE k.model_version = c.model_version) AS n_distinct_rows,
       count(DISTINCT post_row_id) AS n_keys,
       (SELECT count(*) FROM keys k WHERE k.model_version = c.model_version AND d >= 2) AS n_shared_keys,
       count(*) FILTER (WHERE dim_mismatch) AS n_dim_mismatch, count(*) FILTER (WHERE off_length) AS n_off_length,
       count(*) FILTER (WHERE zero) AS n_zero, count(*) FILTER (WHERE not_unit) AS n_not_unit,
       count(*) FILTER (WHERE orphan) AS n_orphans
FROM chk c GROUP BY c.model_version
"""
