"""Model fitting on Spark: K-Means, truncated SVD of TF-IDF, and 2-D PCA.

Every fit keeps the data distributed and brings only model-sized results to
the driver: K centres, an m x l subspace block, a dim x dim covariance.

* K-Means uses MLlib (k-means|| seeding, the scalable form of k-means++) with a
  zero tolerance, so a converged fit ends with every centre equal to the mean of
  its points. `lloyd_fixed_start` runs exact Lloyd steps from given centres as
  DataFrame aggregations for reproducible labels.
* The SVD is block subspace iteration (Halko, Martinsson and Tropp, 2011): each
  pass computes X^T (X Q) with one `mapInArrow` over the sparse rows and one
  keyed vector sum; the small l x l eigenproblem is solved on the driver.
* PCA fits MLlib's PCA (a distributed covariance) and projects the centred
  points with the two axes as literals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import vectors as vx
from threadscope.operators.clusters import cluster_means
from threadscope.sources.store import cut_lineage

SEED = 42


# ---- K-Means ------------------------------------------------------------------------------

def fit_kmeans(points: DataFrame, k: int, features: str = "features", seed: int = SEED,
               max_iter: int = 300) -> tuple[DataFrame, list[list[float]], bool]:
    """MLlib K-Means on a vector column; returns (points with cluster_id, centres, hit iteration cap)."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol=features,
                predictionCol="cluster_id", initMode="k-means||")
    model = km.fit(points)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    hit_cap = model.summary.numIter >= max_iter
    labelled = model.transform(points).withColumn("cluster_id", F.col("cluster_id").cast("int"))
    return labelled, centres, hit_cap


def kmeans_dense(points: DataFrame, k: int, seed: int = SEED, max_iter: int = 300
                 ) -> tuple[DataFrame, list[list[float]], bool]:
    """K-Means on an array<double> column `vector` (all of one length)."""
    p = points.withColumn("features", array_to_vector("vector"))
    labelled, centres, cap = fit_kmeans(p, k, "features", seed, max_iter)
    return labelled.drop("features"), centres, cap


def nearest_centre(v, centres: list[list[float]]):
    """(cluster_id, distance) of the nearest centre, ties (12 significant digits) to the lowest id."""
    d = vx.euclidean_to_each(v, vx.literal_vectors(centres))
    idx = vx.argmin_with_ties(d)
    return idx, F.element_at(d, idx + 1)


def start_centres(points: DataFrame, k: int) -> list[list[float]]:
    """Vectors of the points with the k smallest distinct post_row_id (least vector per id)."""
    rows = (points.groupBy("post_row_id").agg(F.min("vector").alias("v"))
            .orderBy("post_row_id").limit(k).collect())
    return [[float(x) for x in r["v"]] for r in rows]


def lloyd_fixed_start(points: DataFrame, k: int, iterations: int = 10,
                      centres: list[list[float]] | None = None) -> DataFrame:
    """Exact Lloyd steps from given (or the first k points') centres; (post_row_id, cluster_id, distance).

    Each step is one pass: assign every point with an in-row distance to the K
    literal centres, then one per-cluster mean (map-side partial sums). A
    centre without points stays where it is.
    """
    cs = centres if centres is not None else start_centres(points, k)
    if not cs:
        return points.select("post_row_id", F.lit(None).cast("int").alias("cluster_id"),
                             F.lit(None).cast("double").alias("distance")).limit(0)
    length = len(cs[0])
    pts = points.select("post_row_id", "vector").persist()
    try:
        for _ in range(iterations):
            cid, _ = nearest_centre(F.col("vector"), cs)
            stats = cluster_means(pts.select("vector", cid.alias("cluster_id")), len(cs), length)
            cs = [m if n > 0 else cs[c] for c, (n, m) in enumerate(stats)]
        cid, dist = nearest_centre(F.col("vector"), cs)
        out = pts.select("post_row_id", cid.alias("cluster_id"), dist.alias("distance"))
        return cut_lineage(out)
    finally:
        pts.unpersist()


def sparse_rows(weights: DataFrame, key: str = "id") -> DataFrame:
    """(key, idx array, w array) per document from a long (key, term_idx, weight) table."""
    return (weights.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("term_idx", "weight"))).alias("t"))
            .select(key, F.col("t.term_idx").alias("idx"), F.col("t.weight").alias("w")))


def kmeans_sparse(rows: DataFrame, k: int, features: str = "features", seed: int = SEED,
                  max_iter: int = 300) -> tuple[DataFrame, list[list[float]], bool]:
    """K-Means on a SparseVector column; documents without terms are zero vectors."""
    labelled, centres, cap = fit_kmeans(rows, k, features, seed, max_iter)
    return labelled.drop(features), centres, cap


def sparse_distances(weights: DataFrame, docs: DataFrame, centres: list[list[float]],
                     key: str = "id") -> DataFrame:
    """(key, cluster_id, distance) for every document of `docs` and centre: sqrt(|x|^2 - 2 x.c + |c|^2).

    The dot products x.c are one projection of the long weights (key, term_idx,
    weight) onto the centres' transposed matrix (one row of K values per term, so
    its size is bounded by K x the vocabulary); a document without terms is at
    |c| from each centre.
    """
    from threadscope.operators.tfidf import project

    spark = weights.sparkSession
    cmat = np.asarray(centres, dtype=np.float64)
    terms = np.nonzero(np.any(cmat != 0, axis=0))[0]
    loading = spark.createDataFrame([(int(j), [float(x) for x in cmat[:, j]]) for j in terms],
                                    "term_idx int, loading array<double>")
    dots = project(weights, loading, key, len(centres), max_terms=len(terms))
    xx = weights.groupBy(key).agg(F.sum(F.col("weight") * F.col("weight")).alias("xx"))
    cn = F.array(*[F.lit(float(v)) for v in (cmat * cmat).sum(axis=1)])
    base = docs.select(key).join(dots, key, "left").join(xx, key, "left")
    dist = F.transform(cn, lambda c, i: F.sqrt(F.greatest(
        F.coalesce(F.col("xx"), F.lit(0.0)) - F.lit(2.0) * F.coalesce(F.element_at("z", i + 1), F.lit(0.0)) + c,
        F.lit(0.0))))
    return (base.select(key, F.posexplode(dist).alias("cluster_id", "distance"))
            .withColumn("cluster_id", F.col("cluster_id").cast("int")))


# ---- truncated SVD -------------------------------------------------------------------------

# Nonzeros that one step of a pass over sparse rows expands to vectors (or those of one longer row).
SLICE_NONZEROS = 16_384


def _row_slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_NONZEROS) -> Iterator[pa.RecordBatch]:
    """Cut batches of sparse rows into runs of at most `most` nonzeros (or one longer row)."""
    for b in batches:
        ends = b.column("idx").offsets.to_numpy().astype(np.int64)
        start = 0
        while start < b.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield b.slice(start, stop - start)
            start = stop


def _gram_pass(rows: DataFrame, q: np.ndarray) -> np.ndarray:
    """X^T (X Q) for sparse rows (idx, w), summed over all partitions."""
    spark = rows.sparkSession
    m, l = q.shape
    bq = spark.sparkContext.broadcast(q)
    out_schema = T.StructType([T.StructField("term_idx", T.IntegerType()),
                               T.StructField("part", T.ArrayType(T.DoubleType()))])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        qq = bq.value
        acc = np.zeros((qq.shape[0], qq.shape[1]))
        for b in _row_slices(batches):
            idx_col = b.column("idx")
            w_col = b.column("w")
            offsets = idx_col.offsets.to_numpy().astype(np.int64)
            idx = idx_col.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]].astype(np.int64)
            w_off = w_col.offsets.to_numpy().astype(np.int64)
            w = w_col.values.to_numpy(zero_copy_only=False)[w_off[0]:w_off[-1]].astype(np.float64)
            offsets = offsets - offsets[0]
            if len(idx) == 0:
                continue
            contrib = w[:, None] * qq[idx]                          # each nonzero's share of x.Q
            starts = offsets[:-1]
            nonempty = offsets[1:] > starts
            y = np.zeros((len(starts), qq.shape[1]))
            y[nonempty] = np.add.reduceat(contrib, starts[nonempty], axis=0)
            doc = np.repeat(np.arange(len(starts)), np.diff(offsets))
            order = np.argsort(idx, kind="stable")                   # X^T y, summed per term
            terms, first = np.unique(idx[order], return_index=True)
            acc[terms] += np.add.reduceat((w[:, None] * y[doc])[order], first, axis=0)
        touched = np.nonzero(np.any(acc != 0, axis=1))[0]
        if len(touched):
            width = qq.shape[1]
            flat = pa.array(acc[touched].ravel())
            bounds = pa.array(np.arange(len(touched) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([pa.array(touched.astype(np.int32)),
                                              pa.ListArray.from_arrays(bounds, flat)], schema=arrow_schema)

    arrow_schema = pa.schema([("term_idx", pa.int32()), ("part", pa.list_(pa.float64()))])
    # Every task returns up to m vectors, so there are no more tasks than cores, however many partitions the rows have.
    parts = rows.select("idx", "w").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(partial, out_schema)
    summed = (parts.groupBy("term_idx")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("z"))
              .toArrow())
    z = np.zeros((m, l))
    if summed.num_rows:
        at = summed.column("term_idx").to_numpy()
        z[at] = summed.column("z").combine_chunks().flatten().to_numpy().reshape(len(at), l)
    bq.unpersist()
    return z


def randomized_svd_basis(rows: DataFrame, m: int, dim: int, oversample: int = 20, passes: int = 7,
                         seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Top `dim` right singular vectors (m x dim) and singular values of the sparse rows.

    Columns are ordered by descending singular value and signed so that each
    column's largest-magnitude entry is positive.
    """
    l = min(m, dim + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((m, l)))
    rows = rows.persist()
    try:
        for i in range(passes):
            z = _gram_pass(rows, q)
            if i < passes - 1:
                q, _ = np.linalg.qr(z)
        g = q.T @ z
        g = (g + g.T) / 2
        vals, vecs = np.linalg.eigh(g)
    finally:
        rows.unpersist()
    order = np.argsort(vals)[::-1][:dim]
    basis = q @ vecs[:, order]
    for j in range(basis.shape[1]):
        col = basis[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            basis[:, j] = -col
    sv = np.sqrt(np.clip(vals[order], 0, None))
    return basis, sv


# ---- PCA -------------------------------------------------------------------------------------

def pca_2d(points: DataFrame, length: int) -> tuple[DataFrame, list[float], list[list[float]]]:
    """Coordinates on the two main axes of the centred points; (points with pc1/pc2, mean, axes)."""
    feats = points.withColumn("features", array_to_vector("vector"))
    mean_row = feats.agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("m")).first()
    mean = [float(x) for x in mean_row["m"]] if mean_row and mean_row["m"] is not None else [0.0] * length
    model = PCA(k=2, inputCol="features", outputCol="_pca").fit(feats)
    pc = model.pc.toArray()
    axes = []
    for j in range(2):
        col = pc[:, j].copy()
        if col[np.argmax(np.abs(col))] < 0:
            col = -col
        axes.append([float(x) for x in col])
    mu = F.array(*[F.lit(x) for x in mean])
    centred = F.zip_with("vector", mu, lambda a, b: a - b)
    out = points.select("*", *[vx.dot(centred, F.array(*[F.lit(x) for x in ax])).alias(f"pc{j + 1}")
                               for j, ax in enumerate(axes)])
    return out, mean, axes


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def lloyd_fixed_start_sql(version: str, k: int, steps: int) -> str:
    """Fixed-start Lloyd steps as a recursive CTE: one row per step holding the list of centres.

    Start centres are the least vectors of the k smallest post_row_id; each step
    assigns every point to the centre nearest to 12 significant digits (lowest
    id on ties) and moves each centre to its points' mean, a centre without
    points staying where it is.
    """
    from threadscope.operators import vectors as vops

    def nearest(cs: str) -> str:
        d = (f"list_transform(list_transform({cs}, lambda c: list_distance(vector, c)), "
             "lambda d: CAST(printf('%.11e', d) AS DOUBLE))")
        return f"list_position({d}, list_min({d})) - 1"

    return (vops.version_ctes_sql(version).replace("WITH ", "WITH RECURSIVE ", 1) +
            f", start AS (SELECT list(v ORDER BY post_row_id) AS cs FROM (SELECT post_row_id, min(vector) AS v "
            f"FROM pts GROUP BY 1 ORDER BY 1 LIMIT {k})), "
            "it(step, cs) AS (SELECT 0, cs FROM start UNION ALL "
            "SELECT it.step + 1, (SELECT list(coalesce(m.mean, it.cs[r.range + 1]) ORDER BY r.range) "
            "FROM range(len(it.cs)) r LEFT JOIN (SELECT lab, list(mx ORDER BY i) AS mean FROM (SELECT lab, i, "
            "avg(x) AS mx FROM (SELECT lab, unnest(generate_series(1, len(vector))) AS i, unnest(vector) AS x "
            f"FROM (SELECT p.vector, {nearest('it.cs')} AS lab FROM pts p)) GROUP BY 1, 2) GROUP BY 1) m "
            f"ON m.lab = r.range) FROM it WHERE it.step < {steps}), "
            f"fin AS (SELECT cs FROM it WHERE step = {steps}), "
            "a AS (SELECT p.post_row_id, p.vector, fin.cs FROM pts p, fin) "
            f"SELECT post_row_id, CAST({nearest('cs')} AS INTEGER) AS cluster_id, "
            f"list_distance(vector, cs[{nearest('cs')} + 1]) AS distance FROM a")


KMEANS_FIXED_START_SQL = lloyd_fixed_start_sql("tfidf_svd_v2", 8, 10)
