"""TF-IDF: vocabulary fitting, term weighting and projection into a stored basis.

The per-document work (token counts, weights, row norms, projected vectors) is
keyed by the document id. Documents are hash-partitioned on that id once; every
later per-document grouping, window and join reuses that partitioning, so the
whole chain costs one shuffle of the text. The corpus-wide term statistics are
one more aggregation keyed by term, with map-side combining for frequent terms.
A fitted vocabulary is capped at `max_features` terms and is broadcast with that
bound; a stored vocabulary or basis is counted first and broadcast only when
small (`sizing.small_side`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import text as tx
from threadscope.functions import vectors as vx
from threadscope.functions.arrays import list_column
from threadscope.operators.models import _row_slices, sparse_rows
from threadscope.operators.ranking import global_row_number
from threadscope.operators.sizing import BROADCAST_MAX_BYTES, small_side
from threadscope.sources.store import cut_lineage

# Estimated bytes of one vocabulary row (term text, index, idf) when shipped to every task.
TERM_ROW_BYTES = 96


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_term_counts(docs: DataFrame, key: str = "id", text: str = "clean_text",
                    stop_words: Sequence[str] | None = None) -> DataFrame:
    """(key, term, count) for every term occurring in a document, clustered by key."""
    d = docs.select(key, text).repartition(_partitions(docs), key)
    toks = d.select(key, F.explode(tx.raw_tokens(text)).alias("term"))
    stop = tx.stop_list(stop_words)
    if stop:
        toks = toks.where(~F.col("term").isin(*stop))
    return toks.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


@dataclass
class Vocabulary:
    """A fitted vocabulary: term, term_idx (code-point order), cf, df and idf, over n documents."""

    terms: DataFrame
    n: int


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 1, max_df: float | None = None,
                   max_features: int | None = None) -> Vocabulary:
    """Keep terms with min_df <= df <= max_df * n, then the max_features largest by cf (ties by term).

    idf = ln((1 + n) / (1 + df)) + 1 with n counting documents without tokens too.
    """
    stats = counts.groupBy("term").agg(F.sum("count").cast("long").alias("cf"),
                                        F.count(F.lit(1)).alias("df"))
    return Vocabulary(select_terms(stats, n_docs, min_df, max_df, max_features), n_docs)


def select_terms(stats: DataFrame, n_docs: int, min_df: int = 1, max_df: float | None = None,
                 max_features: int | None = None) -> DataFrame:
    """The vocabulary that `fit_vocabulary` keeps, from each term's frequencies (term, cf, df)."""
    cond = F.col("df") >= F.lit(min_df)
    if max_df is not None:
        cond = cond & (F.col("df") <= F.lit(float(max_df) * n_docs))
    kept = stats.where(cond)
    if max_features is not None:
        kept = kept.orderBy(F.desc("cf"), F.asc("term")).limit(int(max_features))
    idf = F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    if max_features is not None:
        # At most max_features rows remain, so numbering them in one task is bounded.
        numbered = kept.withColumn("term_idx", F.row_number().over(Window.orderBy("term")))
    else:
        numbered = global_row_number(kept, [F.col("term")], out="term_idx")
    return numbered.select("term", (F.col("term_idx") - 1).cast("int").alias("term_idx"), "cf", "df",
                           idf.alias("idf"))


def corpus_vocabulary(docs: DataFrame, min_df: int = 5, max_df: float | None = 0.7,
                      max_features: int | None = 5000, stop_words: Sequence[str] | None = None,
                      key: str = "id", text: str = "clean_text",
                      materialize: bool = False) -> tuple[Vocabulary, DataFrame]:
    """Fit a vocabulary on a corpus; also returns the (key, term, count) table it was fitted on.

    With `materialize`, the counts are written to the shared checkpoint folder
    first, so a caller that weighs them afterwards does not tokenize the texts again.
    """
    counts = doc_term_counts(docs, key, text, stop_words)
    if materialize:
        counts = cut_lineage(counts)
    n = docs.count()
    return fit_vocabulary(counts, n, min_df, max_df, max_features), counts


def weigh(counts: DataFrame, vocab: DataFrame, key: str = "id", max_terms: int | None = None) -> DataFrame:
    """(key, term, term_idx, weight): count x idf over known terms, scaled to unit length per document.

    The vocabulary is broadcast when its size (`max_terms`, else counted) is small.
    """
    v = small_side(vocab.select("term", "term_idx", "idf"), TERM_ROW_BYTES, max_terms)
    raw = counts.join(v, "term").withColumn("raw", F.col("count") * F.col("idf"))
    denom = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "term_idx", (F.col("raw") / denom).alias("weight"))


def sparse_features(docs: DataFrame, vocab: DataFrame, key: str = "id", text: str = "clean_text",
                    stop_words: Sequence[str] | None = None, out: str = "features") -> DataFrame:
    """(key, out): each document's unit-length TF-IDF row as an MLlib SparseVector.

    The same weights as `weigh`, built inside the JVM: counts over the fitted
    terms (CountVectorizerModel), times idf (ElementwiseProduct), scaled to unit
    length (Normalizer; a document without known terms stays all-zero). The
    vocabulary is collected once; it is capped at `max_features` terms when fitted.
    """
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import DenseVector

    rows = vocab.select("term", "term_idx", "idf").orderBy("term_idx").collect()
    terms = [r["term"] for r in rows]
    idfs = DenseVector([float(r["idf"]) for r in rows])
    toks = docs.select(key, tx.tokenize(text, stop_words).alias("_tokens"))
    tf = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf").transform(toks)
    raw = ElementwiseProduct(scalingVec=idfs, inputCol="_tf", outputCol="_raw").transform(tf)
    return Normalizer(p=2.0, inputCol="_raw", outputCol=out).transform(raw).select(key, out)


def tfidf_matrix(docs: DataFrame, min_df: int = 5, max_df: float | None = 0.7, max_features: int | None = 5000,
                 stop_words: Sequence[str] | None = None) -> DataFrame:
    """Unit-length TF-IDF rows of a corpus as a long table (id, term, term_idx, weight)."""
    vocab, counts = corpus_vocabulary(docs, min_df, max_df, max_features, stop_words)
    return weigh(counts, vocab.terms, max_terms=max_features)


def stored_model(model_terms: DataFrame, version: str) -> DataFrame:
    """The stored terms, idf and basis rows of one version."""
    return model_terms.where(F.col("model_version") == F.lit(version))


def apply_stored(texts: DataFrame, model_terms: DataFrame, version: str, key: str, text: str = "text",
                 stop_words: Sequence[str] | None = None) -> DataFrame:
    """Weigh texts with a stored vocabulary and idf: (key, term, term_idx, weight); unknown words vanish."""
    counts = doc_term_counts(texts, key, text, stop_words)
    return weigh(counts, stored_model(model_terms, version).select("term", "term_idx", "idf"), key)


def basis_width(model_terms: DataFrame, version: str) -> int:
    row = stored_model(model_terms, version).select(F.size("loading").alias("n")).first()
    return 0 if row is None else int(row["n"])


def project(weights: DataFrame, basis: DataFrame, key: str, width: int, max_terms: int | None = None) -> DataFrame:
    """(key, z): sum over a document's terms of weight x the term's basis row.

    `basis` is (term_idx, loading) with one row per vocabulary term. When its size (`max_terms` rows, else counted,
    of `width` doubles) is small, every task gets it as a matrix and projects many documents at once; a larger one is
    joined. The per-document sum reuses the key partitioning of `weights`.
    """
    b = basis.select("term_idx", "loading").where("term_idx IS NOT NULL AND loading IS NOT NULL")
    rows = b.count() if max_terms is None else max_terms
    if rows * (8 * width + 64) <= BROADCAST_MAX_BYTES:
        return _project_in_tasks(weights, b, key, width)
    scaled = (weights.join(b, "term_idx")
              .select(key, array_to_vector(F.transform("loading", lambda x: x * F.col("weight"))).alias("v")))
    return scaled.groupBy(key).agg(vector_to_array(Summarizer.sum(F.col("v"))).alias("z"))


def _project_in_tasks(weights: DataFrame, basis: DataFrame, key: str, width: int) -> DataFrame:
    """`project` with a basis that fits in every task; a term's rows are added up, as a join would do."""
    found = basis.toArrow()
    terms, row = np.unique(found["term_idx"].to_numpy(), return_inverse=True)
    loadings = np.zeros((len(terms), width))
    np.add.at(loadings, row, found["loading"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(row), width))
    shared = weights.sparkSession.sparkContext.broadcast((terms, loadings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, loadings = shared.value
        for part in _row_slices(batches):
            idx, w = part.column("idx").flatten().to_numpy(), part.column("w").flatten().to_numpy(zero_copy_only=False)
            starts = part.column("idx").offsets.to_numpy()[:-1]
            z = np.add.reduceat(w[:, None] * loadings[np.searchsorted(terms, idx)], starts - starts[0])
            yield pa.RecordBatch.from_arrays([part.column(key), list_column(z)], names=[key, "z"])

    known = F.broadcast(basis.select("term_idx").distinct())
    return (sparse_rows(weights.join(known, "term_idx", "left_semi"), key)
            .mapInArrow(run, T.StructType([weights.schema[key], T.StructField("z", T.ArrayType(T.DoubleType()))])))


def embed_texts(texts: DataFrame, model_terms: DataFrame, version: str, key: str, text: str = "text",
                stop_words: Sequence[str] | None = None) -> DataFrame:
    """(key, vector, matched): texts projected into a stored space and scaled to unit length.

    A text with no known term gets a zero vector of the basis width and matched false.
    """
    width = basis_width(model_terms, version)
    weights = apply_stored(texts, model_terms, version, key, text, stop_words)
    basis = stored_model(model_terms, version).select("term_idx", "loading")
    z = project(weights, basis, key, width)
    zero = vx.zero_vector_col(width)
    out = (texts.select(key).join(z, key, "left")
           .select(key, F.coalesce(vx.l2_normalize("z"), zero).alias("vector")))
    return out.withColumn("matched", ~vx.is_zero("vector"))


def idf(n: int, df: int) -> float:
    return math.log((1 + n) / (1 + df)) + 1


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_ELIGIBLE_SQL = ("SELECT id, clean_text FROM posts WHERE clean_text IS NOT NULL AND clean_text <> '' "
                 "AND NOT coalesce(is_ad, false)")


def corpus_vocabulary_sql(min_df: int, max_df: float | None, max_features: int) -> str:
    """CTEs e, n, c (doc-term counts) and voc (term, term_idx, cf, df, idf) over the eligible posts."""
    from threadscope.functions.text import tokens_sql

    upper = f" AND df <= {max_df} * n.n" if max_df is not None else ""
    return (f"WITH e AS ({_ELIGIBLE_SQL}), n AS (SELECT count(*) AS n FROM e), "
            f"tok AS (SELECT id, unnest({tokens_sql('clean_text')}) AS term FROM e), "
            "c AS (SELECT id, term, count(*) AS cnt FROM tok GROUP BY 1, 2), "
            "s AS (SELECT term, sum(cnt) AS cf, count(*) AS df FROM c GROUP BY 1), "
            f"kept AS (SELECT s.* FROM s, n WHERE df >= {min_df}{upper} ORDER BY cf DESC, term LIMIT {max_features}), "
            "voc AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_idx, "
            "CAST(cf AS BIGINT) AS cf, df, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM kept, n)")


VOCABULARY_SQL = corpus_vocabulary_sql(5, 0.7, 5000) + " SELECT term, term_idx, cf, df, idf FROM voc"

IDF_WEIGHTS_SQL = corpus_vocabulary_sql(1, None, 3000) + " SELECT term, df, idf FROM voc"

TFIDF_MATRIX_SQL = (corpus_vocabulary_sql(5, 0.7, 5000) +
                    ", w AS (SELECT c.id, c.term, voc.term_idx, c.cnt * voc.idf AS raw FROM c JOIN voc USING (term)) "
                    "SELECT id, term, term_idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM w")


def stored_weights_sql(texts: str, key: str, text: str, version: str) -> str:
    """CTEs qc (key, term, cnt) and qw (key, term, term_idx, weight) for texts against a stored vocabulary."""
    from threadscope.functions.text import tokens_sql

    return (f"qt AS (SELECT {key}, unnest({tokens_sql(text)}) AS term FROM ({texts})), "
            f"qc AS (SELECT {key}, term, count(*) AS cnt FROM qt GROUP BY 1, 2), "
            f"mt AS (SELECT * FROM model_terms WHERE model_version = '{version}'), "
            f"qr AS (SELECT qc.{key}, qc.term, mt.term_idx, qc.cnt * mt.idf AS raw FROM qc JOIN mt USING (term)), "
            f"qw AS (SELECT {key}, term, term_idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight "
            f"FROM qr)")


def embed_sql(texts: str, key: str, text: str, version: str) -> str:
    """CTEs up to emb (key, vector, matched) for texts projected into a stored space."""
    return (stored_weights_sql(texts, key, text, version) +
            ", width AS (SELECT max(len(loading)) AS n FROM mt), "
            f"zz AS (SELECT qw.{key}, i, sum(qw.weight * x) AS z FROM qw JOIN (SELECT term, "
            "unnest(generate_series(1, len(loading))) AS i, unnest(loading) AS x FROM mt) l USING (term) "
            "GROUP BY 1, 2), "
            f"zn AS (SELECT {key}, sqrt(sum(z * z)) AS nn FROM zz GROUP BY 1), "
            f"zv AS (SELECT zz.{key}, list(zz.z / (zn.nn + 1e-12) ORDER BY zz.i) AS vector FROM zz JOIN zn "
            f"USING ({key}) GROUP BY 1), "
            f"emb AS (SELECT t.{key}, coalesce(zv.vector, list_transform(range((SELECT n FROM width)), "
            "lambda x: 0.0::DOUBLE)) AS vector FROM "
            f"({texts}) t LEFT JOIN zv USING ({key})), "
            f"embm AS (SELECT {key}, vector, NOT list_bool_and(list_transform(vector, lambda x: x = 0)) AS matched "
            "FROM emb)")


TFIDF_APPLY_SQL = ("WITH " + stored_weights_sql("SELECT query_id, text FROM topic_queries", "query_id", "text",
                                                "tfidf_svd_v2") + " SELECT query_id, term, weight FROM qw")

EMBED_QUERIES_SQL = ("WITH " + embed_sql("SELECT query_id, text FROM topic_queries", "query_id", "text",
                                         "tfidf_svd_v2") + " SELECT query_id, vector FROM emb")
