"""Word vectors from words that occur near each other, weighted by how much more often than by chance.

Pairs are summed inside each task before they are shuffled, so what moves is bounded by the vocabulary squared, not by
the corpus. The weights form a sparse, symmetric matrix of terms by terms, factorised like the posts' TF-IDF matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.operators import tfidf
from threadscope.operators.models import randomized_svd_basis, sparse_rows
from threadscope.operators.sizing import small_side
from threadscope.sources.store import cut_lineage

# Different pairs that a task holds before it passes their sums on.
HELD_PAIRS = 4_000_000


def pair_counts(texts: DataFrame, terms: Sequence[str], window: int = 5, text: str = "clean_text",
                stop_words: Sequence[str] | None = None) -> DataFrame:
    """(s, t, n): how often term number t stands at most `window` words before or after term number s.

    Words outside `terms` keep their places. A word that occurs twice in a window makes pairs with itself.
    """
    known = texts.sparkSession.sparkContext.broadcast(pa.array(terms, pa.string()))
    m = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            tokens = batch.column("tokens")
            number = pc.fill_null(pc.index_in(tokens.flatten(), known.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            of_text = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
            for apart in range(1, window + 1):
                first, second = number[:-apart], number[apart:]
                near = (of_text[:-apart] == of_text[apart:]) & (first >= 0) & (second >= 0)
                new, n = np.unique(first[near] * m + second[near], return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                times = np.bincount(at, np.concatenate([times, n]), len(pairs)).astype(np.int64)
            if len(pairs) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])
                pairs, times = pairs[:0], times[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])

    counted = texts.select(tx.tokenize(text, stop_words).alias("tokens")).mapInArrow(count, "pair bigint, n bigint")
    s, t = F.floor(F.col("pair") / m).cast("int"), (F.col("pair") % m).cast("int")
    both = F.explode(F.array(F.struct(s.alias("s"), t.alias("t")), F.struct(t.alias("s"), s.alias("t"))))
    return counted.groupBy("pair").agg(F.sum("n").alias("n")).select(both.alias("p"), "n").groupBy("p.s", "p.t").agg(F.sum("n").alias("n"))


def association(pairs: DataFrame, m: int) -> DataFrame:
    """(s, t, weight): positive pointwise mutual information of the pairs that occur more often than by chance."""
    sums = pairs.groupBy("s").agg(F.sum("n").alias("r"))
    total = sums.agg(F.sum("r")).first()[0] or 0
    by_term = small_side(sums, 16, m)
    weight = F.log(F.col("n") * F.lit(float(total)) / (F.col("r") * F.col("r_t")))
    return (pairs.join(by_term, "s").join(by_term.toDF("t", "r_t"), "t")
            .select("s", "t", weight.alias("weight")).where("weight > 0"))


def term_vectors(texts: DataFrame, vocabulary: DataFrame, window: int = 5, dim: int = 128,
                 stop_words: Sequence[str] | None = None) -> DataFrame:
    """(term, loading, vector) for each term of a fitted vocabulary (term, term_idx), over texts (clean_text).

    `loading` is the term's row of an orthonormal basis of the strongest `dim` directions, `vector` its weights projected
    onto it. A text's vector is the sum of its words' vectors. Terms that stand near no other have zero vectors; fewer
    than three terms give no rows.
    """
    spark = texts.sparkSession
    terms = [r["term"] for r in vocabulary.select("term", "term_idx").orderBy("term_idx").collect()]
    m = len(terms)
    dim = min(dim, m - 1)
    if dim < 2:
        return spark.createDataFrame([], "term string, loading array<double>, vector array<double>")
    pairs = cut_lineage(pair_counts(texts, terms, window, "clean_text", stop_words))
    weights = cut_lineage(association(pairs, m))
    rows = sparse_rows(weights.select("s", F.col("t").alias("term_idx"), "weight"), "s")
    basis, _ = randomized_svd_basis(rows, m, dim)
    loadings = spark.createDataFrame(pa.table({"term": terms, "term_idx": pa.array(range(m), pa.int32()), "loading": list(basis)}))
    projected = tfidf.project(weights.select("s", F.col("t").alias("term_idx"), "weight"), loadings, "s", dim, m)
    return (loadings.join(projected.withColumnRenamed("s", "term_idx"), "term_idx", "left")
            .select("term", "loading", F.coalesce("z", F.array_repeat(F.lit(0.0), dim)).alias("vector")))
