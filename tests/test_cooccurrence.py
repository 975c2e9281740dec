"""Word vectors against plain counting and NumPy's exact decomposition."""

from collections import Counter

import numpy as np
import pytest

from threadscope.operators import cooccurrence as co
from threadscope.plans import modeling


def plain_weights(texts, terms, window):
    """Positive pointwise mutual information, by looking at every pair of places."""
    pairs = Counter()
    for words in texts:
        for i, s in enumerate(words):
            for j, t in enumerate(words):
                if i != j and abs(i - j) <= window and s in terms and t in terms:
                    pairs[terms.index(s), terms.index(t)] += 1
    counts = np.zeros((len(terms), len(terms)))
    for at, n in pairs.items():
        counts[at] = n
    sums = counts.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(counts > 0, np.maximum(0, np.log(counts * counts.sum() / np.outer(sums, sums))), 0)


def test_equals_plain_counting(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(30)]
    texts = [[words[int(i)] for i in rng.zipf(1.5, n) % 30] for n in [0, 1, 2, 300, *rng.integers(1, 25, 150)]]
    terms = sorted(words[3:28])
    docs = spark.createDataFrame([(" ".join(t),) for t in texts] + [(None,)], "clean_text string").repartition(5)
    vocabulary = spark.createDataFrame(list(zip(terms, range(len(terms)))), "term string, term_idx int")
    got = {r.term: r for r in co.term_vectors(docs, vocabulary, window=3, dim=8, stop_words=[]).collect()}
    want = plain_weights(texts, terms, 3)
    basis, vectors = (np.array([got[t][c] for t in terms]) for c in ("loading", "vector"))
    assert np.allclose(basis.T @ basis, np.eye(8), atol=1e-6)
    assert np.allclose(vectors, want @ basis, atol=1e-6)
    assert (vectors ** 2).sum() >= 0.99 * (np.linalg.svd(want, compute_uv=False)[:8] ** 2).sum()


@pytest.mark.parametrize("terms", [[], ["a1"], ["a1", "b1"]])
def test_too_few_terms_give_nothing(spark, terms):
    docs = spark.createDataFrame([("a1 b1",)], "clean_text string")
    vocabulary = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, term_idx int")
    assert co.term_vectors(docs, vocabulary, stop_words=[]).isEmpty()


def test_terms_without_neighbours_have_zero_vectors(spark):
    docs = spark.createDataFrame([("a1",), ("b1",), ("c1",)], "clean_text string")
    vocabulary = spark.createDataFrame([("a1", 0), ("b1", 1), ("c1", 2)], "term string, term_idx int")
    assert [r.vector for r in co.term_vectors(docs, vocabulary, stop_words=[]).collect()] == [[0.0, 0.0]] * 3


def test_stored_posts_keep_the_strongest_directions(spark, sf001):
    rows = modeling.term_vectors(spark, sf001).collect()
    basis, vectors = (np.array([r[c] for r in rows]) for c in ("loading", "vector"))
    assert basis.shape[1] == 128 and np.allclose(basis.T @ basis, np.eye(128), atol=1e-6)
    assert np.isfinite(vectors).all()
