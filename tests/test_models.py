"""Model fits checked against NumPy on small inputs the tests build, and by their laws."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threadscope.functions import vectors as vx
from threadscope.operators import models as md
from threadscope.operators import search, tfidf
from threadscope.operators.ranking import global_row_number
from threadscope.plans import modeling
from threadscope.sources import store


def sparse_corpus(spark, n=60, m=40, seed=3):
    rng = np.random.default_rng(seed)
    x = np.where(rng.random((n, m)) < 0.2, rng.random((n, m)), 0.0)
    x[5] = 0.0  # a document without terms
    rows = []
    for i in range(n):
        nz = np.nonzero(x[i])[0]
        rows.append((i, [int(j) for j in nz], [float(x[i, j]) for j in nz]))
    return x, spark.createDataFrame(rows, "id bigint, idx array<int>, w array<double>")


def test_randomized_svd_matches_numpy(spark):
    x, rows = sparse_corpus(spark)
    dim = 10
    basis, sv = md.randomized_svd_basis(rows, x.shape[1], dim)
    assert basis.shape == (x.shape[1], dim)
    assert np.allclose(basis.T @ basis, np.eye(dim), atol=1e-6)
    exact = np.linalg.svd(x, compute_uv=False)
    captured = np.linalg.norm(x @ basis) ** 2
    assert captured >= 0.99 * np.sum(exact[:dim] ** 2)
    norms = np.linalg.norm(x @ basis, axis=0)
    assert np.all(np.diff(norms) <= 1e-9)
    for j in range(dim):
        col = basis[:, j]
        assert col[np.argmax(np.abs(col))] > 0


def np_lloyd(x, ids, k, iters):
    order = np.argsort(ids)
    c = x[order[:k]].copy()
    for _ in range(iters):
        d = np.linalg.norm(x[:, None, :] - c[None, :, :], axis=2)
        lab = d.argmin(axis=1)
        for j in range(k):
            if np.any(lab == j):
                c[j] = x[lab == j].mean(axis=0)
    d = np.linalg.norm(x[:, None, :] - c[None, :, :], axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_lloyd_fixed_start_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.3, size=(20, 4)) for c in (0, 3, 6)])
    ids = rng.permutation(len(x)) + 100
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                               "post_row_id bigint, vector array<double>")
    got = {r["post_row_id"]: (r["cluster_id"], r["distance"]) for r in md.lloyd_fixed_start(df, 3, 5).collect()}
    lab, dist = np_lloyd(x, ids, 3, 5)
    for i, pid in enumerate(ids):
        assert got[int(pid)][0] == lab[i]
        assert got[int(pid)][1] == pytest.approx(dist[i], abs=1e-9)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 0.2, size=(25, 3)) for c in (0, 4, 8, 12)])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "post_row_id bigint, vector array<double>")
    labelled, centres, hit_cap = md.kmeans_dense(df, 4)
    lab = np.array([r["cluster_id"] for r in labelled.orderBy("post_row_id").collect()])
    c = np.array(centres)
    assert set(lab) <= set(range(4)) and not hit_cap
    d = np.linalg.norm(x[:, None, :] - c[None, :, :], axis=2)
    assert np.all(lab == d.argmin(axis=1))
    for j in set(lab):
        assert np.allclose(c[j], x[lab == j].mean(axis=0), atol=1e-6)
    assert len(set(lab)) == 4  # four planted groups are recovered


def test_pca_laws(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 6)) @ np.diag([5, 3, 1, 0.5, 0.2, 0.1]) + 2.0
    df = spark.createDataFrame([(i, [float(v) for v in row], i % 3) for i, row in enumerate(x)],
                               "post_row_id bigint, vector array<double>, cluster_id int")
    out, mean, axes = md.pca_2d(df, 6)
    pcs = np.array([(r["pc1"], r["pc2"]) for r in out.collect()])
    assert np.allclose(pcs.mean(axis=0), 0, atol=1e-9)
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6
    w, v = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        assert abs(abs(np.dot(top[:, j], axes[j])) - 1) < 1e-6


def test_global_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    ranked = global_row_number(df, [F.col("k").desc()], out="r", num_partitions=7).collect()
    got = sorted((r["r"], r["k"]) for r in ranked)
    keys = sorted((r["k"] for r in ranked), reverse=True)
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [g[1] for g in got] == keys


def test_one_document_writes_nothing(spark, tmp_path):
    posts = spark.createDataFrame([(1, "p1", "f", "t", "", "alpha beta gamma", "user_1", None, "", None, False,
                                    None)], "id bigint, post_id string, forum string, title string, body string, "
                                  "clean_text string, author_masked string, created_at timestamp_ntz, post_url "
                                  "string, image_url string, is_ad boolean, cluster_id int")
    root = str(tmp_path / "emb")
    assert modeling.embed_corpus_job(spark, posts, root, "v", 10, 8) is None
    assert store.snapshot_path(spark, root) is None


def test_dimension_is_capped(spark):
    # 40 documents over 30 terms asking for 128 dimensions gives 29.
    words = [f"w{j:02d}" for j in range(30)]
    docs = [(i, " ".join(words[(i + j) % 30] for j in range(12))) for i in range(40)]
    df = spark.createDataFrame(docs, "id bigint, clean_text string")
    _, _, basis, width, n = modeling.fit_lsa(df, 128, min_df=1, max_df=None, max_features=5000)
    assert (n, width) == (40, 29)
    assert len(basis.first()["loading"]) == 29


def test_projection_of_training_text_equals_its_vector(spark):
    words = [f"w{j:02d}" for j in range(30)]
    docs = [(i, " ".join(words[(i * 3 + j) % 30] for j in range(8))) for i in range(40)]
    df = spark.createDataFrame(docs, "id bigint, clean_text string")
    vecs, model = modeling.embed(df, "v", 6)
    stored = {r["post_row_id"]: np.array(r["vector"]) for r in vecs.collect()}
    again = tfidf.embed_texts(df.withColumnRenamed("clean_text", "text"), model, "v", "id", "text")
    for r in again.collect():
        assert np.allclose(np.array(r["vector"]), stored[r["id"]], atol=1e-9)


def test_sparse_features_equal_long_weights(spark):
    # Made-up texts: repeats, stop words, a text without known terms, an empty one.
    docs = spark.createDataFrame(
        [(1, "apple banana apple cherry"), (2, "banana banana the of"), (3, "zzz qqq"), (4, ""),
         (5, "cherry apple durian durian durian")], "id bigint, clean_text string")
    voc, counts = tfidf.corpus_vocabulary(docs, 1, None, 3)
    weights = {(r["id"], r["term_idx"]): r["weight"] for r in tfidf.weigh(counts, voc.terms).collect()}
    feats = {r["id"]: r["features"] for r in tfidf.sparse_features(docs, voc.terms).collect()}
    assert set(feats) == {1, 2, 3, 4, 5}
    for i, v in feats.items():
        got = {int(j): float(x) for j, x in zip(v.indices, v.values) if x != 0.0}
        want = {j: w for (d, j), w in weights.items() if d == i}
        assert got.keys() == want.keys()
        for j in want:
            assert got[j] == pytest.approx(want[j], abs=1e-12)


def test_direct_clustering_labels_every_post(spark, sf001, tmp_path):
    from threadscope.sources.tables import Tables

    posts = Tables(spark, sf001).posts
    labels = modeling.cluster_tfidf_direct_job(spark, posts, str(tmp_path / "direct"), 5, 300)
    got = {r["id"]: r["cluster_id"] for r in labels.collect()}
    from threadscope.operators import posts as po

    want_ids = {r["id"] for r in po.latest_posts(posts, 300).select("id").collect()}
    assert set(got) == want_ids
    assert set(got.values()) <= set(range(5))
    reps = store.read_snapshot(spark, str(tmp_path / "direct" / "representatives"))
    r = reps.collect()
    assert r and all(1 <= x["rank"] <= 3 for x in r)
    # Representatives are the posts nearest each centre, drawn from all posts, in rank order.
    by_cluster = {}
    for x in sorted(r, key=lambda x: (x["cluster_id"], x["rank"])):
        by_cluster.setdefault(x["cluster_id"], []).append(x["distance"])
    assert all(d == sorted(d) for d in by_cluster.values())


def test_sparse_distances_match_numpy(spark):
    x, rows = sparse_corpus(spark, n=30, m=12)
    weights = rows.select("id", F.posexplode(F.arrays_zip("idx", "w")).alias("p", "t")).select(
        "id", F.col("t.idx").alias("term_idx"), F.col("t.w").alias("weight"))
    rng = np.random.default_rng(5)
    centres = rng.random((4, 12))
    centres[:, 3] = 0.0  # a term no centre uses
    d = md.sparse_distances(weights, rows.select("id"), centres.tolist())
    got = {(r["id"], r["cluster_id"]): r["distance"] for r in d.collect()}
    assert len(got) == 30 * 4
    for i in range(30):
        for c in range(4):
            assert got[(i, c)] == pytest.approx(np.linalg.norm(x[i] - centres[c]), abs=1e-9)


def test_a_saved_model_is_the_same_bit_for_bit(spark, sf001, tmp_path):
    from threadscope.plans import modeling
    from threadscope.sources.tables import Tables

    terms = Tables(spark, sf001).model_terms
    for _ in range(2):
        modeling.save_model(terms, str(tmp_path), modeling.DEFAULT_VERSION, "copy")
    want = {r.term: (r.term_idx, r.df, r.idf.hex(), [x.hex() for x in r.loading])
            for r in terms.where(terms.model_version == modeling.DEFAULT_VERSION).collect()}
    loaded = modeling.load_model(spark, str(tmp_path), "copy").collect()
    assert len(loaded) == len(want) and {r.model_version for r in loaded} == {"copy"}
    assert {r.term: (r.term_idx, r.df, r.idf.hex(), [x.hex() for x in r.loading]) for r in loaded} == want


def test_newest_vectors_come_with_their_titles(spark):
    import datetime as dt

    from threadscope.operators import vectors as vo
    from threadscope.sources.tables import POST_VECTORS

    day = dt.datetime(2024, 1, 1)
    rows = [(i, "m", 1, [float(i)], "v", day) for i in (1, 2, 3, 3, 9)] + [(3, "m", 1, [0.5], "v", day), (2, "m", 1, [7.0], "w", day)]
    posts = spark.createDataFrame([(1, "one"), (2, None), (3, "three")], "id long, title string")
    found = vo.vectors_with_titles(spark.createDataFrame(rows, POST_VECTORS), posts, "v", 3).collect()
    assert sorted((r.post_row_id, list(r.vector), r.title) for r in found) == [(2, [2.0], ""), (3, [0.5], "three"), (3, [3.0], "three")]


def test_svd_pass_expands_few_rows_at_once():
    rows = pa.record_batch([pa.array([[1] * n for n in (3, 0, 4, 9, 1, 1, 0)])], names=["idx"])
    parts = list(md._row_slices(iter([rows, rows.slice(2, 3)]), 5))
    assert [[len(x) for x in p["idx"].to_pylist()] for p in parts] == [[3, 0], [4], [9], [1, 1, 0], [4], [9], [1]]
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([rows, rows.slice(2, 3)])


def test_unit_length_computes_its_vector_once(spark):
    """A vector of random numbers only gets unit length when it isn't computed anew for every element."""
    rows = spark.range(5).select(vx.l2_normalize(F.array(F.rand(1), F.rand(2), F.rand(3))).alias("v")).collect()
    assert np.allclose([np.linalg.norm(r.v) for r in rows], 1)


def test_routing_and_projection_handle_many_vectors_at_once(spark, capsys):
    """Each vector is compared once, not per element and again for every filter on its topic."""
    rng = np.random.default_rng(1)
    vectors, centres = rng.normal(size=(50, 4)), rng.normal(size=(3, 4))
    vectors[7], centres[2] = 0, centres[1]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    routed = search.route(df, centres.tolist())
    got = {r["id"]: r for r in routed.collect()}
    unit = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    for i, v in enumerate(vectors):
        distances = 1 - unit @ v / (np.linalg.norm(v) or 1)
        assert got[i]["cluster_id"] == (distances[1] < distances[0] - 1e-11) and abs(got[i]["distance"] - distances.min()) < 1e-12

    weights = spark.createDataFrame([(1, 5, 0.5), (1, 9, 2.0), (2, 9, 1.0), (3, 4, 1.0)], "id long, term_idx int, weight double")
    basis = spark.createDataFrame([(5, [1.0, 0.0]), (9, [0.0, 1.0]), (9, [0.5, 0.0])], "term_idx int, loading array<double>")
    projected = tfidf.project(weights, basis, "id", 2)
    assert {r["id"]: r["z"] for r in projected.collect()} == {1: [1.5, 2.0], 2: [0.5, 1.0]}
    routed.where("cluster_id = 1").explain()
    projected.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_a_pass_over_many_partitions_runs_few_tasks(spark):
    tracker = spark.sparkContext.statusTracker()
    rows = spark.range(600).repartition(60, "id").selectExpr("array(int(id % 3)) AS idx", "array(1.0D) AS w")
    before = set(tracker.getJobIdsForGroup(None))
    assert np.allclose(md._gram_pass(rows, np.eye(3)), 200 * np.eye(3))
    stages = {s for job in set(tracker.getJobIdsForGroup(None)) - before for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) <= max(spark.sparkContext.defaultParallelism, 8)
