"""Jobs without reference SQL, checked against brute-force Python versions or their stated bounds at sf0.01."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.operators import search
from threadscope.plans import jobs, modeling
from threadscope.plans.jobs import DEFAULT_VERSION
from threadscope.sources import listing
from threadscope.sources.tables import Tables


def test_ingest_budget_matches_sequential_crawler(spark, sf001):
    pages = Tables(spark, sf001).listing_pages
    parsed = listing.parse_pages(pages)
    summ = {r["page_id"]: r for r in listing.page_summaries(parsed).collect()}
    by_crawl = defaultdict(lambda: defaultdict(list))
    for r in summ.values():
        by_crawl[r["crawl_id"]][r["forum"]].append(r)
    want = []
    for crawl, forums in by_crawl.items():
        total = 0
        order = sorted(forums, key=lambda f: min(p["page_id"] for p in forums[f]))
        stop = False
        for f in order:
            for i, p in enumerate(sorted(forums[f], key=lambda p: (p["page_no"], p["page_id"]))):
                if total >= 200 or i >= 200:
                    stop = total >= 200
                    break
                want.append((crawl, p["page_id"], total))
                total += p["n_rows"]
                if p["next_after"] is None or p["next_after"] == p["after"]:
                    break
            if stop or total >= 200:
                break
    got = sorted((r["crawl_id"], r["page_id"], r["rows_before"]) for r in jobs.ingest_budget(spark, sf001).collect())
    assert got == sorted(want)


def test_crawl_coverage_matches_python(spark, sf001):
    pages = Tables(spark, sf001).listing_pages.collect()
    got = {r["forum"]: r for r in jobs.crawl_coverage(spark, sf001).collect()}
    seen = set()
    pages_by_forum = Counter(p["forum"] for p in pages)
    retries = Counter()
    for p in sorted(pages, key=lambda p: p["page_id"]):
        key = (p["crawl_id"], p["forum"], p["after"])
        if key in seen:
            retries[p["forum"]] += 1
        seen.add(key)
    truncated = Counter(p["forum"] for p in pages if not p["html"].rstrip().lower().endswith("</html>"))
    for f, n in pages_by_forum.items():
        assert got[f]["pages"] == n
        assert got[f]["retries"] == retries[f]
        assert got[f]["truncated"] == truncated[f]


def test_approx_distinct_authors_within_bound(spark, sf001):
    upd = Tables(spark, sf001).post_updates
    exact = {r["forum"]: r["n"] for r in upd.where(F.col("author_masked") != "user_unknown")
             .groupBy("forum").agg(F.countDistinct("author_masked").alias("n")).collect()}
    for r in jobs.approx_distinct_authors(spark, sf001).collect():
        e = exact.get(r["forum"], 0)
        assert abs(r["est_authors"] - e) <= 0.05 * e


def test_length_quantiles_within_rank_bounds(spark, sf001):
    posts = Tables(spark, sf001).posts
    lens = defaultdict(list)
    for r in posts.where(F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
                         & ~F.coalesce("is_ad", F.lit(False))).select("forum", F.char_length("clean_text")
                                                                       .alias("n")).collect():
        lens[r["forum"]].append(r["n"])
    for r in jobs.approx_text_length_quantiles(spark, sf001).collect():
        xs = sorted(lens[r["forum"]])
        n = len(xs)
        assert r["n_posts"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= tol + 1


def test_approx_top_terms_bounds(spark, sf001):
    posts = Tables(spark, sf001).posts
    toks = Counter()
    for r in jobs.tokenize(spark, sf001).join(jobs.eligible_posts(spark, sf001), "id").collect():
        toks.update(r["tokens"])
    n = sum(toks.values())
    got = {r["term"]: r["est_count"] for r in jobs.approx_top_terms(spark, sf001).collect()}
    for t, c in toks.items():
        if c >= 0.005 * n:
            assert t in got
        if c < 0.004 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - toks[t]) <= 0.001 * n


def test_jobs_take_a_stop_list(spark, sf001):
    words = [r.term for r in jobs.vocabulary(spark, sf001).orderBy(F.desc("df")).limit(3).collect()]
    assert not jobs.vocabulary(spark, sf001, words).where(F.col("term").isin(words)).count()
    assert not jobs.tfidf_apply(spark, sf001, words).where(F.col("term").isin(words)).count()
    assert not jobs.tokenize(spark, sf001, words).where(F.arrays_overlap("tokens", F.lit(words))).count()


def test_scrape_ingest_merges_the_admitted_pages(spark, sf001):
    t = Tables(spark, sf001)
    admitted = {r.page_id for r in jobs.ingest_budget(spark, sf001).collect()}
    pages = t.listing_pages.where(F.col("page_id").isin(list(admitted)))
    listed = {r.post_id for r in listing.listing_posts(listing.parse_pages(pages), jobs.SITE_BASE).collect()}
    before = {r.post_id: r.id for r in t.posts.select("post_id", "id").collect()}
    after = {r.post_id: r.id for r in jobs.scrape_ingest(spark, sf001).select("post_id", "id").collect()}
    assert set(after) == set(before) | listed and all(after[p] == i for p, i in before.items())
    assert sorted(after[p] for p in listed - set(before)) == [
        max(before.values()) + 1 + i for i in range(len(listed - set(before)))]


def test_vectors_as_json_round_trip(spark, sf001):
    stored = {(r.model_version, r.post_row_id, tuple(r.vector)) for r in Tables(spark, sf001).post_vectors.collect()}
    text = jobs.vector_json(spark, sf001)
    assert text.count() and stored
    column = next(c for c, kind in text.dtypes if kind == "string" and c != "model_version")
    vectors = {v for _, _, v in stored}
    assert all(tuple(json.loads(r[0])) in vectors for r in text.select(column).limit(500).collect())


def test_topic_drift_matches_python(spark, sf001):
    topics = Tables(spark, sf001).cluster_topics.collect()

    def terms(s):
        return {p.strip() for p in (s or "").split(",") if p.strip()}

    a = {r["cluster_id"]: terms(r["top_terms"]) for r in topics if (r["model_version"], r["k"]) == ("tfidf_svd_v1", 8)}
    b = {r["cluster_id"]: terms(r["top_terms"]) for r in topics if (r["model_version"], r["k"]) == ("tfidf_svd_v2", 8)}
    got = {r["a_cluster"]: r for r in jobs.topic_drift_between_versions(spark, sf001).collect()}
    for c, ta in a.items():
        best = max(sorted(b), key=lambda j: (len(ta & b[j]) / len(ta | b[j]) if ta | b[j] else 0.0, -j))
        jac = len(ta & b[best]) / len(ta | b[best]) if ta | b[best] else 0.0
        assert got[c]["b_cluster"] == best and math.isclose(got[c]["jaccard"], jac)


def test_kmeans_embeddings_laws(spark, sf001):
    out = modeling.kmeans_embeddings(spark, sf001).collect()
    assert {r["cluster_id"] for r in out} <= set(range(12))
    balance = modeling.cluster_balance_by_k(spark, sf001).collect()
    for r in balance:
        assert 0 <= r["balance"] <= 1 and r["n_empty"] < r["k"]


def test_lsa_fit_bound_at_sf001(spark, sf001):
    basis = {r["term_idx"]: r["loading"] for r in modeling.lsa_fit(spark, sf001).collect()}
    w = jobs.tfidf_matrix(spark, sf001).collect()
    ids = {i: k for k, i in enumerate(sorted({r["id"] for r in w}))}
    x = np.zeros((len(ids), len(basis)))
    for r in w:
        x[ids[r["id"]], r["term_idx"]] = r["weight"]
    b = np.array([basis[i] for i in range(len(basis))])
    assert np.allclose(b.T @ b, np.eye(b.shape[1]), atol=1e-6)
    sv = np.linalg.svd(x, compute_uv=False)
    assert np.linalg.norm(x @ b) ** 2 >= 0.99 * np.sum(sv[:b.shape[1]] ** 2)


def test_project_clusters_laws(spark, sf001):
    pcs = np.array([(r["pc1"], r["pc2"]) for r in modeling.project_clusters_2d(spark, sf001).collect()])
    assert np.allclose(pcs.mean(axis=0), 0, atol=1e-9)
    assert abs(np.cov(pcs.T)[0, 1]) < 1e-9


def test_parse_created_at_rows_have_datetime(spark, sf001):
    rows = jobs.parse_created_at(spark, sf001).collect()
    assert rows and all(r["raw"] is not None for r in rows)
    assert all(r["created_at"] is None for r in rows if r["raw"] in ("yesterday", "", "10:00:00"))


def test_mask_uses_normalized_text(spark):
    df = spark.createDataFrame([(" bob  smith ",), ("bob smith",)], "s string")
    a, b = [r[0] for r in df.select(tx.mask_author("s")).collect()]
    assert a == b


def test_cluster_silhouette_matches_numpy(spark, sf001):
    from threadscope.operators import clusters as cl
    from threadscope.operators import vectors as vops

    t = Tables(spark, sf001)
    length = vops.version_length(t.post_vectors, DEFAULT_VERSION)
    mem = [(r["cluster_id"], np.array(r["vector"]))
           for r in cl.members(t.post_vectors, t.posts, DEFAULT_VERSION, 8, length).collect()]
    assert mem
    means = {c: np.mean([v for cc, v in mem if cc == c], axis=0) for c in {c for c, _ in mem}}
    per = {}
    for c, v in mem:
        a = np.linalg.norm(v - means[c])
        others = [np.linalg.norm(v - m) for cc, m in means.items() if cc != c]
        b = min(others) if others else None
        alone = sum(1 for cc, _ in mem if cc == c) == 1
        s = 0.0 if alone or b is None or max(a, b) == 0 else (b - a) / max(a, b)
        per.setdefault(c, []).append(s)
    got = {r["cluster_id"]: (r["size"], r["silhouette"])
           for r in cl.cluster_silhouette(spark, t.post_vectors, t.posts, DEFAULT_VERSION, 8).collect()}
    assert set(got) == set(range(8))
    for c in range(8):
        if c in per:
            assert got[c][0] == len(per[c])
            assert got[c][1] == pytest.approx(float(np.mean(per[c])), abs=1e-9)
        else:
            assert got[c] == (0, None)


def test_closest_posts_equal_a_plain_search(spark):
    """Many slices of posts, some with several vectors and some with the same: single precision alone would mix them up."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=16)
    vectors = [[(base + rng.normal(size=16) * 1e-3).tolist() for _ in range(1 + i % 3 // 2)] for i in range(1500)]
    vectors[1400] = vectors[7]
    wanted = base + rng.normal(size=(3, 16))
    posts = spark.createDataFrame(list(enumerate(vectors)), "post_row_id long, vectors array<array<double>>").coalesce(1)
    found = search._closest(posts, pa.table({"search": range(3), "vector": pa.array([list(w) for w in wanted])}), 5).collect()
    for s, w in enumerate(wanted):
        far = [min(round(1 - np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w), 12) for v in own) for own in vectors]
        got = sorted((round(r.distance, 11), r.id) for r in found if r.search == s)
        assert [i for _, i in got] == [i for _, i in sorted((round(d, 11), i) for i, d in enumerate(far))[:5]]
