"""Numbering new clusters after old topics, against all possible numberings."""

from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.util import rows_of
from threadscope.operators.continuity import best_numbering
from threadscope.plans import modeling
from threadscope.plans.jobs import DEFAULT_VERSION
from threadscope.sources import store
from threadscope.sources.tables import Tables

matrices = st.integers(1, 5).flatmap(lambda k: st.lists(st.lists(st.integers(0, 3), min_size=k, max_size=k), min_size=k, max_size=k))


@settings(deadline=None, max_examples=300)
@given(matrices)
def test_numbering_is_the_first_of_the_best(shared):
    want = max(permutations(range(len(shared))), key=lambda ids: (sum(row[t] for row, t in zip(shared, ids)), [-t for t in ids]))
    assert best_numbering(shared) == list(want)


def test_many_clusters():
    k = 60
    assert best_numbering([[1000 if t == (c + 7) % k else 1 for t in range(k)] for c in range(k)]) == [(c + 7) % k for c in range(k)]


def test_labels_are_written_and_a_second_run_keeps_them(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    first = modeling.keep_topic_ids_job(spark, t.posts, t.post_vectors, str(tmp_path))
    assert sorted(r.topic_id for r in first.collect()) == list(range(8))
    posts = store.read_snapshot(spark, f"{tmp_path}/posts")
    embedded = t.post_vectors.where(f"model_version = '{DEFAULT_VERSION}'").selectExpr("post_row_id AS id")
    assert rows_of(posts.join(embedded, "id", "left_anti").select("id", "cluster_id")) == rows_of(
        t.posts.join(embedded, "id", "left_anti").select("id", "cluster_id"))
    assert rows_of(posts.drop("cluster_id")) == rows_of(t.posts.drop("cluster_id"))
    again = modeling.keep_topic_ids_job(spark, posts, t.post_vectors, str(tmp_path))
    assert all(r.kept == r["size"] for r in again.collect())
    assert [r.topic_id for r in again.orderBy("new_cluster").collect() if r["size"]] == [
        r.topic_id for r in first.orderBy("new_cluster").collect() if r["size"]]


@pytest.mark.parametrize("posts", [0, 3])
def test_fewer_posts_than_clusters(spark, sf001, tmp_path, posts):
    t = Tables(spark, sf001)
    some = t.posts.join(t.post_vectors.selectExpr("post_row_id AS id"), "id", "left_semi").orderBy("id").limit(posts)
    rows = modeling.keep_topic_ids_job(spark, some, t.post_vectors, str(tmp_path)).collect()
    assert len(rows) == 8 and sorted(r.topic_id for r in rows) == list(range(8))
