"""Published clustering runs and incremental embedding: laws, repeated runs, and runs that break halfway."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.util import rows_of
from threadscope.operators import search
from threadscope.operators import vectors as vo
from threadscope.plans import publishing as pb
from threadscope.plans.jobs import DEFAULT_VERSION
from threadscope.sources import store
from threadscope.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def publish(spark, t, root, k, posts=None):
    pb.publish_clustering_run(spark, t.post_vectors, t.posts if posts is None else posts, t.model_terms, t.cluster_topics, root, DEFAULT_VERSION, k)


def test_clusters_are_their_nearest_points(spark, tables, tmp_path):
    root, k = str(tmp_path), 5
    publish(spark, tables, root, k)
    stored = pb.centres(spark, root, DEFAULT_VERSION, k).orderBy("cluster_id").collect()
    points = np.array([r.vector for r in vo.points(tables.post_vectors, tables.posts, DEFAULT_VERSION, 128).collect()])
    centres = np.array([r.centre for r in stored])
    label = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert [r.cluster_id for r in stored] == list(range(k))
    assert [r["size"] for r in stored] == np.bincount(label, minlength=k).tolist()
    for c in range(k):
        assert np.allclose(points[label == c].mean(axis=0), centres[c], atol=1e-6)


def test_a_broken_run_leaves_the_earlier_one(spark, tables, tmp_path, monkeypatch):
    root = str(tmp_path)
    publish(spark, tables, root, 3)
    publish(spark, tables, root, 4)
    before = [rows_of(read(spark, root, DEFAULT_VERSION, 3)) for read in (pb.assignments, pb.centres)] + [rows_of(pb.topics(spark, root))]
    write, written = store._write, []

    def fails_at_the_last(df, folder, name, partition_by=None):
        if len(written) == 2:
            raise OSError("made up for the test")
        written.append(name)
        return write(df, folder, name, partition_by)

    monkeypatch.setattr(store, "_write", fails_at_the_last)
    with pytest.raises(OSError):
        publish(spark, tables, root, 3, tables.posts.where("id % 2 = 0"))
    monkeypatch.undo()
    assert before == [rows_of(read(spark, root, DEFAULT_VERSION, 3)) for read in (pb.assignments, pb.centres)] + [rows_of(pb.topics(spark, root))]
    publish(spark, tables, root, 3, tables.posts.where("id % 2 = 0"))
    assert rows_of(pb.assignments(spark, root, DEFAULT_VERSION, 3)) != before[0]
    assert pb.centres(spark, root, DEFAULT_VERSION, 4).count() == 4


def test_nothing_to_cluster(spark, tables, tmp_path):
    publish(spark, tables, str(tmp_path), 3, tables.posts.limit(0))
    stored = pb.centres(spark, str(tmp_path), DEFAULT_VERSION, 3)
    assert [(r.cluster_id, r["size"], r.centre) for r in stored.orderBy("cluster_id").collect()] == [(c, 0, None) for c in range(3)]


def test_a_second_sync_embeds_nothing(spark, tables, tmp_path):
    t, root = tables, str(tmp_path)
    fresh = pb.sync_embeddings_run(spark, t.posts, t.post_updates, t.post_vectors, t.model_terms, root)
    posts, vectors = pb.synced_tables(spark, root, t.posts, t.post_vectors, DEFAULT_VERSION)
    assert fresh.count() > 0
    other = F.col("model_version") != DEFAULT_VERSION
    assert rows_of(vectors.where(other)) == rows_of(t.post_vectors.where(other))
    own = vo.version_slice(vectors, DEFAULT_VERSION)
    assert rows_of(own.join(fresh, "post_row_id", "left_semi").drop("created_at")) == rows_of(fresh.select("post_row_id", "method", "dim", "vector", "model_version"))
    untouched = vo.version_slice(t.post_vectors, DEFAULT_VERSION).join(fresh, "post_row_id", "left_anti")
    assert rows_of(own.join(fresh, "post_row_id", "left_anti")) == rows_of(untouched)
    assert pb.sync_embeddings_run(spark, posts, t.post_updates, vectors, t.model_terms, root).count() == 0
