"""Vocabulary and topic centres kept from the change feed: equal to a recount of the merged store after every batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.util import norm, rows_of
from threadscope.operators import clusters as cl
from threadscope.operators import merge as mg
from threadscope.operators import posts as po
from threadscope.operators import tfidf
from threadscope.sources.tables import MODEL_TERMS, POST_UPDATES, POST_VECTORS, POSTS
from threadscope.streaming import upkeep

T0 = dt.datetime(2024, 1, 1)


def update(uid, pid, text, ad=False):
    return (uid, pid, "f", "t", None, text, "u", T0, "", None, ad, T0)


# Edits, a post that becomes an ad and comes back, one that loses its text, redeliveries, late and unusable updates.
BATCHES = [
    [update(1, "aa", "cat dog"), update(2, "bb", "cat bird bird"), update(2, "bb", "cat bird bird"), update(3, None, "cat")],
    [update(5, "aa", "cat dog", ad=True), update(4, "aa", "dog dog"), update(6, "cc", "dog"), update(7, "old", "bird")],
    [update(2, "bb", "cat bird bird"), update(8, "cc", ""), update(9, "aa", "dog cat"), update(10, "Bad!", "cat")],
    [update(11, "dd", "unknown words"), update(12, "old", None)],
]
STORED = [(1, "old", "f", "t", None, "cat cat dog", "u", T0, "", None, None, 0), (2, "ad", "f", "t", None, "cat", "u", T0, "", None, True, 1),
          (3, "kept", "f", "t", None, "dog bird", "u", T0, "", None, False, 1)]


@pytest.fixture()
def posts(spark):
    return spark.createDataFrame(STORED, POSTS)


def land(spark, folder, number, rows):
    spark.createDataFrame(rows, POST_UPDATES).coalesce(1).write.parquet(f"{folder}/landing/c-{number:03d}")


def recounted(spark, posts, batches):
    feed = spark.createDataFrame([r for b in batches for r in b], POST_UPDATES)
    merged = mg.merge_posts(posts, mg.ok_updates(feed), ["update_id"]) if batches else posts
    return tfidf.corpus_vocabulary(po.eligible_posts(merged), 1, 0.9, 3, [])[0].terms


def test_vocabulary_after_every_batch(spark, posts, tmp_path):
    work = str(tmp_path)
    for i, rows in enumerate(BATCHES):
        land(spark, work, i, rows)
        upkeep.vocabulary_stream(spark, f"{work}/landing/*", posts, f"{work}/state", f"{work}/log", 1, 0.9, 3, []).awaitTermination()
        assert rows_of(upkeep.current_vocabulary(spark, f"{work}/state")) == rows_of(recounted(spark, posts, BATCHES[:i + 1]))


def test_vocabulary_in_one_batch_and_after_a_stop(spark, posts, tmp_path, monkeypatch):
    work = str(tmp_path)
    for i, rows in enumerate(BATCHES):
        land(spark, work, i, rows)

    def run():
        upkeep.vocabulary_stream(spark, f"{work}/landing/*", posts, f"{work}/state", f"{work}/log", 1, 0.9, 3, [], max_files=3).awaitTermination()

    append, seen = upkeep.changes.append, []

    def stops_between_totals_and_states(rows, root, *more):
        seen.append(root)
        if len(seen) == 2:
            raise OSError("made up for the test")
        append(rows, root, *more)

    monkeypatch.setattr(upkeep.changes, "append", stops_between_totals_and_states)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    monkeypatch.undo()
    run()
    assert rows_of(upkeep.current_vocabulary(spark, f"{work}/state")) == rows_of(recounted(spark, posts, BATCHES))


@pytest.mark.parametrize("max_files", [1, 4])
def test_centres_follow_the_members(spark, posts, tmp_path, max_files):
    # Two terms, one per axis; the stored posts give topic 0 the first axis and topic 1 the second.
    terms = spark.createDataFrame([("m", "cat", 0, 1, 1.0, [1.0, 0.0]), ("m", "dog", 1, 1, 1.0, [0.0, 1.0])], MODEL_TERMS)
    vectors = spark.createDataFrame([(i, "x", 2, v, "m", T0) for i, v in [(1, [1.0, 0.0]), (1, [0.8, 0.6]), (3, [0.0, 1.0]), (2, [0.0, 1.0])]], POST_VECTORS)
    work = str(tmp_path)
    for i, rows in enumerate(BATCHES):
        land(spark, work, i, rows)

    def run():
        upkeep.centres_stream(spark, f"{work}/landing/*", posts, vectors, terms, f"{work}/state", f"{work}/log", "m", 3, [], max_files).awaitTermination()
        return {r.cluster_id: (r["size"], r.streamed, norm(r.centroid), norm(r.moved)) for r in upkeep.current_centres(spark, f"{work}/state").collect()}

    # Topic 0 keeps no stored member ("old" has updates) and gets "aa" or "bb", which lie nearest to its stored centre.
    stored = cl.cluster_centroids(spark, vectors, posts, "m", 3).where("cluster_id = 0").first().centroid
    diagonal = 0.5 ** 0.5
    total = (1 + diagonal, diagonal)
    length = sum(x * x for x in total) ** 0.5
    centre = tuple(x / length for x in total)
    want = {0: (2, 2, norm(centre), norm(1 - sum(a * b for a, b in zip(centre, stored)))),
            1: (2, 0, (0.0, 1.0), 0.0), 2: (0, 0, (0.0, 0.0), 1.0)}
    assert run() == want
    assert run() == want
