"""Keyed merges: last write wins, NULLs overwrite, replays change nothing, new ids follow arrival."""

import datetime as dt

from threadscope.operators import merge as mg
from threadscope.sources.tables import POST_UPDATES, POSTS

T0 = dt.datetime(2024, 1, 1)


def post(i, pid, forum, title, image="x.png", cluster=3):
    return (i, pid, forum, title, "", title, "user_000001", T0, "u", image, False, cluster)


def upd(uid, pid, forum, title, image=None):
    return (uid, pid, forum, title, "", title, "user_000002", T0, "u2", image, False, T0)


def test_known_post_keeps_id_forum_label_and_takes_nulls(spark):
    store = spark.createDataFrame([post(5, "ab", "f1", "old")], POSTS)
    batch = spark.createDataFrame([upd(1, "ab", "f2", "new", None)], POST_UPDATES)
    r = mg.merge_posts(store, batch, ["update_id"]).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["id"], r["forum"], r["cluster_id"], r["title"], r["image_url"]) == (5, "f1", 3, "new", None)


def test_new_posts_numbered_by_first_arrival(spark):
    store = spark.createDataFrame([post(10, "aa", "f", "a")], POSTS)
    batch = spark.createDataFrame([upd(7, "zz", "f2", "z1"), upd(3, "yy", "f3", "y1"), upd(9, "zz", "f4", "z2"),
                                   upd(4, None, "f", "none"), upd(5, "", "f", "empty")], POST_UPDATES)
    got = {r["post_id"]: (r["id"], r["forum"], r["title"], r["cluster_id"])
           for r in mg.merge_posts(store, batch, ["update_id"]).collect()}
    assert got == {"aa": (10, "f", "a", 3), "yy": (11, "f3", "y1", None), "zz": (12, "f2", "z2", None)}


def test_merge_is_idempotent(spark):
    store = spark.createDataFrame([post(1, "aa", "f", "a")], POSTS)
    batch = spark.createDataFrame([upd(2, "aa", "f", "a2"), upd(3, "bb", "g", "b"), upd(3, "bb", "g", "b")],
                                  POST_UPDATES)
    once = mg.merge_posts(store, batch, ["update_id"])
    twice = mg.merge_posts(once, batch, ["update_id"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_changes_combine_alike_in_any_batches(spark):
    store = spark.createDataFrame([post(1, "aa", "f", "a")], POSTS)
    rows = [upd(9, "aa", "f", "newest"), upd(4, "aa", "f", "older"), upd(7, "cc", "late", "c7"), upd(2, "cc", "early", "c2"),
            upd(5, "bb", "g", "b")]
    whole = mg.merge_posts(store, spark.createDataFrame(rows, POST_UPDATES), ["update_id"])
    parts = [mg.collapse_batch(spark.createDataFrame(r, POST_UPDATES), ["update_id"]) for r in (rows[:1] + rows[2:3], rows[1:2] + rows[3:])]
    dealt = mg.merge_changes(store, mg.combine_changes(parts[0].unionByName(parts[1])))
    assert sorted(map(str, whole.collect())) == sorted(map(str, dealt.collect()))
    assert {r.post_id: (r.id, r.forum, r.title) for r in dealt.collect()} == {
        "aa": (1, "f", "newest"), "cc": (2, "early", "c7"), "bb": (3, "g", "b")}


def test_backfill_limits_to_newest_pending(spark):
    rows = [(i, f"p{i}", "f", f"t{i}", None if i % 2 else "<b>b</b>", None if i < 4 else "done", "u", T0, "",
             None, True if i == 3 else None, None) for i in range(1, 6)]
    posts = spark.createDataFrame(rows, POSTS)
    store, cleaned = mg.backfill_clean_text(posts, limit=1)
    assert [(r["id"], r["clean_text"]) for r in cleaned.collect()] == [(2, "t2 b")]
    got = {r["id"]: r["clean_text"] for r in store.collect()}
    assert got == {1: None, 2: "t2 b", 3: None, 4: "done", 5: "done"}
    _, all_cleaned = mg.backfill_clean_text(posts, limit=None)
    assert sorted(r["id"] for r in all_cleaned.collect()) == [1, 2]


def test_upsert_by_key_keeps_other_rows_and_repeats(spark):
    store = spark.createDataFrame([("v1", 1, "a"), ("v1", 1, "a"), ("v2", 1, "b")], "v string, k int, t string")
    batch = spark.createDataFrame([("v2", 1, "c"), ("v2", 2, "d")], "v string, k int, t string")
    got = sorted(tuple(r) for r in mg.upsert_by_key(store, batch, ["v", "k"]).collect())
    assert got == [("v1", 1, "a"), ("v1", 1, "a"), ("v2", 1, "c"), ("v2", 2, "d")]


def test_feed_checks(spark):
    feed = spark.createDataFrame([upd(1, "ab1", "f", "x"), upd(1, "ab1", "f", "x"), upd(2, None, "f", "x"),
                                  upd(3, "", "f", "x"), upd(4, " AB1", "f", "x"), upd(5, "ab1", "g", "y")],
                                 POST_UPDATES)
    v = {r["update_id"]: (r["status"], r["deliveries"]) for r in mg.validate_post_updates(feed).collect()}
    assert v == {1: ("ok", 2), 2: ("missing_post_id", 1), 3: ("missing_post_id", 1), 4: ("bad_post_id", 1),
                 5: ("ok", 1)}
    latest = {r["post_id"]: (r["update_id"], r["n_updates"]) for r in mg.latest_update_per_post(feed).collect()}
    assert latest == {"ab1": (5, 2), " AB1": (4, 1)}
    cross = [(r["post_id"], r["forums"], r["first_forum"]) for r in mg.cross_forum_post_ids(feed).collect()]
    assert cross == [("ab1", ["f", "g"], "f")]


def test_large_batch_path_gives_the_same_store(spark, sf001, monkeypatch):
    from tests.util import rows_of
    from threadscope.sources.tables import Tables

    t = Tables(spark, sf001)
    store, batch = t.posts, mg.ok_updates(t.post_updates)
    small = rows_of(mg.merge_posts(store, batch, ["update_id"]))
    # Pretend the batch keys are too large to ship, so the store is joined by shuffling.
    monkeypatch.setattr(mg, "small_side", lambda df, *a, **k: df)
    large = rows_of(mg.merge_posts(store, batch, ["update_id"]))
    assert small == large
    assert len(small) == store.count() + batch.join(store, "post_id", "left_anti").select("post_id").distinct().count()


def test_history_is_the_same_in_chunks_of_any_size(spark):
    rows = [upd(u, "aa", "f", t) for u, t in enumerate("xxyyyxxzz")] + [upd(3, "aa", "f", "y"), upd(40, "aa", "g", "z"), upd(41, "aa", "f", "w"),
                                                                       upd(5, "bb", "f", "b", "i.png"), upd(6, "bb", "f", "b", None), upd(7, "B B", "f", "bad")]
    feed = spark.createDataFrame(rows, POST_UPDATES)
    for chunk in (1, 2, 4, 1000):
        got = sorted((r.post_id, r.version, r.valid_from, r.valid_to, r.n_updates, r.title, r.image_url) for r in mg.post_history(feed, chunk).collect())
        assert got == [("aa", 1, 0, 2, 2, "x", None), ("aa", 2, 2, 5, 3, "y", None), ("aa", 3, 5, 7, 2, "x", None), ("aa", 4, 7, 41, 3, "z", None),
                       ("aa", 5, 41, None, 1, "w", None), ("bb", 1, 5, 6, 1, "b", "i.png"), ("bb", 2, 6, None, 1, "b", None)]
