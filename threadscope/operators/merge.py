"""Keyed merges into the stored tables and checks of the change feed.

Parquet cannot update rows in place, so a merge is a join that produces the
whole next version of a table; the caller writes it as a new snapshot. Every
merge is keyed: per key the latest arriving row wins (NULLs included), so
replaying a batch gives the same table. Hot keys (such as a pinned post present
in a tenth of all deliveries) are collapsed by partial aggregation in each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.operators.posts import newest, not_ad
from threadscope.operators.ranking import global_row_number
from threadscope.operators.sizing import small_side
from threadscope.sources.store import cut_lineage
from threadscope.sources.tables import POST_COLUMNS

# Columns a delivery overwrites; id, forum and cluster_id of a known post are kept.
VALUE_COLUMNS = ["title", "body", "clean_text", "author_masked", "created_at",
                 "post_url", "image_url", "is_ad"]

# Largest number of chosen ids that is shipped to every task instead of shuffled.
BROADCAST_ID_LIMIT = 1_000_000

# Estimated bytes of one post key when shipped to every task.
KEY_ROW_BYTES = 64


def valid_post_key(c: Column | str = "post_id") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))


def collapse_batch(batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per post_id: the values of the last row, the forum of the first row, first and last arrival keys."""
    key = F.struct(*[F.col(c) for c in order])
    return (batch.groupBy("post_id")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS), key).alias("last"),
                 F.min_by(F.col("forum"), key).alias("first_forum"),
                 F.min(key).alias("first_key"), F.max(key).alias("last_key")))


def combine_changes(changes: DataFrame) -> DataFrame:
    """Collapsed rows of several batches as one row per post_id, the same however rows were dealt into batches."""
    return (changes.groupBy("post_id")
            .agg(F.max_by("last", "last_key").alias("last"), F.min_by("first_forum", "first_key").alias("first_forum"),
                 F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key")))


def merge_posts(store: DataFrame, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Upsert parsed rows into the post store by post_id; returns the whole next store.

    `order` names the batch columns giving arrival order (rows equal in it must
    be identical).
    """
    return merge_changes(store, collapse_batch(batch.where(valid_post_key()), order))


def merge_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert collapsed changes (one row per post_id) into the post store; returns the whole next store.

    The last row sets the value columns; known posts keep id, forum and
    cluster_id; a new post gets the forum of its first row, cluster_id NULL and
    id = largest existing id + rank of its first arrival among the new posts.
    The rank is computed with a distributed numbering, so no task ever holds
    all new posts.

    When the distinct keys are few enough to ship to every task, the store is
    never shuffled: untouched posts pass through a map-side anti join and only
    the posts that changed meet their new rows. Larger changes join the store by
    shuffling both sides.
    """
    agg = cut_lineage(changes)
    max_id = store.agg(F.max("id")).first()[0] or 0

    batch_keys = agg.select("post_id")
    keys = small_side(batch_keys, KEY_ROW_BYTES)
    if keys is not batch_keys:
        untouched = store.join(keys, "post_id", "left_anti").select(*POST_COLUMNS)
        touched = store.join(keys, "post_id", "left_semi")
    else:
        untouched, touched = None, store
    known = touched.select("post_id")

    new = agg.join(known, "post_id", "left_anti")
    ranked = global_row_number(new, [F.col("first_key")], out="_rank")
    new_rows = ranked.select(
        (F.lit(max_id) + F.col("_rank")).cast("long").alias("id"), "post_id",
        F.col("first_forum").alias("forum"),
        *[F.col("last." + c).alias(c) for c in VALUE_COLUMNS],
        F.lit(None).cast("int").alias("cluster_id"))

    upd = touched.join(agg.select("post_id", "last"), "post_id", "left")
    hit = F.col("last").isNotNull()
    updated = upd.select("id", "post_id", "forum",
                         *[F.when(hit, F.col("last." + c)).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
                         "cluster_id")
    out = updated.unionByName(new_rows).select(*POST_COLUMNS)
    return out if untouched is None else untouched.unionByName(out)


def validate_post_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct update_id: post_id, status of its key and number of deliveries."""
    pid = F.col("post_id")
    status = (F.when(~valid_post_key(pid), F.lit("missing_post_id"))
              .when(~pid.rlike(r"^[a-z0-9]+\z"), F.lit("bad_post_id"))
              .otherwise(F.lit("ok")))
    return (updates.groupBy("update_id")
            .agg(F.first("post_id").alias("post_id"), F.count(F.lit(1)).alias("deliveries"))
            .select("update_id", "post_id", status.alias("status"), "deliveries"))


def ok_updates(updates: DataFrame) -> DataFrame:
    """Deliveries whose post key is usable (status 'ok')."""
    return updates.where(F.col("post_id").rlike(r"^[a-z0-9]+\z"))


def bad_updates(updates: DataFrame) -> DataFrame:
    """Deliveries whose post key is missing or malformed, with their status."""
    pid = F.col("post_id")
    status = F.when(~valid_post_key(pid), F.lit("missing_post_id")).otherwise(F.lit("bad_post_id"))
    return (updates.where(~F.coalesce(pid.rlike(r"^[a-z0-9]+\z"), F.lit(False)))
            .withColumn("status", status))


FEED_COLUMNS = ["update_id", "forum", *VALUE_COLUMNS, "fetched_at"]


def latest_update_per_post(updates: DataFrame) -> DataFrame:
    """Per post_id: its newest delivered state, distinct deliveries and first fetch time."""
    u = updates.where(valid_post_key())
    last = F.max_by(F.struct(*FEED_COLUMNS), F.col("update_id"))
    agg = (u.groupBy("post_id")
           .agg(last.alias("l"), F.countDistinct("update_id").alias("n_updates"),
                F.min("fetched_at").alias("first_fetched_at")))
    return agg.select("post_id", *[F.col("l." + c).alias(c) for c in FEED_COLUMNS], "n_updates", "first_fetched_at")


# Updates of one post that are put in order together: a post with very many updates is spread over several tasks.
HISTORY_CHUNK = 100_000


def post_history(updates: DataFrame, chunk: int = HISTORY_CHUNK) -> DataFrame:
    """Every post's versions: (post_id, version, valid_from, valid_to, n_updates, contents).

    A version begins at a post's first update and wherever its contents differ from the update before. Updates are
    compared inside chunks of update ids; what chunks have to know of each other is one row per post and chunk.
    """
    contents = [x for c in VALUE_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    u = (ok_updates(updates).select("post_id", "update_id", *VALUE_COLUMNS).dropDuplicates(["post_id", "update_id"])
         .withColumns({"chunk": F.floor(F.col("update_id") / chunk), "digest": F.struct(F.xxhash64(*contents), F.xxhash64(F.lit(1), *contents))}))
    in_chunk, chunks = Window.partitionBy("post_id", "chunk").orderBy("update_id"), Window.partitionBy("post_id").orderBy("chunk")
    before = (u.groupBy("post_id", "chunk").agg(F.count(F.lit(1)).alias("n"), F.max_by("digest", "update_id").alias("last"))
              .select("post_id", "chunk", F.lag("last").over(chunks).alias("last_before"),
                      (F.sum("n").over(chunks) - F.col("n")).alias("n_before")))
    begins = (u.withColumns({"previous": F.lag("digest").over(in_chunk), "nr": F.row_number().over(in_chunk)})
              .join(before, ["post_id", "chunk"])
              .where(~F.col("digest").eqNullSafe(F.coalesce("previous", "last_before")))
              .withColumn("nr", F.col("nr") + F.col("n_before")))
    later = chunks.rowsBetween(1, Window.unboundedFollowing)
    total = u.groupBy("post_id").agg(F.count(F.lit(1)).alias("total"))
    # A chunk in which no version begins has no row here, so the next row is the next beginning.
    around = (begins.groupBy("post_id", "chunk").agg(F.count(F.lit(1)).alias("n_versions"), F.min(F.struct("update_id", "nr")).alias("first"))
              .select("post_id", "chunk", (F.sum("n_versions").over(chunks) - F.col("n_versions")).alias("versions_before"),
                      F.first("first").over(later).alias("first_after"))
              .join(total, "post_id"))
    following = F.coalesce(F.lead(F.struct("update_id", "nr")).over(in_chunk), F.col("first_after"))
    return (begins.join(around, ["post_id", "chunk"])
            .withColumns({"following": following, "version": (F.row_number().over(in_chunk) + F.col("versions_before")).cast("int")})
            .select("post_id", "version", F.col("update_id").alias("valid_from"), F.col("following.update_id").alias("valid_to"),
                    (F.coalesce("following.nr", F.col("total") + 1) - F.col("nr")).alias("n_updates"), *VALUE_COLUMNS))


def cross_forum_post_ids(updates: DataFrame) -> DataFrame:
    """Posts delivered under two or more forums, with the forum of their first delivery."""
    u = updates.where(valid_post_key())
    agg = (u.groupBy("post_id")
           .agg(F.array_sort(F.collect_set("forum")).alias("forums"),
                F.min_by("forum", F.col("update_id")).alias("first_forum"),
                F.countDistinct("update_id").alias("n_updates")))
    return agg.where(F.size("forums") >= 2)


def clean_pending(rows: DataFrame) -> DataFrame:
    """Rows with the clean_text of every pending non-ad row filled from its title and body."""
    pending = not_ad() & (F.coalesce(F.col("clean_text"), F.lit("")) == F.lit(""))
    return rows.withColumn("clean_text", F.when(pending, tx.clean_text(tx.compose_text("title", "body")))
                           .otherwise(F.col("clean_text")))


def backfill_clean_text(posts: DataFrame, limit: int | None = 2000, force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fill clean_text of the newest `limit` pending non-ad posts from their title and body.

    Returns (whole next store, cleaned rows as (id, clean_text)). With
    force=True every non-ad post is a candidate.
    """
    cand = not_ad() if force else not_ad() & (F.coalesce(F.col("clean_text"), F.lit("")) == F.lit(""))
    new_text = tx.clean_text(tx.compose_text("title", "body"))
    if limit is None:
        chosen = F.coalesce(cand, F.lit(False))
        store = posts.withColumn("clean_text", F.when(chosen, new_text).otherwise(F.col("clean_text")))
        cleaned = posts.where(chosen).select("id", new_text.alias("clean_text"))
        return store.select(*posts.columns), cleaned
    ids = newest(posts.where(cand).select("id"), limit).select("id", F.lit(True).alias("_chosen"))
    if limit <= BROADCAST_ID_LIMIT:
        ids = F.broadcast(ids)
    j = posts.join(ids, "id", "left")
    hit = F.col("_chosen").isNotNull()
    store = j.withColumn("clean_text", F.when(hit, new_text).otherwise(F.col("clean_text"))).select(*posts.columns)
    cleaned = j.where(hit).select("id", new_text.alias("clean_text"))
    return store, cleaned


def update_cluster_ids(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Write labels (id, cluster_id) onto posts; posts without a label keep their old one."""
    lab = labels.select("id", F.col("cluster_id").alias("_new"), F.lit(True).alias("_hit"))
    j = posts.join(lab, "id", "left")
    return j.withColumn("cluster_id", F.when(F.col("_hit").isNotNull(), F.col("_new")).otherwise(F.col("cluster_id"))) \
        .drop("_new", "_hit")


def with_run_labels(posts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Posts carrying the labels of one clustering run only; posts that the run did not label have none."""
    labels = assignments.groupBy(F.col("post_row_id").alias("id")).agg(F.min("cluster_id").alias("cluster_id"))
    return posts.drop("cluster_id").join(labels, "id", "left").select(*posts.columns)


def upsert_by_key(store: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch (unchanged, repeats kept) plus one batch row per key.

    When the batch holds different rows for one key, the least row (comparing
    the other columns in table order) wins, so reruns agree.
    """
    rest = [c for c in store.columns if c not in key]
    one_per_key = (batch.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"))
                   .select(*key, *[F.col("_r." + c).alias(c) for c in rest]))
    kept = store.join(one_per_key.select(*key), list(key), "left_anti").select(*store.columns)
    return kept.unionByName(one_per_key.select(*store.columns))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_VALUES = ", ".join(VALUE_COLUMNS)


def merge_posts_sql(batch: str, order: str) -> str:
    """The post store after merging `batch` (a SELECT over feed-shaped rows) in `order`."""
    picks = ", ".join(f"CASE WHEN a.post_id IS NOT NULL THEN a.last.{c} ELSE p.{c} END AS {c}" for c in VALUE_COLUMNS)
    news = ", ".join(f"a.last.{c} AS {c}" for c in VALUE_COLUMNS)
    return (f"WITH b AS (SELECT * FROM ({batch}) WHERE post_id IS NOT NULL AND post_id <> ''), "
            f"agg AS (SELECT post_id, arg_max(struct_pack({_VALUES}), {order}) AS last, "
            f"arg_min(forum, {order}) AS first_forum, min({order}) AS first_key FROM b GROUP BY post_id), "
            "mx AS (SELECT coalesce(max(id), 0) AS m FROM posts), "
            f"upd AS (SELECT p.id, p.post_id, p.forum, {picks}, p.cluster_id FROM posts p LEFT JOIN agg a "
            "USING (post_id)), "
            f"new AS (SELECT CAST(mx.m + row_number() OVER (ORDER BY a.first_key) AS BIGINT) AS id, a.post_id, "
            f"a.first_forum AS forum, {news}, CAST(NULL AS INTEGER) AS cluster_id FROM agg a, mx "
            "WHERE a.post_id NOT IN (SELECT post_id FROM posts)) "
            "SELECT * FROM upd UNION ALL SELECT * FROM new")


UPSERT_POSTS_SQL = merge_posts_sql("SELECT * FROM post_updates", "update_id")

APPLY_POST_UPDATES_SQL = merge_posts_sql("SELECT * FROM post_updates WHERE regexp_full_match(post_id, '[a-z0-9]+')",
                                         "update_id")

VALIDATE_POST_UPDATES_SQL = ("SELECT update_id, any_value(post_id) AS post_id, CASE WHEN any_value(post_id) IS NULL "
                             "OR any_value(post_id) = '' THEN 'missing_post_id' WHEN NOT regexp_full_match("
                             "any_value(post_id), '[a-z0-9]+') THEN 'bad_post_id' ELSE 'ok' END AS status, "
                             "count(*) AS deliveries FROM post_updates GROUP BY update_id")

_FEED = ", ".join(["update_id", "forum", *VALUE_COLUMNS, "fetched_at"])
LATEST_UPDATE_PER_POST_SQL = (f"SELECT post_id, l.*, n_updates, first_fetched_at FROM (SELECT post_id, "
                              f"arg_max(struct_pack({_FEED}), update_id) AS l, count(DISTINCT update_id) AS n_updates, "
                              "min(fetched_at) AS first_fetched_at FROM post_updates WHERE post_id IS NOT NULL AND "
                              "post_id <> '' GROUP BY post_id)")

CROSS_FORUM_POST_IDS_SQL = ("SELECT post_id, list_sort(list(DISTINCT forum)) AS forums, arg_min(forum, update_id) AS "
                            "first_forum, count(DISTINCT update_id) AS n_updates FROM post_updates WHERE post_id IS "
                            "NOT NULL AND post_id <> '' GROUP BY post_id HAVING count(DISTINCT forum) >= 2")

POST_HISTORY_SQL = (f"WITH u AS (SELECT DISTINCT post_id, update_id, {_VALUES} FROM post_updates WHERE regexp_full_match(post_id, '[a-z0-9]+')), "
                    f"b AS (SELECT *, CAST(struct_pack({_VALUES}) IS DISTINCT FROM lag(struct_pack({_VALUES})) OVER w AS INTEGER) AS begins "
                    "FROM u WINDOW w AS (PARTITION BY post_id ORDER BY update_id)), v AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY post_id "
                    "ORDER BY update_id) AS INTEGER) AS version FROM b), g AS (SELECT post_id, version, min(update_id) AS valid_from, count(*) AS "
                    "n_updates FROM v GROUP BY 1, 2) SELECT post_id, version, valid_from, lead(valid_from) OVER (PARTITION BY post_id ORDER BY "
                    f"version) AS valid_to, n_updates, {_VALUES} FROM g JOIN (SELECT post_id, update_id AS valid_from, {_VALUES} FROM u) USING "
                    "(post_id, valid_from)")

_NEW_TEXT = tx.CLEAN_SQL.format(x="coalesce(title, '') || ' ' || coalesce(body, '')")
_CHOSEN = ("SELECT id FROM posts WHERE NOT coalesce(is_ad, false) AND coalesce(clean_text, '') = '' "
           "ORDER BY id DESC LIMIT 2000")

BACKFILL_CLEAN_TEXT_SQL = (f"SELECT id, post_id, forum, title, body, CASE WHEN id IN ({_CHOSEN}) THEN {_NEW_TEXT} "
                           "ELSE clean_text END AS clean_text, author_masked, created_at, post_url, image_url, is_ad, "
                           "cluster_id FROM posts")

CLEAN_PENDING_POSTS_SQL = f"SELECT id, {_NEW_TEXT} AS clean_text FROM posts WHERE id IN ({_CHOSEN})"

