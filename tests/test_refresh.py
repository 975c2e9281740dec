"""The refresh cycle processes everything that has landed; snapshots can be replaced; failed refits lose no pages."""

from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.operators import merge
from threadscope.plans import modeling
from threadscope.sources import listing, store
from threadscope.sources.tables import CLUSTER_TOPICS, POST_VECTORS, POSTS, Tables


def test_a_later_write_replaces_a_snapshot(spark, tmp_path):
    root = str(tmp_path)
    for n in (1, 2):
        store.write_snapshot(spark.range(n), root, "same")
    assert store.read_snapshot(spark, root).count() == 2
    store.write_snapshot(spark.range(3), root, "same", once=True)
    assert store.read_snapshot(spark, root).count() == 2
    assert store.read_snapshot(spark, f"{root}/absent") is None


def test_a_line_break_ends_no_pattern(spark):
    times = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "s string").select(tx.parse_created_at("s").alias("t"))
    assert [r.t is None for r in times.collect()] == [False, True]
    updates = spark.createDataFrame([(1, "abc"), (2, "abc\n")], "update_id long, post_id string")
    assert {r.update_id: r.status for r in merge.validate_post_updates(updates).collect()} == {1: "ok", 2: "bad_post_id"}


def test_refresh_processes_every_page_and_post(spark, sf001, tmp_path):
    t, root = Tables(spark, sf001), str(tmp_path)
    pages = t.listing_pages
    modeling.refresh_cycle(spark, pages, t.posts, t.post_vectors, t.cluster_topics, root, k=4)
    posts = store.read_snapshot(spark, f"{root}/clusters/posts")
    listed = listing.listing_posts(store.cut_lineage(listing.parse_pages(pages)), "https://forum.example.com")
    assert listed.join(posts, "post_id", "left_anti").count() == 0
    pending = posts.where("NOT coalesce(is_ad, false) AND clean_text IS NULL")
    assert pending.count() == 0
    eligible = posts.where("NOT coalesce(is_ad, false) AND coalesce(clean_text, '') != ''").select(F.col("id").alias("post_row_id"))
    vectors = store.read_snapshot(spark, root, snapshot=f"post_vectors/{modeling.DEFAULT_VERSION}")
    assigned = store.read_snapshot(spark, f"{root}/clusters/assignments")
    assert eligible.join(vectors, "post_row_id", "left_anti").count() == 0
    assert eligible.join(assigned, "post_row_id", "left_anti").count() == 0


def test_a_refit_reads_the_whole_store_only_twice(spark, tmp_path):
    n, limit, k, root = 300, 120, 3, str(tmp_path)
    words = F.concat_ws(" ", *[F.concat(F.lit(f"word{c}"), F.char(F.lit(97) + F.col("id") % m)) for c, m in zip("abcd", (3, 5, 7, 11))])
    made_up = {"id": F.col("id"), "post_id": F.col("id").cast("string"), "forum": F.lit("f"), "title": words, "clean_text": words}
    rows = spark.range(1, n + 1).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in POSTS.fields])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    topics = modeling.refit_cycle(spark, rows.mapInArrow(counted, POSTS), spark.createDataFrame([], POST_VECTORS),
                                  spark.createDataFrame([], CLUSTER_TOPICS), root, k=k, embed_limit=limit, cluster_limit=limit,
                                  write_posts=False)
    assert read.value == 2 * n
    assert topics.where("top_terms != ''").count() == k
    index = store.read_snapshot(spark, f"{root}/topic_index")
    assert index.agg(F.sum("size")).first()[0] == limit
    assert index.where(F.size("recent") == 5).count() == k
