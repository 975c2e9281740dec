"""Physical plans: scans read only the needed columns and take the filters."""

from threadscope.plans import jobs
from threadscope.sources import listing
from threadscope.sources.tables import Tables


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scan_reads_only_model_columns(spark, sf001):
    plan = _plan(jobs.scan_tables(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "clean_text" in schema and "cluster_id" in schema
    assert "body" not in schema and "title" not in schema and "post_url" not in schema


def test_version_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.version_slice(spark, sf001))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "EqualTo(model_version" in pushed


def test_eligible_posts_push_the_text_filter(spark, sf001):
    plan = _plan(jobs.eligible_posts(spark, sf001))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "IsNotNull(clean_text)" in pushed


def test_small_batch_merge_does_not_shuffle_the_store(spark, sf001):
    plan = _plan(jobs.upsert_posts(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_pages_are_parsed_once(spark, sf001):
    parsed = listing.parse_pages(Tables(spark, sf001).listing_pages)
    assert _plan(listing.page_summaries(parsed)).count("MapInArrow") == 1
    assert _plan(listing.listing_posts(parsed, jobs.SITE_BASE)).count("MapInArrow") == 1
    # The crawl rules read the materialised summaries.
    assert "MapInArrow" not in _plan(jobs.ingest_budget(spark, sf001))
    assert "MapInArrow" not in _plan(jobs.ingest_counts(spark, sf001))


def test_frequent_terms_take_one_pass(spark, sf001):
    assert _plan(jobs.approx_top_terms(spark, sf001)).count("FileScan") == 1
