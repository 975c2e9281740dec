"""Summaries of the post store and the change feed for monitoring and topic reports.

All are single-pass aggregations with map-side partial aggregation, so a forum
or cluster holding a third of the rows costs no more than any other key: each
task folds its rows into one partial result per key before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions import text as tx
from threadscope.functions import vectors as vx
from threadscope.operators.posts import eligible_posts, not_ad


def ad_rate_by_forum(posts: DataFrame) -> DataFrame:
    """Per forum: posts, ads, posts of unknown ad status, and the share of ads."""
    return (posts.groupBy("forum")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count(F.when(F.col("is_ad"), 1)).alias("n_ads"),
                 F.count(F.when(F.col("is_ad").isNull(), 1)).alias("n_unknown"))
            .withColumn("ad_rate", F.col("n_ads") / F.col("n_posts")))


CYCLE_STAGES = ("ingest", "clean", "embed", "cluster", "keywords", "project")


def _seconds(start: Column, end: Column) -> Column:
    """Seconds from start to end (times without zone), with fractions."""
    days = F.datediff(end, start) * 86_400
    within = [F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t) for t in (start, end)]
    return (days + within[1] - within[0]).cast("double")


def stage_timings(log: DataFrame) -> DataFrame:
    """Per refresh cycle: its start, the seconds each stage took, and the whole cycle's when every stage ended.

    A stage without a start or an end has no time. Repeated log lines change nothing, as only first and last times count.
    """
    def time(stage: str, event: str) -> Column:
        return F.when((F.col("stage") == stage) & (F.col("event") == event), F.col("logged_at"))

    spans = log.groupBy("cycle_id").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("last_at"),
        *[F.min(time(s, "start")).alias(f"{s}_start") for s in CYCLE_STAGES], *[F.max(time(s, "end")).alias(f"{s}_end") for s in CYCLE_STAGES])
    took = spans.select("cycle_id", "started_at", "last_at",
                        *[_seconds(F.col(f"{s}_start"), F.col(f"{s}_end")).alias(f"{s}_s") for s in CYCLE_STAGES])
    complete = F.lit(True)
    for s in CYCLE_STAGES:
        complete = complete & F.col(f"{s}_s").isNotNull()
    return took.withColumn("total_s", F.when(complete, _seconds(F.col("started_at"), F.col("last_at")))).drop("last_at")


def topic_trend_weekly(posts: DataFrame, k: int = 8) -> DataFrame:
    """Posts per topic per calendar week (weeks start on Monday)."""
    p = posts.where(F.col("cluster_id").between(0, k - 1) & F.col("created_at").isNotNull())
    return (p.groupBy(F.date_trunc("week", F.col("created_at")).cast("date").alias("week_start"),
                      "cluster_id")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def emerging_terms(posts: DataFrame, weeks: int = 4, min_posts: int = 3, topn: int = 10,
                   stop_words: Sequence[str] | None = None) -> DataFrame:
    """Per week, the terms whose share of posts rose most against the `weeks` calendar weeks before.

    The score is the rise in standard errors of the difference of two shares. Each week's counts are added to the weeks
    that look back on it, so nothing but counts is shuffled.
    """
    p = (posts.where(F.col("created_at").isNotNull() & (F.col("clean_text") != F.lit("")) & not_ad())
         .select(F.date_trunc("week", "created_at").cast("date").alias("week"), "clean_text"))
    terms = p.select("week", F.explode(F.array_distinct(tx.tokenize("clean_text", stop_words))).alias("term"))

    def with_weeks_before(counts: DataFrame, key: list[str], now: str, before: str) -> DataFrame:
        looks_back = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("ago")
        return (counts.select("*", looks_back)
                .groupBy(F.date_add("week", F.col("ago") * 7).alias("week_start"), *key)
                .agg(F.sum(F.when(F.col("ago") == 0, F.col("count")).otherwise(0)).alias(now),
                     F.sum(F.when(F.col("ago") > 0, F.col("count")).otherwise(0)).alias(before)).where(F.col(now) > 0))

    totals = with_weeks_before(p.groupBy("week").count(), [], "n", "m").where("m > 0")
    counted = with_weeks_before(terms.groupBy("week", "term").count(), ["term"], "x", "y").where(F.col("x") >= min_posts)
    # One row per calendar week.
    shares = counted.join(F.broadcast(totals), "week_start").withColumns({
        "share": F.col("x") / F.col("n"), "share_before": F.col("y") / F.col("m"), "p": (F.col("x") + F.col("y")) / (F.col("n") + F.col("m"))})
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("n") + 1 / F.col("m")))
    scored = shares.where("share > share_before").withColumn("score", F.try_divide(F.col("share") - F.col("share_before"), error))
    order = Window.partitionBy("week_start").orderBy(vx.round_sig("score").desc(), "term")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= topn)
            .select("week_start", "rank", "term", F.col("x").alias("n_posts"), "share", "share_before", "score"))


def topic_forum_mix(posts: DataFrame, k: int = 8) -> DataFrame:
    """Which forums feed each topic: counts and shares within the topic."""
    counts = (posts.where(F.col("cluster_id").between(0, k - 1))
              .groupBy("cluster_id", "forum").agg(F.count(F.lit(1)).alias("n_posts")))
    # At most k x forums rows here, so the per-cluster total is a small second aggregation.
    totals = counts.groupBy("cluster_id").agg(F.sum("n_posts").alias("_total"))
    return (counts.join(F.broadcast(totals), "cluster_id")
            .withColumn("share", F.col("n_posts") / F.col("_total")).drop("_total"))


def approx_distinct_authors(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct masked authors per forum, 'user_unknown' left out."""
    author = F.when(F.col("author_masked") != F.lit("user_unknown"), F.col("author_masked"))
    return updates.groupBy("forum").agg(F.approx_count_distinct(author, rsd).cast("long").alias("est_authors"))


def approx_text_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per forum: eligible posts, and approximate median and 95th-percentile text length.

    percentile_approx keeps a bounded quantile summary per group and returns
    values that occur, with a rank error of at most n / accuracy.
    """
    e = posts.where(F.col("clean_text").isNotNull() & (F.col("clean_text") != F.lit(""))
                    & ~F.coalesce(F.col("is_ad"), F.lit(False)))
    length = F.char_length("clean_text")
    q = F.percentile_approx(length, [0.5, 0.95], accuracy)
    return (e.groupBy("forum")
            .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
            .select("forum", "n_posts", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95")))


def frequent_terms(posts: DataFrame, stop_words: Sequence[str] | None = None,
                   support: float = 0.0045, tracked: int = 10000) -> DataFrame:
    """Terms making up about `support` of all corpus tokens or more, with their estimated counts.

    One pass with a frequent-items sketch of at most `tracked` terms per task,
    whatever the vocabulary. Estimates are off by at most 3.5 / tracked of all
    tokens, so terms clearly above the support are always reported.
    """
    toks = eligible_posts(posts).select(F.explode(tx.tokenize("clean_text", stop_words)).alias("term"))
    most = int(1 / support) + 1
    top = toks.agg(F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(support) * F.col("n"))
            .select(F.col("t.item").alias("term"), F.col("t.count").alias("est_count")))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

AD_RATE_BY_FORUM_SQL = ("SELECT forum, count(*) AS n_posts, count(*) FILTER (WHERE is_ad) AS n_ads, "
                        "count(*) FILTER (WHERE is_ad IS NULL) AS n_unknown, "
                        "count(*) FILTER (WHERE is_ad) / count(*) AS ad_rate FROM posts GROUP BY forum")

TOPIC_TREND_WEEKLY_SQL = ("SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, cluster_id, "
                          "count(*) AS n_posts FROM posts WHERE cluster_id BETWEEN 0 AND 7 AND created_at IS NOT NULL "
                          "GROUP BY 1, 2")

TOPIC_FORUM_MIX_SQL = ("SELECT cluster_id, forum, count(*) AS n_posts, "
                       "count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share "
                       "FROM posts WHERE cluster_id BETWEEN 0 AND 7 GROUP BY 1, 2")

STAGE_TIMINGS_SQL = ("WITH s AS (SELECT cycle_id, min(logged_at) AS started_at, max(logged_at) AS last_at, " +
                     ", ".join(f"date_diff('microsecond', min(logged_at) FILTER (stage = '{s}' AND event = 'start'), "
                               f"max(logged_at) FILTER (stage = '{s}' AND event = 'end')) / 1e6 AS {s}_s" for s in CYCLE_STAGES) +
                     " FROM cycle_log GROUP BY 1) SELECT * EXCLUDE (last_at), CASE WHEN " +
                     " AND ".join(f"{s}_s IS NOT NULL" for s in CYCLE_STAGES) +
                     " THEN date_diff('microsecond', started_at, last_at) / 1e6 END AS total_s FROM s")

EMERGING_TERMS_SQL = ("WITH p AS (SELECT id, CAST(date_trunc('week', created_at) AS DATE) AS week, clean_text FROM posts WHERE created_at IS NOT "
                      "NULL AND clean_text <> '' AND NOT coalesce(is_ad, false)), t AS (SELECT DISTINCT id, week, unnest(" +
                      tx.tokens_sql("clean_text") + ") AS term FROM p), c AS (SELECT week, term, count(*) AS x FROM t GROUP BY 1, 2), "
                      "w AS (SELECT week, count(*) AS n FROM p GROUP BY 1), tot AS (SELECT a.week, a.n, sum(b.n) AS m FROM w a JOIN w b ON "
                      "b.week < a.week AND b.week >= a.week - 28 GROUP BY 1, 2), s AS (SELECT c.week, c.term, c.x, n, m, coalesce((SELECT sum(d.x) "
                      "FROM c d WHERE d.term = c.term AND d.week < c.week AND d.week >= c.week - 28), 0) AS y FROM c JOIN tot USING (week) WHERE "
                      "c.x >= 3), z AS (SELECT *, x / n AS share, y / m AS share_before, (x + y) / (n + m) AS q FROM s), r AS (SELECT *, (share - "
                      "share_before) / sqrt(q * (1 - q) * (1 / n + 1 / m)) AS score FROM z WHERE share > share_before), k AS (SELECT *, row_number() "
                      "OVER (PARTITION BY week ORDER BY round(score, 10) DESC, term) AS rank FROM r) SELECT week AS week_start, rank, term, x AS "
                      "n_posts, share, share_before, score FROM k WHERE rank <= 10")
