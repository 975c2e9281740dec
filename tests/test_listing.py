"""Listing pages: entries, cursors and times parsed from pages the tests write themselves."""

import datetime as dt

from pyspark.sql import functions as F
from threadscope.sources import listing
from threadscope.sources.tables import LISTING_PAGES

BASE = "https://forum.example.com"

# A made-up listing page in the shape the crawler lands.
PAGE = """<!doctype html><html><head><script>var t = '<div class="thing" data-fullname="t3_zz9">';</script>
<style>.thing{}</style></head><body>
<div class="thing link" data-fullname="t3_ab12">
  <div class="entry">
    <a class="title may-blank" href="/r/src0/comments/ab12/x/">Patch   notes &amp; fixes</a>
    <time datetime="2024-03-01T10:00:00+02:00">2 hours ago</time>
    <a class="author">alice</a>
    <a class="comments" href="/r/src0/comments/ab12/x/">3 comments</a>
  </div>
</div>
<div class="thing" data-fullname="t1_x"><a class="title" href="https://img.example.net/a.PNG">Img</a>
  <a class="comments">no link</a><a class="comments" href="/r/a/comments/k9/t/">c</a>
  <span>Promoted</span></div>
<div class="thing" data-fullname="t3_"><a class="title">bare</a></div>
<div class="thing"><a class="title">no id at all</a></div>
<div class="thing other" data-fullname="t3_cd34"><p><a class="title" href="/user/a/">Nested <b>bold</b>&nbsp;title</a></p>
<time>no attr</time><time datetime="2024-01-01">x</time></div>
<span class="next-button"><a>no href</a><a href="/r/src0/new/?count=25&amp;after=t3_cd34">next</a></span>
<span class="next-button"><a href="/r/src0/new/?after=t3_other">second</a></span>
</body></html>"""

# The same kind of page cut in the middle of an entry's opening tag.
CUT = PAGE[:PAGE.index('<div class="thing other"') + 20]


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_parse_listing_posts(spark):
    pages = pages_df(spark, [(1, 1, "src0", 1, None, dt.datetime(2024, 3, 1), PAGE)])
    parsed = listing.parse_pages(pages)
    rows = {r["position"]: r for r in listing.listing_posts(parsed, BASE).collect()}
    assert sorted(rows) == [1, 2, 5]
    a = rows[1]
    assert a["post_id"] == "ab12" and a["title"] == "Patch notes & fixes" and a["clean_text"] == a["title"]
    assert a["body"] == "" and a["created_at"] == dt.datetime(2024, 3, 1, 8)
    assert a["post_url"] == BASE + "/r/src0/comments/ab12/x/" and a["image_url"] is None and a["is_ad"] is False
    assert a["author_masked"] == "user_138762" and a["forum"] == "src0"
    b = rows[2]
    assert b["post_id"] == "k9" and b["is_ad"] is True and b["image_url"] == "https://img.example.net/a.PNG"
    assert b["author_masked"] == "user_unknown" and b["created_at"] is None
    c = rows[5]
    assert c["post_id"] == "cd34" and c["title"] == "Nested bold title" and c["post_url"] == "/user/a/"
    assert c["created_at"] is None


def test_cursor_and_times(spark):
    pages = pages_df(spark, [(1, 1, "src0", 1, None, dt.datetime(2024, 3, 1), PAGE),
                             (2, 1, "src0", 2, "t3_cd34", dt.datetime(2024, 3, 1), CUT)])
    parsed = listing.parse_pages(pages)
    cur = {r["page_id"]: r["next_after"] for r in listing.next_cursors(parsed).collect()}
    assert cur == {1: "t3_cd34", 2: None}
    times = [(r["page_id"], r["position"], r["raw"]) for r in listing.time_attributes(parsed).collect()]
    assert sorted(times) == [(1, 1, "2024-03-01T10:00:00+02:00"), (1, 2, "2024-01-01"),
                             (2, 1, "2024-03-01T10:00:00+02:00")]


def test_cut_page_keeps_complete_entries(spark):
    pages = pages_df(spark, [(2, 1, "src0", 2, None, dt.datetime(2024, 3, 1), CUT)])
    parsed = listing.parse_pages(pages)
    ids = sorted(r["post_id"] for r in listing.listing_posts(parsed, BASE).collect())
    assert ids == ["ab12", "k9"]


def listing_page(ids, after, nxt):
    entries = "".join(f'<div class="thing" data-fullname="t3_{i}"><a class="title" href="/r/s/comments/{i}/">'
                      f't{i}</a></div>' for i in ids)
    link = f'<span class="next-button"><a href="/r/s/new/?after={nxt}">n</a></span>' if nxt else ""
    return f"<html><body>{entries}{link}</body></html>"


def test_pages_of_one_split_are_spread(spark):
    """One row group is read by one task, though the file has more splits: the other tasks would get nothing."""
    ids = spark.range(0, 300, 1, 1).union(spark.range(0, 0, 1, 64))
    pages = ids.select(*[(F.col("id") if f.name == "page_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in LISTING_PAGES.fields])
    parsed = listing.parse_pages(pages)
    assert parsed.count() == 300 and parsed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200
