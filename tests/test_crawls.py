"""How saturated a forum's listing is, against plain sets."""

from collections import defaultdict
from threadscope.plans import jobs
from threadscope.sources import listing
from threadscope.sources.tables import Tables


def saturation(pages, entries):
    """Rows by walking through each forum's crawls in turn."""
    listed = {key: set() for key in pages}
    for key, post in entries:
        listed[key].add(post)
    rows, known, last = [], defaultdict(set), {}
    for crawl, forum in sorted(listed):
        own = listed[crawl, forum]
        new = len(own - known[forum])
        rows.append((crawl, forum, len(own), new, len(own & last[forum]) if forum in last else None, new / len(own) if own else None))
        known[forum] |= own
        last[forum] = own
    return rows


def test_saturation_of_stored_crawls(spark, sf001):
    parsed = listing.parse_pages(Tables(spark, sf001).refresh_pages)
    page = {r.page_id: (r.crawl_id, r.forum) for r in parsed.select("page_id", "crawl_id", "forum").collect()}
    entries = [(page[r.page_id], r.post_id) for r in listing.listing_posts(parsed, "").collect()]
    assert sorted(map(tuple, jobs.crawl_saturation(spark, sf001).collect())) == saturation(page.values(), entries)
