"""Landed listing pages: parse entries, pagination cursors and post times.

Pages are parsed once, on the executors, by a small streaming HTML tokenizer
(the standard library's `html.parser`) inside `mapInArrow`: Arrow batches in,
Arrow batches out, one pass over each page. The tokenizer only reports raw
fields (attribute values and text, entities decoded); every field rule (id
extraction, whitespace, masking, ad markers, URL and time handling) is applied
afterwards as Spark column expressions.

Tree rules: script and style contents are text, never markup; an end tag closes
the nearest open element of that name and everything opened inside it; an end
tag with no open element of its name is ignored; void elements never open. A
page cut mid-way keeps what was complete before the cut: a trailing partial tag
is dropped, and elements still open at the end close there.
"""

from __future__ import annotations

import html as _html
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import text as tx
from threadscope.sources.tables import LISTING_PAGES

# Pages that one task parses, and pages whose parsed fields a task holds at once.
TASK_PAGES, SLICE_PAGES = 1000, 64

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())

ENTRY = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("comments_href", T.StringType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("title_href", T.StringType()),
    T.StructField("author_text", T.StringType()),
    T.StructField("time_datetime", T.StringType()),
    T.StructField("text", T.StringType()),
])

PARSED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
    T.StructField("next_href", T.StringType()),
    T.StructField("has_next_span", T.BooleanType()),
    T.StructField("times", T.ArrayType(T.StringType())),
    T.StructField("complete", T.BooleanType()),
    *[f for f in LISTING_PAGES.fields if f.name not in ("page_id", "html")],
])


def _classes(attrs: dict) -> set[str]:
    return set((attrs.get("class") or "").split())


class _Entry:
    __slots__ = ("position", "fullname", "comments_href", "title_parts", "has_title", "title_href",
                 "author_parts", "has_author", "time_datetime", "has_time", "texts")

    def __init__(self, position: int, fullname: str | None):
        self.position = position
        self.fullname = fullname
        self.comments_href = None
        self.title_parts: list[str] = []
        self.has_title = False
        self.title_href = None
        self.author_parts: list[str] = []
        self.has_author = False
        self.time_datetime = None
        self.has_time = False
        self.texts: list[str] = []

    def row(self) -> dict:
        return {
            "position": self.position,
            "fullname": self.fullname,
            "comments_href": self.comments_href,
            "title_text": "".join(self.title_parts),
            "has_title": self.has_title,
            "title_href": self.title_href,
            "author_text": "".join(self.author_parts),
            "time_datetime": self.time_datetime,
            "text": " ".join(t for t in (s.strip() for s in self.texts) if t),
        }


class ListingParser(HTMLParser):
    """Collects listing entries, the first next-button link and all time attributes of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []          # [tag, entry it opens or None, captures it opens]
        self.entries: list[_Entry] = []
        self.open_entries: list[_Entry] = []
        self.captures: list[tuple[str, _Entry]] = []
        self.next_span_depth: int | None = None
        self.seen_next_span = False
        self.next_href: str | None = None
        self.times: list[str] = []

    def handle_starttag(self, tag, attrs):
        a = {k: ("" if v is None else v) for k, v in attrs}
        cls = _classes(a)
        if tag == "time" and "datetime" in a:
            self.times.append(a["datetime"])
        new_caps: list[tuple[str, _Entry]] = []
        for e in self.open_entries:
            if tag == "a":
                if "title" in cls and not e.has_title:
                    e.has_title = True
                    e.title_href = a.get("href")
                    new_caps.append(("title", e))
                if "author" in cls and not e.has_author:
                    e.has_author = True
                    new_caps.append(("author", e))
                if "comments" in cls and "href" in a and e.comments_href is None:
                    e.comments_href = a["href"]
            elif tag == "time" and not e.has_time:
                e.has_time = True
                e.time_datetime = a.get("datetime")
        if tag == "a" and self.next_span_depth is not None and self.next_href is None and "href" in a:
            self.next_href = a["href"]
        if tag in VOID:
            return
        entry = None
        if tag == "div" and "thing" in cls:
            entry = _Entry(len(self.entries) + 1, a.get("data-fullname"))
            self.entries.append(entry)
            self.open_entries.append(entry)
        if tag == "span" and "next-button" in cls and not self.seen_next_span:
            self.seen_next_span = True
            self.next_span_depth = len(self.stack)
        self.captures.extend(new_caps)
        self.stack.append([tag, entry, new_caps])

    def handle_startendtag(self, tag, attrs):
        # A self-closing form opens nothing, but its attributes still count.
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return

    def _pop_to(self, i: int) -> None:
        while len(self.stack) > i:
            _, entry, caps = self.stack.pop()
            if entry is not None:
                self.open_entries.remove(entry)
            for c in caps:
                self.captures.remove(c)
            if self.next_span_depth is not None and len(self.stack) <= self.next_span_depth:
                self.next_span_depth = None

    def handle_data(self, data):
        for e in self.open_entries:
            e.texts.append(data)
        for kind, e in self.captures:
            (e.title_parts if kind == "title" else e.author_parts).append(data)

    def finish(self) -> None:
        """End of input without flushing a trailing partial tag: only complete text counts."""
        rest = self.rawdata
        if rest and not rest.startswith("<"):
            self.handle_data(_html.unescape(rest.split("<", 1)[0]))
        self._pop_to(0)


def parse_page(html: str | None) -> tuple[list[dict], str | None, bool, list[str]]:
    p = ListingParser()
    p.feed(html or "")
    p.finish()
    return [e.row() for e in p.entries], p.next_href, p.seen_next_span, p.times


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parsed_fields = [
        ("page_id", pa.int64()),
        ("entries", pa.list_(pa.struct([
            ("position", pa.int32()), ("fullname", pa.string()), ("comments_href", pa.string()),
            ("title_text", pa.string()), ("has_title", pa.bool_()), ("title_href", pa.string()),
            ("author_text", pa.string()), ("time_datetime", pa.string()), ("text", pa.string())]))),
        ("next_href", pa.string()),
        ("has_next_span", pa.bool_()),
        ("times", pa.list_(pa.string())),
        ("complete", pa.bool_()),
    ]
    for b in (batch.slice(start, SLICE_PAGES) for batch in batches for start in range(0, batch.num_rows, SLICE_PAGES)):
        page_fields = [f for f in b.schema if f.name not in ("page_id", "html")]
        schema = pa.schema([*parsed_fields, *page_fields])
        ids = b.column("page_id").to_pylist()
        pages = b.column("html").to_pylist()
        out = {"page_id": [], "entries": [], "next_href": [], "has_next_span": [], "times": [], "complete": []}
        for pid, h in zip(ids, pages):
            entries, nxt, has_span, times = parse_page(h)
            out["page_id"].append(pid)
            out["entries"].append(entries)
            out["next_href"].append(nxt)
            out["has_next_span"].append(has_span)
            out["times"].append(times)
            out["complete"].append(None if h is None else h.rstrip()[-7:].lower() == "</html>")
        out |= {f.name: b.column(f.name) for f in page_fields}
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def parse_pages(pages: DataFrame, min_partitions: int | None = None, task_pages: int = TASK_PAGES) -> DataFrame:
    """One row per page: its entries' raw fields, the next-button link, all time attributes, whether the
    document is complete, and the page's own columns (crawl, forum, page number, cursor, time).

    Pages are first spread evenly, about `task_pages` to a task. A file's own splits don't do that: one row group is
    read by one task, however many splits the file has.
    """
    want = min_partitions or pages.sparkSession.sparkContext.defaultParallelism
    p = pages.select(*[f.name for f in LISTING_PAGES.fields])
    return p.repartition(max(want, -(-pages.count() // task_pages)), "page_id").mapInArrow(_parse_batches, PARSED)


def entry_rows(parsed: DataFrame) -> DataFrame:
    """(page_id, entry fields...) for every entry of every page, in page order."""
    return parsed.select("page_id", "forum", F.explode("entries").alias("e")).select("page_id", "forum", "e.*")


def entry_post_ids(parsed: DataFrame) -> DataFrame:
    e = entry_rows(parsed)
    return e.select("page_id", "position", tx.extract_post_id("fullname", "comments_href").alias("post_id"))


def entry_post_urls(parsed: DataFrame, base: str) -> DataFrame:
    e = entry_rows(parsed)
    return e.select("page_id", "position", tx.resolve_post_url("title_href", base).alias("post_url"))


def listing_posts(parsed: DataFrame, base: str) -> DataFrame:
    """One row per entry with a post id: the crawler's stored fields, keyed by (page_id, position)."""
    e = entry_rows(parsed)
    pid = tx.extract_post_id("fullname", "comments_href")
    url = tx.resolve_post_url("title_href", base)
    title = F.when(F.col("has_title"), tx.normalize_whitespace("title_text")).otherwise(F.lit(""))
    rows = e.select(
        "page_id", "position", "forum", pid.alias("post_id"), title.alias("title"), F.lit("").alias("body"),
        tx.mask_author(F.coalesce("author_text", F.lit(""))).alias("author_masked"),
        tx.parse_created_at("time_datetime").alias("created_at"),
        url.alias("post_url"), tx.flag_ads("text").alias("is_ad"))
    rows = rows.where(F.col("post_id").isNotNull() & (F.col("post_id") != F.lit("")))
    return rows.select("page_id", "position", "post_id", "forum", "title", "body",
                       F.col("title").alias("clean_text"), "author_masked", "created_at", "post_url",
                       tx.detect_image_url("post_url").alias("image_url"), "is_ad")


def next_cursors(parsed: DataFrame) -> DataFrame:
    """(page_id, next_after): the cursor the crawler would fetch next, NULL when none."""
    return parsed.select("page_id", tx.next_cursor("next_href").alias("next_after"))


def time_attributes(parsed: DataFrame) -> DataFrame:
    """(page_id, position, raw, created_at) for every time element with a datetime attribute."""
    t = parsed.select("page_id", F.posexplode("times").alias("pos", "raw"))
    return t.select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "raw",
                    tx.parse_created_at("raw").alias("created_at"))


def page_summaries(parsed: DataFrame) -> DataFrame:
    """One small row per page: its own columns, entries with a post id (n_rows) and the next cursor (next_after)."""
    def has_id(e):
        return tx.extract_post_id(e["fullname"], e["comments_href"]).isNotNull()

    return parsed.select("page_id", "crawl_id", "forum", "page_no", "after", "fetched_at", "complete",
                         F.size(F.filter("entries", has_id)).cast("long").alias("n_rows"),
                         tx.next_cursor("next_href").alias("next_after"))
