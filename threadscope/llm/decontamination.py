"""Benchmark decontamination: find passages of test questions and answers inside training text.

Both sides are normalised alike: A-Z become lower case and words are runs of digits, a-z and
non-ASCII bytes. Every ten consecutive words of a benchmark item form a window (a shorter item is one
window), and one Aho-Corasick automaton over all windows reads each document once. Matches are mapped
back to character offsets of the original text.

Null and empty texts have no words and are clean; an item without words matches nothing. Repeated
items count once per id; items without an id are matched but not listed. Computed columns take the
place of input columns of the same name.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.texts import kept_columns, map_texts, written

WINDOW_WORDS = 10

# Benchmark text that one automaton holds; a larger benchmark is matched block by block.
BLOCK_BYTES = 16 << 20

_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                for b in range(256))

HITS = ("n_words bigint, hits array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint, "
        "items: array<string>>>")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton | None:
    """An automaton over all windows of the items; each window knows its length in words and its items."""
    owners: dict[bytes, set] = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" ".join(words[i: i + window])].add(item)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for passage, ids in owners.items():
        # Latin-1 gives one character per byte, so the automaton walks over UTF-8 bytes.
        found.add_word(f" {passage.decode('latin-1')} ", (passage.count(b" ") + 1, sorted(i for i in ids if i is not None)))
    found.make_automaton()
    return found


def _locate(text: str, matches: list[tuple[int, tuple[int, list[str]]]], normal: str) -> list[dict]:
    """Word numbers and character offsets of the matches in the original text."""
    word = np.frombuffer(text.encode().translate(_NORMAL), np.uint8) != 0x20
    raw = np.frombuffer(text.encode(), np.uint8)
    points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = points[edges[::2]], points[edges[1::2]]
    spaces = np.cumsum(np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20)
    hits = []
    for end, (length, items) in matches:
        last = int(spaces[end]) - 2
        first = last - length + 1
        hits.append({"first_word": first, "last_word": last, "start": int(starts[first]), "end": int(ends[last]),
                     "items": items})
    return hits


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, keep: list[str] | None = None,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append `n_words` and `hits` to the documents: each benchmark window found, with its words, offsets and items.

    The benchmark is read in blocks of bounded size, one automaton each; one block is the usual case.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = F.octet_length(F.coalesce("text", F.lit("")))
    total = items.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    carried = kept_columns(docs, ["n_words", "hits"], keep)
    rows = docs.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{text_col}`").alias("__source"))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        if block:
            rows = written(rows.withColumnRenamed("hits", "__hits"), "decontamination")
        kept = [c for c in rows.columns if c != "__source" or block < blocks - 1]
        rows = map_texts(rows, "__source", HITS, _scanner(docs.sparkSession, part, window), kept)
        if block:
            rows = rows.withColumn("hits", F.concat("__hits", "hits")).drop("__hits")
    return rows


def _scanner(spark: SparkSession, items: DataFrame, window: int) -> Callable[[pa.Array], list]:
    """A function that scans texts for the items' windows; each task builds the automaton once."""
    shared = spark.sparkContext.broadcast([tuple(r) for r in items.collect()])
    built: list = []

    def scan(texts: pa.Array) -> list:
        if not built:
            built.append(build_automaton(shared.value, window))
        counts, found = [], []
        for text in texts.to_pylist():
            words = normal_words(text)
            normal = f" {b' '.join(words).decode('latin-1')} "
            matches = list(built[0].iter(normal)) if built[0] else []
            counts.append(len(words))
            found.append(_locate(text, matches, normal) if matches else [])
        return [pa.array(counts, pa.int64()), pa.array(found, _HITS_TYPE)]

    return scan


_HITS_TYPE = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()),
                                 ("end", pa.int64()), ("items", pa.list_(pa.string()))]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns only."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return find_passages(inner, benchmark, keep=["row"]).where(F.size("hits") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """For every document: its words, how many lie in benchmark passages, and which items they come from."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.flatten(F.col("hits.items"))))
    words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first_word"], h["last_word"]))))
    return found.select("doc_id", "n_words", F.size(words).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"),
                        F.transform("hits", lambda h: F.struct(h["start"], h["end"])).alias("spans"))
