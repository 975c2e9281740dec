"""Exact repeats: remove every byte that lies in a 200-byte string occurring more than once in the corpus.

Suffixes are sorted, but not all of them. In every 200-byte window the 32-byte string with the smallest hash is its
anchor. Equal windows have the same anchor at the same offset, so it is enough to sort the text after each anchor
and, reversed, the text before it. Sampled splitters range-partition these suffixes by their leading bytes. Each
bucket sorts its suffixes by multikey quicksort; two windows are equal exactly when they fall into the same class
of both orders. Splitters never part suffixes that share their leading bytes, so no match lies across a bucket's edge.
Leading bytes with more suffixes than a bucket holds are not sorted: their windows are counted by a 128-bit hash.

Three steps keep the sorted part small: anchors that occur once are dropped after a count, surroundings that occur
twice or more as a whole need no sorting and go in once, and equal texts are taken as one.

Matches never cross documents and may lie in one document. A null text is empty. Repeated rows are copies of each
other. Texts are told apart by a 64-bit hash. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.rolling import hash_sums, span_hashes
from threadscope.llm.texts import slices, utf8, written

WINDOW = 200
ANCHOR = 32
REACH = WINDOW - ANCHOR
LEAD_BYTES = 16

# Suffixes that one bucket sorts.
BUCKET_ROWS = 40_000

# Neighbouring windows that are first counted as one, by the bytes they share.
BLOCK = 13

_POSITION_BITS = np.uint64(28)
_MIX = np.uint64(0x94D049BB133111EB)


def find_anchors(buf: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first window, number of windows, anchor offset in it, two hashes.

    The first hash is that of the anchor, the second that of everything the windows cover.
    """
    none = np.zeros(0, np.int64)
    if len(buf) < WINDOW:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = hash_sums(buf)
    starts = np.arange(len(buf) - ANCHOR + 1)
    grams = span_hashes(sums, starts, starts + ANCHOR)
    grams ^= grams >> np.uint64(32)
    grams *= _MIX
    least = (grams >> _POSITION_BITS << _POSITION_BITS) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    owner = (least & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    # Windows that reach into the next text do not count.
    owner[np.concatenate([np.arange(max(a, b - WINDOW + 1), min(b, len(owner))) for a, b in zip(at, at[1:])])] = -1
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    number = np.diff(np.append(first, len(owner)))
    real = owner[first] >= 0
    first, number = first[real], number[real]
    anchor = owner[first]
    text = np.searchsorted(at, first, "right") - 1
    covered = span_hashes(sums, first, first + number + WINDOW - 1)
    covered = (covered ^ (covered >> np.uint64(29))) * _MIX + (anchor - first).astype(np.uint64)
    return text, first - at[text], number, anchor - first, grams[anchor], covered


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            text, first, number, offset, anchor, covered = find_anchors(*utf8(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(text)), pa.array(first), pa.array(number.astype(np.int16)),
                 pa.array(offset.astype(np.int16)), pa.array(anchor.view(np.int64)), pa.array(covered.view(np.int64))],
                names=["key", "first", "windows", "offset", "anchor", "around"])


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each run of windows covers."""
    for batch in batches:
        rows = []
        for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "runs"))):
            data = text.encode()
            rows += [(key, r["first"], r["windows"], r["offset"], data[r["first"]: r["first"] + r["windows"] + WINDOW - 1])
                     for r in runs]
        if rows:
            key, first, windows, offset, around = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(first, pa.int64()), pa.array(windows, pa.int16()), pa.array(offset, pa.int16()),
                 pa.array([a[o: o + LEAD_BYTES] for a, o in zip(around, offset)], pa.binary()), pa.array(around, pa.binary())],
                names=["key", "first", "windows", "offset", "lead", "around"])


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of byte rows by multikey quicksort: split by one 8-byte word, then go on within ties only."""
    words = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order = np.arange(len(rows))
    place = np.arange(len(rows))
    group = np.zeros(len(rows), np.int64)
    for depth in range(words.shape[1]):
        if not len(place):
            break
        member = order[place]
        sort = np.lexsort((words[member, depth], group))
        member, group = member[sort], group[sort]
        order[place] = member
        value = words[member, depth]
        new = np.append(True, (value[1:] != value[:-1]) | (group[1:] != group[:-1]))
        tied = ~new | ~np.append(new[1:], True)
        group, place = np.cumsum(new)[tied], place[tied]
    return order


def _common(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Leading bytes that each sorted row shares with the one before it."""
    common = np.zeros(len(order), np.int64)
    for i in range(1, len(order), 50_000):
        here = order[i: i + 50_000]
        differ = rows[here] != rows[order[i - 1: i - 1 + len(here)]]
        common[i: i + len(here)] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return common


def repeated_windows(around: list[bytes], windows: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(run, window) of all windows that occur in two runs or more."""
    after = np.zeros((len(around), WINDOW), np.uint8)
    before = np.zeros((len(around), -(-REACH // 8) * 8), np.uint8)
    for i, (data, o) in enumerate(zip(around, offset)):
        row = np.frombuffer(data, np.uint8)
        after[i, : len(row) - o] = row[o: o + WINDOW]
        before[i, :o] = row[:o][::-1]
    sides = []
    for rows in (after, before):
        order = multikey_order(rows)
        sides.append((order, _common(rows, order)))
    found = []
    classes = [np.zeros(len(around), np.int64), np.zeros(len(around), np.int64)]
    for left in range(REACH + 1):
        own = np.flatnonzero((offset >= left) & (offset - left < windows))
        if len(own) < 2:
            continue
        for side, length, (order, common) in zip(classes, (WINDOW - left, left), sides):
            side[order] = np.cumsum(common < length)
        pair = classes[0][own] * (len(around) + 1) + classes[1][own]
        sort = np.argsort(pair)
        same = pair[sort[1:]] == pair[sort[:-1]]
        twice = own[sort[np.append(same, False) | np.append(False, same)]]
        found.append((twice, offset[twice] - left))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte spans that repeated windows cover, for one bucket of suffixes."""
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    first, windows, offset = (table[c].to_numpy().astype(np.int64) for c in ("first", "windows", "offset"))
    run, window = repeated_windows(table["around"].to_pylist(), windows, offset)
    start = first[run] + window
    order = np.lexsort((start, run))
    run, start = run[order], start[order]
    new = np.append(True, (run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1))[: len(run)]
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(run))[: len(heads)] - 1
    yield pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(run[heads])), pa.array(start[heads]),
                                      pa.array(start[last] + WINDOW)], names=["key", "start", "end"])


def _more_than_once(rows: DataFrame, data: Column) -> DataFrame:
    """The rows whose `data` occurs in two rows or more."""
    hashed = rows.withColumn("hash", F.unhex(F.md5(data)))
    return hashed.join(hashed.groupBy("hash").count().where("count > 1").select("hash"), "hash", "left_semi").drop("hash")


def count_windows(suffixes: DataFrame) -> DataFrame:
    """(key, start, end) of the byte spans that repeated windows cover, found by counting instead of sorting.

    Blocks of windows go first: if the bytes that all windows of a block share occur once, so does each window.
    """
    # A window is numbered by its bytes before the anchor.
    least, most = F.col("offset") - F.col("windows") + 1, F.col("offset").cast("int")
    block = F.col("block") * BLOCK
    blocks = suffixes.withColumn("block", F.explode(F.sequence(F.floor(least / BLOCK).cast("int"), F.floor(most / BLOCK).cast("int"))))
    shared = F.substring("around", most - block + 1, F.lit(WINDOW - BLOCK + 1))
    open_blocks = _more_than_once(blocks.select("key", "first", "block", shared.alias("shared")), F.col("shared")).select(
        "key", "first", "block").distinct()
    windows = suffixes.join(open_blocks, ["key", "first"]).withColumn(
        "left", F.explode(F.sequence(F.greatest(least, block).cast("int"), F.least(most, block + BLOCK - 1).cast("int"))))
    found = _more_than_once(windows.select("key", "first", (F.col("first") + most - F.col("left")).alias("start"),
                                           F.substring("around", most - F.col("left") + 1, F.lit(WINDOW)).alias("window")), F.col("window"))
    in_a_row = F.col("start") - F.dense_rank().over(Window.partitionBy("key", "first").orderBy("start"))
    return (found.select("key", "first", "start", in_a_row.alias("run")).groupBy("key", "first", "run")
            .agg(F.min("start").alias("start"), (F.max("start") + WINDOW).alias("end")).select("key", "start", "end"))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, start, end) of byte spans that are repeated elsewhere; `key` is the text's xxhash64."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= WINDOW)
    anchors = written(long.select("key", "text").mapInArrow(
        _anchor_rows, "key bigint, first bigint, windows smallint, offset smallint, anchor bigint, around bigint"), "anchors")
    place = F.struct("key", "first")
    shared = anchors.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    common = written(anchors.join(shared.select("anchor"), "anchor").distinct(), "shared-anchors")

    around = common.groupBy("anchor", "around").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    whole = common.join(around.where("one < other").select("anchor", "around"), ["anchor", "around"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("windows") + WINDOW - 1).alias("end"))

    # One run of windows for each distinct surrounding, of anchors that have several.
    varied = around.groupBy("anchor").agg(F.min("around").alias("low"), F.max("around").alias("high")).where("low < high")
    chosen = (common.join(around.join(varied.select("anchor"), "anchor")
                          .select("anchor", "around", F.col("one.key").alias("key"), F.col("one.first").alias("first")),
                          ["anchor", "around", "key", "first"])
              .groupBy("key").agg(F.collect_list(F.struct("first", "windows", "offset")).alias("runs")))
    one_copy = texts.groupBy("key").agg(F.min("id").alias("id"))
    wanted = chosen.join(one_copy, "key")
    same = (texts["key"] == wanted["key"]) & texts["id"].eqNullSafe(wanted["id"])
    cut = texts.join(wanted, same).select(texts["key"], "text", "runs").mapInArrow(
        _cut_surroundings, "key bigint, first bigint, windows smallint, offset smallint, lead binary, around binary")
    suffixes = written(cut, "suffixes")
    leads = suffixes.groupBy("lead").count().where(F.col("count") > BUCKET_ROWS)
    crowded = [r["lead"] for r in leads.select("lead").collect()]
    counted = suffixes.where(F.col("lead").isin(crowded))
    sorted_part = suffixes.where(~F.col("lead").isin(crowded))
    buckets = max(1, sorted_part.count() // BUCKET_ROWS)
    partly = sorted_part.repartitionByRange(buckets, "lead").mapInArrow(_sort_bucket, "key bigint, start bigint, end bigint")
    found = whole.union(partly)
    return found.union(count_windows(counted)) if crowded else found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            data, kept, done, runs = (text or "").encode(), [], 0, []
            for start, end in sorted((f["start"], f["end"]) for f in found or []):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            for start, end in runs:
                kept.append(data[done:start])
                done = end
            kept.append(data[done:])
            kept = b"".join(kept)
            removed.append(len(data) - len(kept))
            spans.append([{"start": s, "end": e} for s, e in runs])
            digests.append(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([r + len(k) for r, k in zip(removed, digests)], pa.int64()), pa.array(spans, _SPANS),
             pa.array(digests, pa.binary())], names=["id", "n_bytes", "removed", "kept"])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) for every row: its length, the byte spans removed, and the bytes that remain."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    copied = texts.where(F.octet_length("text") >= WINDOW).groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end"))
    full = copied.where("n > 1").select("key", F.lit(0).cast("bigint").alias("start"), F.col("end").cast("bigint").alias("end"))
    spans = find_repeats(docs, id_col, text_col).join(full.select("key"), "key", "left_anti").union(full)
    found = written(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found")), "repeats")
    return (texts.join(found, "key", "left").select("id", "text", "found")
            .mapInArrow(_remove, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, "
                                 "removed array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_col))


def passage_repeats(spark: SparkSession, base: str) -> DataFrame:
    """For every document: how many bytes repeat elsewhere, in how many runs, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
