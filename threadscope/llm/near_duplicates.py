"""Near-duplicate documents: MinHash with tensored banding, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words (the whole text as one run when it is shorter).
Two documents are linked when the sets' Jaccard similarity is 0.85 or more, and a group is everything
that links connect.

Candidates come from table keys that pair up smaller hash collections: twelve collections of three
minhashes each give 66 tables of six minhashes, so 36 minhashes do the work of 396. A pair at the
threshold shares a table with probability 0.9998.

Documents with equal sets stand as one from the start, so exact copies meet only aggregations. In each
bucket every member is first compared with one centre; members that this leaves in different groups are
then compared where their differences to the centre overlap enough. No link is lost to a cap.

A document without words has an empty set and is linked with nothing. A document without an id is
linked with nothing and kept. Rows that share an id are one document. Nothing depends on other columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.components import connected_components
from threadscope.llm.rolling import LOWER, find_words, hash_sums, ngram_hashes, span_hashes
from threadscope.llm.texts import map_texts, utf8, written
from threadscope.operators.sizing import small_side

SHINGLE_WORDS = 5
MIN_PERCENT = 85
COLLECTIONS = 12
COLLECTION_HASHES = 3

# Size of an id in a task's memory, and the most that all ids to compare may take there.
ID_BYTES, ID_BROADCAST_BYTES = 32, 64 << 20

# Differences to a centre are told apart by size, in steps of this share of the centre's set.
BANDS = 64

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 62, COLLECTIONS * COLLECTION_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of rolling hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, one text after the other, and their offsets."""
    buf, at = utf8(texts)
    buf = LOWER[buf]
    starts, ends, doc = find_words(buf, at)
    counts = np.bincount(doc, minlength=len(at) - 1)
    words = _scramble(span_hashes(hash_sums(buf), starts, ends))
    firsts = np.cumsum(counts) - counts
    parts, owners = [], []
    if len(words) >= SHINGLE_WORDS:
        whole = np.flatnonzero(doc[SHINGLE_WORDS - 1:] == doc[: len(doc) - SHINGLE_WORDS + 1])
        parts.append(ngram_hashes(words, SHINGLE_WORDS)[whole])
        owners.append(doc[whole])
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            parts.append(ngram_hashes(words, n)[firsts[short]] + np.uint64(n))
            owners.append(short)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    hashes, owner = _scramble(np.concatenate(parts)), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    return hashes[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(at) - 1)))


def _sketch(texts: pa.Array) -> list:
    """Set size, a 128-bit digest of the set, and one hash per minhash collection."""
    hashes, at = shingle_sets(texts)
    sizes = np.diff(at)
    full = np.flatnonzero(sizes)
    sketches = np.zeros((len(sizes), COLLECTIONS), np.uint64)
    digest = np.zeros((2, len(sizes)), np.uint64)
    if len(full):
        firsts = at[:-1][full]
        for k, factor in enumerate(_FACTORS):
            mixed = hashes * factor
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), firsts)
            c = k // COLLECTION_HASHES
            sketches[full, c] = _scramble(sketches[full, c] * np.uint64(0x9E3779B97F4A7C15) + least)
        digest[0, full] = np.add.reduceat(hashes, firsts)
        digest[1, full] = np.add.reduceat(_scramble(hashes), firsts)
    ends = (np.arange(len(sizes) + 1) * COLLECTIONS).astype(np.int32)
    return [sizes, digest[0].view(np.int64), digest[1].view(np.int64),
            pa.ListArray.from_arrays(ends, sketches.view(np.int64).ravel())]


def _sets(texts: pa.Array) -> list:
    hashes, at = shingle_sets(texts)
    return [pa.ListArray.from_arrays(at.astype(np.int32), hashes.view(np.int64))]


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (a, b) with its whole shingle sets and `alike`, whether they are similar enough."""
    both = (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    return both.withColumn("alike", 100 * F.col("shared") >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - F.col("shared")))


def _meetings(stars: DataFrame, groups: DataFrame) -> DataFrame:
    """One centre's members that are in different groups and share an early shingle, as sides 1 and 2.

    A member is described by its difference `own` to the centre. Two members can only be similar when their differences
    share enough shingles, and then the first one they share, rarest first, comes early in both. How early depends on
    the sizes of both differences. So the member with the smaller one looks for partners by band of their difference's
    size, with a limit for each band. Documents that fill in a common template differently meet nobody.
    """
    placed = (stars.join(groups.withColumnRenamed("node", "b"), "b", "left")
              .withColumn("component", F.coalesce("component", "b")))
    split = placed.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("a")
    members = written(placed.join(split, "a").select("a", "b", "component", "size", "own", F.size("own").alias("d"),
                                                     F.ceil(F.col("size_a") / BANDS).alias("width")), "differences")
    tokens = members.select("a", "b", F.explode("own").alias("token"))
    common = tokens.groupBy("a", "token").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles that only one member has can't be shared: they count towards the rank and are left out.
    ranked = (tokens.join(common, ["a", "token"]).groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("shared"))
              .join(members.drop("own"), ["a", "b"]))
    limit = (100 - MIN_PERCENT) / (100 + MIN_PERCENT)
    # A similar partner's set is at most this different.
    apart = limit * F.col("size") * (1 + 100 / MIN_PERCENT)
    early = (ranked.withColumns({"apart": apart, "unique": F.col("d") - F.size("shared")})
             .select("a", "b", "component", "size", "d", "width", "apart", "unique", F.posexplode("shared"))
             .select("a", "b", "component", "size", "d", "width", "apart", "col.token", (F.col("unique") + F.col("pos") + 1).alias("rank"))
             .where(F.col("rank") <= F.col("apart") + 1.001))
    early = written(early, "early-shingles")
    names = ["b", "component", "size", "d", "rank"]
    own_band = F.floor(F.col("d") / F.col("width"))
    bands = early.withColumn("band", F.explode(F.sequence(own_band, F.floor((F.col("d") + F.col("apart")) / F.col("width")))))
    least = F.greatest("d", F.col("band") * F.col("width"))
    left = (bands.where(F.col("rank") <= (F.col("d") - least + F.col("apart")) / 2 + 1.001)
            .select("a", "token", "band", *[F.col(c).alias(f"{c}_1") for c in names]))
    right = early.select("a", "token", own_band.alias("band"), *[F.col(c).alias(f"{c}_2") for c in names])
    return left.join(right, ["a", "token", "band"])


def _separated_pairs(stars: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of one centre's members that could be similar although they are in different groups."""
    allowed = (100 - MIN_PERCENT) / (100 + MIN_PERCENT) * (F.col("size_1") + F.col("size_2"))
    return (_meetings(stars, groups).where("component_1 != component_2 AND (d_1 < d_2 OR d_1 = d_2 AND b_1 < b_2)")
            .where((F.col("rank_1") <= (F.col("d_1") - F.col("d_2") + allowed) / 2 + 1.001)
                   & (F.col("rank_2") <= (F.col("d_2") - F.col("d_1") + allowed) / 2 + 1.001))
            .select(F.col("b_1").alias("a"), F.col("b_2").alias("b")).distinct())


def _table_keys(nodes: DataFrame) -> DataFrame:
    """(node, key): the tables' keys that a node can share with another one.

    A key pairs two collections, so it is only made from collection hashes that another node has too.
    """
    collections = nodes.select("node", F.posexplode("sketch").alias("c", "hash")).select("node", F.xxhash64("c", "hash").alias("part"))
    shared = collections.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part")
    parts = collections.join(shared, "part").groupBy("node").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    pairs = F.flatten(F.transform("parts", lambda x, i: F.transform(F.slice("parts", i + 2, COLLECTIONS), lambda y: F.xxhash64(x, y))))
    return parts.where(F.size("parts") > 1).select("node", F.explode(pairs).alias("key"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document; the smallest id of a group is kept."""
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = written(map_texts(named, "text", "size bigint, set_1 bigint, set_2 bigint, sketch array<bigint>", _sketch, ["id"]),
                       "sketches")
    nodes = (sketched.where("size > 0 AND id IS NOT NULL").groupBy("set_1", "set_2")
             .agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    nodes = written(nodes, "sets")

    keyed = written(_table_keys(nodes), "keys")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(keyed.join(shared, "key"), "buckets")

    # A bucket's centre is the member that meets most others over all its buckets.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("key").agg(F.min(F.struct((-F.col("met")).alias("minus"), "node")).alias("best"))
    stars = written(members.join(centres, "key").select(F.col("best.node").alias("a"), F.col("node").alias("b"))
                    .where("a != b").distinct(), "stars")
    compared = written(stars.select(F.col("a").alias("id")).union(stars.select("b")).distinct(), "compared")
    # As long as the ids are few enough for every task, texts are picked where they are read.
    sets = written(map_texts(named.join(small_side(compared, ID_BYTES, max_bytes=ID_BROADCAST_BYTES), "id", "left_semi"), "text", "shingles array<bigint>", _sets, ["id"])
                   .dropDuplicates(["id"]), "shingles")
    own = F.concat(F.array_except("set_b", "set_a"), F.array_except("set_a", "set_b"))
    stars = written(_compared(stars, sets).select("a", "b", "alike", F.size("set_a").alias("size_a"), F.size("set_b").alias("size"),
                                                  own.alias("own")), "comparisons")
    links = stars.where("alike").select("a", "b")
    more = _compared(_separated_pairs(stars, connected_components(links)), sets).where("alike").select("a", "b")
    groups = connected_components(links.union(more))

    found = nodes.join(groups, "node", "left").select("set_1", "set_2", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketched.drop("sketch").join(found, ["set_1", "set_2"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns; rows that share an id count once."""
    groups = group_near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").limit(1).count()
    if repeated:
        return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(kept.where("doc_id IS NULL"))
    return kept


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return group_near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
