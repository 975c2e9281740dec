"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor row is scored against all rows by inner product. Its positives are the best rows of its own label; for
each of them, the hard negatives are the best rows of other labels inside a window below the positive's score.

Anchors come in blocks of bounded size, each sent to every task. A block's anchors form a spanning tree in which each
one hangs on its nearest predecessor. Since |x·a - x·b| <= |x| |a - b|, a row's score at the parent, plus or minus the
edge times the row's length, bounds its score at the child. Only rows whose bounds reach into the window are scored
again; for others the wider bounds are handed down. Windows narrow as a task finds better rows. The result does not
depend on the tree or the blocks.

Vectors are scaled and rounded down to integers, so scores are exact and ties are true ties, which go to the smaller
id. Rows without an id, label or vector, with a missing or non-finite component, or with a scaled length of 2^30 or more
take no part. Shorter vectors count as filled up with zeros. Rows that share an id are never each other's positive or
negative. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.leaders import Leaders
from threadscope.llm.texts import written

# Anchors that are sent to every task at once, and rows that a task bounds at once: their product is held in memory.
BLOCK_ANCHORS, SLICE_ROWS = 8192, 256

# Below this product of lengths, scores are whole numbers that floats hold exactly.
_EXACT = 2.0 ** 53

# Stands below every score, and can be negated.
_NONE = -np.iinfo(np.int64).max


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of a with those of b (integers), in floats where that is exact."""
    if not a.size or not b.size or np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < _EXACT:
        return np.rint(a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class AnchorTree:
    """Anchors by level: all parents of a level come before it. `edge` is the distance to the parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: list[tuple[int, int]]

    @classmethod
    def grow(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
        n, parent = len(ids), np.zeros(len(ids), np.int64)
        squares = (vectors * vectors).sum(axis=1)
        for start in range(0, n, 1024):
            rows = np.arange(start, min(n, start + 1024))
            apart = squares[None, : rows[-1] + 1] - 2 * vectors[rows] @ vectors[: rows[-1] + 1].T
            apart[np.arange(rows[-1] + 1)[None] >= rows[:, None]] = np.inf
            parent[rows] = apart.argmin(axis=1)
        depth = np.zeros(n, np.int64)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        order = np.argsort(depth, kind="stable")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        ends = np.cumsum(np.bincount(depth))
        edge = np.linalg.norm(vectors - vectors[parent], axis=1)
        return cls(ids[order], labels[order], vectors[order], place[parent[order]], edge[order],
                   list(zip([0, *ends[:-1].tolist()], ends.tolist())))

    def candidates(self, rows: np.ndarray, wanted: Callable[[slice, np.ndarray, np.ndarray], np.ndarray]
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of the pairs whose score can be `wanted`, judged by its lower and upper bounds."""
        length = np.linalg.norm(rows, axis=1)
        low = np.empty((len(self.ids), len(rows)))
        high = np.empty_like(low)
        found = []
        for start, end in self.levels:
            level = slice(start, end)
            if start:
                # Half a unit more than the bound covers rounding.
                reach = self.edge[level, None] * length * (1 + 1e-9) + 0.5
                low[level], high[level] = low[self.parent[level]] - reach, high[self.parent[level]] + reach
                some = wanted(level, low[level], high[level])
            else:
                some = np.ones((end, len(rows)), bool)
            which = np.flatnonzero(some.any(axis=1))
            scores = _products(self.vectors[start + which], rows)
            anchor, row = np.nonzero(some[which])
            score, anchor = scores[anchor, row], start + which[anchor]
            low[anchor, row] = high[anchor, row] = score
            found.append((anchor, row, score))
        return tuple(np.concatenate(x) for x in zip(*found))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column("id").to_numpy(), part.column("label").to_numpy(), vectors.reshape(part.num_rows, -1)


def _top(rows: DataFrame, group: list[str], most: int, out: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn(out, F.row_number().over(order)).where(F.col(out) <= most)


def _positives(points: DataFrame, tree: AnchorTree, most: int) -> DataFrame:
    """(anchor, id, score, nr): each anchor's best rows of its own label; `anchor` is its place in the tree."""
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        # Leaders have the lowest keys, so scores are negated.
        best = Leaders(len(tree.ids), most, -_NONE)
        for ids, labels, vectors in _read(batches):
            anchor, row, score = tree.candidates(
                vectors, lambda level, low, high: (tree.labels[level, None] == labels) & (-high <= best.limits[level, None]))
            own = (tree.labels[anchor] == labels[row]) & (tree.ids[anchor] != ids[row])
            best.add(anchor[own], -score[own], ids[row[own]])
        anchor, ids, keys = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, ids, -keys)], names=["anchor", "id", "score"])

    return _top(points.mapInArrow(run, "anchor long, id long, score long"), ["anchor"], most, "nr")


def _negatives(points: DataFrame, tree: AnchorTree, positive: np.ndarray, most: int, low_percent: int, high_percent: int) -> DataFrame:
    """(pair, id, score, rank): the best rows in the window of each positive.

    `positive` holds every anchor's positive scores, from the highest; `pair` counts through it row by row.
    """
    shared = points.sparkSession.sparkContext.broadcast((tree, positive))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, positive = shared.value
        there = positive != _NONE
        # Python's integers, as a hundred times a score can pass 64 bits.
        bottom = np.array([-(-low_percent * p // 100) for p in positive.ravel().tolist()], object).reshape(positive.shape)
        top = np.array([high_percent * p // 100 for p in positive.ravel().tolist()], object).reshape(positive.shape)
        bottom, top = (np.where(there, x, 0).astype(np.int64) for x in (bottom, top))
        open_ = there & (bottom <= top)
        best = Leaders(positive.size, most, -_NONE)
        for ids, labels, vectors in _read(batches):
            least = np.where(open_, np.maximum(bottom, -best.limits.reshape(positive.shape)), np.iinfo(np.int64).max).min(axis=1)
            greatest = np.where(open_, top, _NONE).max(axis=1)
            anchor, row, score = tree.candidates(vectors, lambda level, low, high: (tree.labels[level, None] != labels)
                                                 & (high >= least[level, None]) & (low <= greatest[level, None]))
            other = (tree.labels[anchor] != labels[row]) & (tree.ids[anchor] != ids[row])
            anchor, row, score = anchor[other], row[other], score[other]
            for k in range(positive.shape[1]):
                inside = open_[anchor, k] & (bottom[anchor, k] <= score) & (score <= top[anchor, k])
                best.add(anchor[inside] * positive.shape[1] + k, -score[inside], ids[row[inside]])
        pair, ids, keys = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pair, ids, -keys)], names=["pair", "id", "score"])

    return _top(points.mapInArrow(run, "pair long, id long, score long"), ["pair"], most, "rank")


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int, anchor: Column) -> DataFrame:
    """(id, label, vector, is_anchor) of the rows that take part, with integer components and one length."""
    finite = F.forall(vector_col, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    scaled = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
              .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), anchor.alias("is_anchor"),
                      F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    scaled = scaled.where(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x) < 2.0 ** 60)
    width = scaled.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.when(F.size("vector") == width, F.col("vector")).otherwise(
        F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    return scaled.withColumn("vector", filled)


def mine_hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
                        scale: int = 256, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that `anchor` marks.

    A negative scores between `low_percent` and `high_percent` of the positive, so a positive below zero has none.
    """
    spark = rows.sparkSession
    points = written(whole_vectors(rows, id_col, vector_col, label_col, scale, anchor), "points")
    anchors = points.where("is_anchor")
    blocks = -(-anchors.count() // block_anchors)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        # About block_anchors rows reach the driver, whatever the number of anchors.
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "label", "vector").toArrow()
        if not some.num_rows:
            continue
        vectors = some["vector"].combine_chunks().flatten().to_numpy().reshape(some.num_rows, -1)
        tree = AnchorTree.grow(some["id"].to_numpy(), some["label"].to_numpy(), vectors)
        best = _positives(points, tree, positives).toArrow()
        at = best["anchor"].to_numpy(), best["nr"].to_numpy() - 1
        scores = np.full((len(tree.ids), positives), _NONE)
        ids = np.zeros_like(scores)
        scores[at], ids[at] = best["score"].to_numpy(), best["id"].to_numpy()
        anchor_at, nr = np.nonzero(scores != _NONE)
        pairs = spark.createDataFrame(pa.table({"pair": anchor_at * positives + nr, "anchor_id": tree.ids[anchor_at],
                                                "positive_id": ids[anchor_at, nr], "positive_score": scores[anchor_at, nr]}))
        mined = _negatives(points, tree, scores, negatives, low_percent, high_percent).join(pairs, "pair")
        found = found.union(written(mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                 "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return found
