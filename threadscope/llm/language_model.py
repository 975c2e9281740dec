"""Language-model scores: a log-bilinear neural model trained with noise-contrastive estimation.

Words are counted over the whole corpus. Every word that occurs often enough has vectors of its own, so the model grows
with the corpus. The two tokens before a token give a context vector. From it the model predicts first the token's
group, then the word within the group. Groups hold words of similar frequency and about as many words as there are
groups, so a token costs two small matrix products, whatever the vocabulary. Rare words share groups by their
ending, and the counts give a word's share of such a group. All parts are normalised, so a text's score is a true
log-probability.

Training passes over every training text: each task trains a copy of the model on its own texts, and each vector
becomes the mean of its copies, weighted by the word's occurrences. Scoring looks up frequent words in
a table of bounded size; all other words meet their counts in a join, so no text's words and no vocabulary pass
through one place.

Words are lower-case (A-Z) runs of bytes other than white space, and every text has one end token. A null or
empty text is its end token alone. Without training texts every word is unknown. Rows that repeat are scored and
learned from each time. Computed columns take the place of input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.rolling import LOWER, find_words, hash_sums, span_hashes
from threadscope.llm.texts import kept_columns, map_texts, slices, utf8, written

ENDING_BITS = 7
ENDINGS = 1 << ENDING_BITS
DIMENSIONS = 12
GROUP_NOISE, WORD_NOISE = 16, 4
ROUNDS = 1

# Partitions that one copy of the model trains on at most, once every core has a copy.
COPY_PARTITIONS = 8

# Frequent words whose counts (and vectors, from OWN_COUNT occurrences on) every task holds; all others are joined.
HEAD_WORDS = 1 << 17
OWN_COUNT = 200

_END_HASH = np.uint64(1 << 62)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per token with the class of the word's ending in its low bits, and each text's offset."""
    buf, at = utf8(texts)
    buf = LOWER[buf]
    starts, ends, doc = find_words(buf, at)
    hashes = span_hashes(hash_sums(buf), starts, ends)
    hashes ^= hashes >> np.uint64(32)
    last = buf[ends - 1].astype(np.uint64) * np.uint64(31) + buf[np.maximum(ends - 2, starts)]
    hashes = (hashes >> np.uint64(ENDING_BITS + 1) << np.uint64(ENDING_BITS)) | last % np.uint64(ENDINGS)
    counts = np.bincount(doc, minlength=len(at) - 1)
    offsets = np.append(0, np.cumsum(counts + 1))
    tokens = np.full(offsets[-1], _END_HASH, np.uint64)
    tokens[np.arange(len(hashes)) + doc] = hashes
    return tokens, offsets


def _find(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted table, -1 where it has none."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


@dataclass
class Symbols:
    """What the model tells apart: words of their own by falling frequency, then the endings, then the end token."""

    hashes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, by_frequency: np.ndarray) -> Symbols:
        ranks = np.argsort(by_frequency)
        return cls(by_frequency[ranks], ranks)

    def __post_init__(self) -> None:
        self.own = len(self.hashes)
        self.end = self.own + ENDINGS
        self.group_size = max(1, math.isqrt(self.own))
        self.word_groups = -(-self.own // self.group_size)
        self.groups = self.word_groups + ENDINGS + 1

    def number(self, tokens: np.ndarray) -> np.ndarray:
        at = _find(self.hashes, tokens)
        shared = np.where(tokens == _END_HASH, self.end, self.own + (tokens % np.uint64(ENDINGS)).astype(np.int64))
        return np.where(at >= 0, self.ranks[at], shared) if self.own else shared

    def group(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.own, symbols // self.group_size, symbols - self.own + self.word_groups)


def contexts(symbols: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two tokens before each token; a text begins after end tokens."""
    one = np.append(end, symbols[:-1])
    two = np.append(end, one[:-1])
    two[offsets[:-1]] = end
    return one, two


def count_words(docs: DataFrame, text_col: str = "text", most: int = 2_000_000) -> DataFrame:
    """(word, n): how often each token hash occurs, summed within each task before the exchange."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def summed() -> pa.RecordBatch:
            words, which = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                parts.append(np.unique(token_hashes(part.column("text"))[0], return_counts=True))
                held += len(parts[-1][0])
            if held > most:
                yield summed()
                parts, held = [], 0
        if parts:
            yield summed()

    words = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word bigint, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def initial_model(symbols: Symbols, counts: np.ndarray) -> np.ndarray:
    """One column per symbol, then one per group, from the symbols' counts.

    Rows are the context vectors for one and two tokens back, the output vector and the output bias.
    """
    groups = symbols.group(np.arange(len(counts)))
    in_group = np.bincount(groups, counts + 1, symbols.groups)
    vectors = np.random.default_rng(3).normal(0, 0.1, (3 * DIMENSIONS, len(counts) + symbols.groups))
    return np.vstack([vectors, np.log(np.append((counts + 1) / in_group[groups], in_group / in_group.sum()))]).astype(np.float32)


def _noise_step(model: np.ndarray, slope: np.ndarray, context: np.ndarray, weight: np.ndarray, target: np.ndarray,
                drawn: np.ndarray, log_true: np.ndarray, log_drawn: np.ndarray) -> np.ndarray:
    """Add the slopes of telling the target columns from drawn ones; returns the slope of the context vectors.

    `drawn` has a row per noise sample, and a column per target or one for all. The logs are those of the expected
    number of noise samples in each column.
    """
    d, columns = DIMENSIONS, model.shape[1]
    out = model[2 * d: 3 * d]
    true, false = out[:, target], out[:, drawn]
    up = weight * (1 / (1 + np.exp(-np.clip((context * true).sum(0) + model[-1, target] - log_true, -30, 30))) - 1)
    scores = np.einsum("dkn,dn->kn", false, context) if drawn.shape[1] > 1 else false[:, :, 0].T @ context
    down = weight / (1 + np.exp(-np.clip(scores + model[-1, drawn] - log_drawn, -30, 30)))
    if drawn.shape[1] > 1:
        for i in range(d):
            slope[2 * d + i] += np.bincount(drawn.ravel(), (down * context[i]).ravel(), columns)
        slope[-1] += np.bincount(drawn.ravel(), down.ravel(), columns)
        back = np.einsum("dkn,kn->dn", false, down)
    else:
        np.add.at(slope[2 * d: 3 * d].T, drawn[:, 0], down @ context.T)
        np.add.at(slope[-1], drawn[:, 0], down.sum(1))
        back = false[:, :, 0] @ down
    for i in range(d):
        slope[2 * d + i] += np.bincount(target, up * context[i], columns)
    slope[-1] += np.bincount(target, up, columns)
    return back + up * true


def train_slice(model: np.ndarray, squares: np.ndarray, known: Symbols, symbols: np.ndarray, offsets: np.ndarray,
                group_noise: np.ndarray, rng: np.random.Generator, rate: float = 0.05) -> None:
    """Noise-contrastive steps over all tokens of some texts, in place; equal (context, token) triples count as one.

    A step takes about as many triples as the model has columns, so that updating all columns costs little a token.
    """
    batch = min(max(model.shape[1], 1024), 32_768)
    d, size, first_group = DIMENSIONS, known.group_size, known.end + 1
    one, two = contexts(symbols, offsets, known.end)
    triples, counts = np.unique((two * first_group + one) * first_group + symbols, return_counts=True)
    order = rng.permutation(len(triples))
    log_noise = np.log(GROUP_NOISE * group_noise).astype(np.float32)
    for part in np.array_split(order, -(-len(order) // batch)):
        context, target = np.divmod(triples[part], first_group)
        two, one = np.divmod(context, first_group)
        weight = counts[part].astype(np.float32)
        r = model[:d, one] + model[d: 2 * d, two]
        slope = np.zeros_like(model)
        groups = known.group(target)
        drawn = rng.choice(known.groups, (GROUP_NOISE, 1), p=group_noise)
        back = _noise_step(model, slope, r, weight, first_group + groups, first_group + drawn, log_noise[groups], log_noise[drawn])
        words = np.flatnonzero(target < known.own)
        if len(words) and size > 1:
            first = groups[words] * size
            members = np.minimum(size, known.own - first)
            drawn = first + (rng.random((WORD_NOISE, len(words))) * members).astype(np.int64)
            log_each = np.log(WORD_NOISE / members).astype(np.float32)
            back[:, words] += _noise_step(model, slope, r[:, words], weight[words], target[words], drawn, log_each, log_each)
        for i in range(d):
            slope[i] = np.bincount(one, back[i], model.shape[1])
            slope[d + i] = np.bincount(two, back[i], model.shape[1])
        squares += slope * slope
        model -= rate * slope / np.sqrt(squares)


def train(docs: DataFrame, known: Symbols, counts: np.ndarray, text_col: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Train on all texts: every round, each task goes on from the shared model and the results are averaged."""
    model = initial_model(known, counts)
    noise = np.exp(model[-1, known.end + 1:].astype(np.float64))
    noise /= noise.sum()
    texts = docs.select(F.col(text_col).alias("text"))
    # More copies than cores would only add vectors to exchange; the other bound keeps tasks short enough to repeat.
    partitions = texts.rdd.getNumPartitions()
    copies = max(docs.sparkSession.sparkContext.defaultParallelism, partitions // COPY_PARTITIONS)
    if copies < partitions:
        texts = texts.coalesce(copies)
    names = [f"p{i}" for i in range(len(model))]
    for number in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((model, known, noise))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            start, known, noise = shared.value
            own_model, squares, seen = start.copy(), np.ones_like(start), np.zeros(start.shape[1])
            rng = np.random.default_rng(number)
            for batch in batches:
                for part in slices(batch, "text"):
                    hashes, offsets = token_hashes(part.column("text"))
                    symbols = known.number(hashes)
                    train_slice(own_model, squares, known, symbols, offsets, noise, rng)
                    seen += np.bincount(np.append(symbols, known.end + 1 + known.group(symbols)), minlength=len(seen))
            at = np.flatnonzero(seen)
            for some in np.array_split(at, -(-len(at) // 10_000)) if len(at) else []:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, seen[some], *own_model[:, some])],
                                                 names=["at", "seen", *names])

        trained = texts.mapInArrow(run, "at bigint, seen double, " + ", ".join(f"{p} float" for p in names))
        mean = trained.groupBy("at").agg(*[(F.sum(F.col("seen") * F.col(p)) / F.sum("seen")).cast("float").alias(p)
                                           for p in names]).toArrow()
        model = model.copy()
        model[:, mean["at"].to_numpy()] = np.array([mean[p].to_numpy() for p in names], np.float32)
    return model


def _scores(context: np.ndarray, out: np.ndarray, bias: np.ndarray | float = 0.0) -> np.ndarray:
    """Scores of all columns of `out`, within limits that keep sums of their exponentials finite."""
    scores = context @ out
    scores += bias
    if not scores.size:
        return scores
    # No score is larger than the product of the longest vectors and the largest bias together.
    most = math.sqrt((context * context).sum(1).max() * (out * out).sum(0).max()) + np.abs(bias).max()
    return scores if most < 40 else np.clip(scores, -40, 40, out=scores)


def _log_shares(context: np.ndarray, out: np.ndarray, bias: np.ndarray, target: np.ndarray, rows: int = 1024) -> np.ndarray:
    """Log-probability of each context's target among all columns of `out`, a thousand contexts at a time."""
    found = np.empty(len(target))
    for start in range(0, len(target), rows):
        scores = _scores(context[start: start + rows], out, bias)
        chosen = scores[np.arange(len(scores)), target[start: start + rows]]
        found[start: start + rows] = chosen - np.log(np.exp(scores, out=scores).sum(1))
    return found


def _log_groups(model: np.ndarray, one: np.ndarray, two: np.ndarray, first_group: int, target: np.ndarray, rows: int = 1024) -> np.ndarray:
    """Log-probability of each token's group.

    Exponentials are taken once per different symbol before a token, and sums once per different pair of symbols.
    """
    d = DIMENSIONS
    out, bias = model[2 * d: 3 * d, first_group:], model[-1, first_group:]
    (ones, at_one), (twos, at_two) = np.unique(one, return_inverse=True), np.unique(two, return_inverse=True)
    by_one = np.exp(_scores(model[:d, ones].T, out, bias))
    by_two = np.exp(_scores(model[d: 2 * d, twos].T, out))
    pairs, at_pair = np.unique(at_one * len(twos) + at_two, return_inverse=True)
    first, second = np.divmod(pairs, len(twos))
    sums = np.empty(len(pairs), np.float32)
    for start in range(0, len(pairs), rows):
        part = slice(start, start + rows)
        sums[part] = np.einsum("ij,ij->i", by_one[first[part]], by_two[second[part]])
    return np.log(by_one[at_one, target] * by_two[at_two, target] / sums[at_pair])


def log_probabilities(model: np.ndarray, known: Symbols, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's symbol after the two tokens before it."""
    d = DIMENSIONS
    one, two = contexts(symbols, offsets, known.end)
    groups = known.group(symbols)
    result = _log_groups(model, one, two, known.end + 1, groups)
    context = np.ascontiguousarray((model[:d, one] + model[d: 2 * d, two]).T)
    order = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups[order], np.arange(known.word_groups + 1))
    for group in np.flatnonzero(np.diff(ends)):
        tokens = order[ends[group]: ends[group + 1]]
        first = group * known.group_size
        members = slice(first, min(first + known.group_size, known.own))
        result[tokens] += _log_shares(context[tokens], model[2 * d: 3 * d, members], model[-1, members], symbols[tokens] - first)
    return result


def frequent_words(counts: DataFrame, most: int = HEAD_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most `most` words, by falling count: all words from some count on.

    A histogram of the counts gives that count, so only the words returned reach the driver.
    """
    level = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = np.flatnonzero(np.cumsum([r["count"] for r in steps]) <= most)
    if not len(fitting):
        return np.zeros(0, np.uint64), np.zeros(0)
    top = counts.where(level >= steps[fitting[-1]]["level"]).toArrow()
    words, times = top["word"].to_numpy().astype(np.uint64), top["n"].to_numpy().astype(np.float64)
    order = np.lexsort((words, -times))
    return words[order], times[order]


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append each text's token counts and log10 probabilities, learning from the rows where `training` holds.

    `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score` (add-one unigram model) and `score`
    (the neural model).
    """
    learned = docs.where(training)
    counts = written(count_words(learned, text_col), "word-counts")
    is_end = F.col("word") == int(_END_HASH)
    ending = F.when(is_end, ENDINGS).otherwise(F.col("word").bitwiseAND(ENDINGS - 1))
    by_ending = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    words, times = frequent_words(counts)
    own = (times >= OWN_COUNT) & (words != _END_HASH)
    known = Symbols.of(words[own])

    shared_n, shared_words = np.zeros(ENDINGS + 1), np.zeros(ENDINGS + 1)
    for r in by_ending:
        shared_n[r.ending], shared_words[r.ending] = r.n, r.words
    total, distinct = shared_n.sum(), shared_words.sum()
    endings = (words[own] % np.uint64(ENDINGS)).astype(int)
    shared_n -= np.bincount(endings, times[own], ENDINGS + 1)
    shared_words -= np.bincount(endings, minlength=ENDINGS + 1)
    model = train(learned, known, np.append(times[own], shared_n), text_col)
    within = np.log10(shared_n + shared_words + 1)
    by_hash = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast((words[by_hash], np.log10(times[by_hash] + 1), known, within, model))

    def score(texts: pa.Array) -> list:
        words, log_times, known, within, model = shared.value
        tokens, offsets = token_hashes(texts)
        symbols = known.number(tokens)
        neural = log_probabilities(model, known, symbols, offsets) / np.log(10)
        at = _find(words, tokens)
        seen = at >= 0
        log_count = np.where(seen, log_times[at] if len(words) else 0.0, 0.0)
        by_count = (symbols >= known.own) & (symbols < known.end)
        in_group = np.where(by_count, log_count - within[np.where(by_count, symbols - known.own, 0)], 0.0)
        sums = lambda x: np.add.reduceat(x, offsets[:-1])
        rare = np.flatnonzero(~seen)
        ends = np.searchsorted(rare, offsets).astype(np.int32)
        return [np.diff(offsets), sums(seen.astype(np.int64)), sums(log_count), sums(neural + in_group),
                pa.ListArray.from_arrays(ends, pa.array(tokens[rare].view(np.int64)))]

    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carried = kept_columns(docs, new, keep)
    rows = map_texts(docs.select(F.struct(*carried).alias("row"), F.col(text_col).alias("text")), "text",
                     "n_tokens bigint, known bigint, counted double, neural double, rare array<bigint>", score, ["row"])
    rows = written(rows.withColumn("number", F.monotonically_increasing_id()), "scores")
    rare = (rows.select("number", F.explode("rare").alias("word")).join(counts, "word").groupBy("number")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted")))
    found, more = F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_counted", F.lit(0.0))
    return (rows.drop("rare").join(rare, "number", "left")
            .select("row.*", "n_tokens", (F.col("known") + found).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                    (F.col("counted") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (F.col("neural") + more).alias("score")))


def corpus_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of every document; every seventh id is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return (score_texts(docs, ~held_out, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
