"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

Words are hashed and looked up in an embedding table; filters of several widths slide over the words, and each
filter's largest response in the text feeds a logistic layer. The model learns from every labelled document except a
fifth, which calibrates the decision threshold of each language (0.5 where it lacks one of the two kinds). The labelled
documents stay on the executors: every round, each task trains a copy of the model on its own texts, and the copies are
averaged. The score of a text depends on its words alone.

A null or empty text gets the score of a text without any signal. Without labels of both kinds every score
is the share of toxic labels (0.5 without labels). Equal texts get equal scores; repeated rows stay. A table without a
language column counts as one language. Computed columns take the place of input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.rolling import LOWER, find_words, hash_sums, span_hashes
from threadscope.llm.texts import map_texts, slices, utf8
from threadscope.operators.sizing import small_side
from threadscope.sources.store import cut_lineage

WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
MIN_DOCS_PER_WORD = 4
# The most frequent words have an embedding each; the others that enough documents hold share some by their hash.
OWN_WORDS, SHARED = 1 << 17, 1 << 14
# Rounds after which the tasks' copies are averaged, and a task's passes over its texts in each round.
ROUNDS, PASSES = 4, 3
# Documents that are worth a copy of their own, and words that a task trains on at once.
COPY_DOCS, SLICE_WORDS = 2000, 1 << 20
# Estimated bytes of one (id, toxic) row when shipped to every task.
LABEL_ROW_BYTES = 48

# Bytes that do not belong to a word: ASCII other than digits and letters.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, and each text's offset into them."""
    buf, at = utf8(texts)
    buf = LOWER[buf]
    starts, ends, doc = find_words(buf, at, _BETWEEN)
    return span_hashes(hash_sums(buf), starts, ends), np.append(0, np.cumsum(np.bincount(doc, minlength=len(at) - 1)))


class TextCnn:
    """Embeddings (row 0: any other word), filters by width, and the logistic layer, all parts of one table.

    `words` are the sorted hashes of the words with their own embedding; the last `shared` embeddings are for the rest.
    """

    def __init__(self, words: np.ndarray, shared: int, table: np.ndarray):
        self.words, self.shared, self.table = words, shared, table
        rows = 1 + len(words) + shared
        self.embedding, rest = table[:rows], table[rows:].reshape(-1)
        self.filters = []
        for width in WIDTHS:
            size = width * DIMENSIONS * FILTERS
            self.filters.append(rest[:size].reshape(width, DIMENSIONS, FILTERS))
            rest = rest[size:]
        columns = FILTERS * len(WIDTHS)
        self.bias, self.out, self.base = rest[:columns], rest[columns: 2 * columns], rest[2 * columns: 2 * columns + 1]

    def __reduce__(self):
        return TextCnn, (self.words, self.shared, self.table)

    @classmethod
    def start(cls, words: np.ndarray, odds: np.ndarray, shared_odds: np.ndarray) -> TextCnn:
        """An untrained model: the first embedding dimension holds each word's class log-odds."""
        rng = np.random.default_rng(5)
        columns, rows = FILTERS * len(WIDTHS), 1 + len(odds) + len(shared_odds)
        others = sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * columns + 1
        model = cls(words, len(shared_odds), np.zeros((rows - -others // DIMENSIONS, DIMENSIONS), np.float32))
        model.embedding[1:] = rng.normal(0, 0.05, (rows - 1, DIMENSIONS))
        model.embedding[1:, 0] = np.append(odds, shared_odds)
        for f in model.filters:
            f[:] = rng.normal(0, 0.1, f.shape)
            f[:, 0] = np.abs(f[:, 0]) + 0.3
        model.bias[:], model.out[:], model.base[:] = -0.3, 0.1, -1.0
        return model

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        other = 1 + len(self.words) + (hashes % np.uint64(self.shared)).astype(np.int64) if self.shared else 0
        if not len(self.words):
            return np.zeros(len(hashes), np.int32) + np.int32(other)
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at + 1, other).astype(np.int32)

    def pooled(self, rows: np.ndarray, at: np.ndarray, positions: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest response per text (never below 0), and where it occurs."""
        docs, columns = len(at) - 1, FILTERS * len(WIDTHS)
        best, where = np.zeros((docs, columns), np.float32), np.full((docs, columns), -1)
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            return best, where
        # Each text is followed by empty words, so that filters do not reach into the next one.
        gap = max(WIDTHS) - 1
        shift = np.repeat(np.arange(docs) * gap, np.diff(at))
        spread = np.zeros(len(rows) + docs * gap + gap, rows.dtype)
        spread[np.arange(len(rows)) + shift] = rows
        starts = at[:-1] + np.arange(docs) * gap
        vectors = self.embedding[spread]
        for k, (width, f) in enumerate(zip(WIDTHS, self.filters)):
            reach = len(spread) - gap
            response = sum(vectors[j: j + reach] @ f[j] for j in range(width)) + self.bias[k * FILTERS: (k + 1) * FILTERS]
            # Every text owns its words and the gap after them; reduceat needs only the non-empty ones.
            most = np.maximum.reduceat(response, starts[full])
            best[full, k * FILTERS: (k + 1) * FILTERS] = np.maximum(most, 0)
            if positions:
                owner = np.repeat(np.arange(len(full)), np.diff(np.append(starts[full], reach)))
                at_word, which = np.nonzero(response[starts[full][0]:] == most[owner])
                where[full[owner[at_word]], k * FILTERS + which] = at_word + starts[full][0]
        where[best <= 0] = -1
        return best, (where, spread) if positions else None

    def score(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.pooled(self.rows(hashes), at)[0] @ self.out + self.base, -30, 30)))


class Trainer:
    """Trains a copy of a model with Adam on texts given as word hashes, and counts how often each table row was used."""

    def __init__(self, model: TextCnn, seed: int, batch: int = 64, rate: float = 0.01):
        self.model, self.batch, self.rate, self.step = TextCnn(model.words, model.shared, model.table.copy()), batch, rate, 0
        self.rng = np.random.default_rng(seed)
        self.values = [self.model.embedding, *self.model.filters, self.model.bias, self.model.out]
        self.moments = [(np.zeros_like(v), np.zeros_like(v)) for v in self.values]
        self.used = np.zeros(len(model.table))

    def learn(self, hashes: np.ndarray, at: np.ndarray, labels: np.ndarray, passes: int = PASSES) -> None:
        model, rate = self.model, self.rate
        rows = model.rows(hashes)
        self.used[len(model.embedding):] += len(labels)
        for _ in range(passes):
            shuffled = self.rng.permutation(len(labels))
            for picked in np.array_split(shuffled, max(1, len(shuffled) // self.batch)):
                sizes = at[picked + 1] - at[picked]
                ends = np.append(0, np.cumsum(sizes))
                own = rows[np.arange(ends[-1]) + np.repeat(at[picked] - ends[:-1], sizes)]
                best, (where, spread) = model.pooled(own, ends, positions=True) if ends[-1] else (None, (None, None))
                if best is None:
                    continue
                p = 1 / (1 + np.exp(-np.clip(best @ model.out + model.base, -30, 30)))
                error = ((p - labels[picked]) / len(picked)).astype(np.float32)
                slopes = [np.zeros_like(v) for v in self.values[1:]]
                slopes[-1] = best.T @ error + 1e-4 * model.out
                used, changes = [], []
                for k, width in enumerate(WIDTHS):
                    text, which = np.nonzero(where[:, k * FILTERS: (k + 1) * FILTERS] >= 0)
                    place = where[text, k * FILTERS + which]
                    flow = error[text] * model.out[k * FILTERS + which]
                    np.add.at(slopes[len(WIDTHS)], k * FILTERS + which, flow)
                    for j in range(width):
                        word = spread[place + j]
                        np.add.at(slopes[k][j].T, which, flow[:, None] * model.embedding[word])
                        used.append(word)
                        changes.append(flow[:, None] * model.filters[k][j].T[which])
                self.step += 1
                touched, back = np.unique(np.concatenate(used), return_inverse=True)
                slope = np.zeros((len(touched), DIMENSIONS), np.float32)
                np.add.at(slope, back, np.concatenate(changes))
                slope[touched == 0] = 0
                self.used[touched] += 1
                for v, (first, second), g, part in zip(self.values, self.moments, [slope, *slopes], [touched] + [...] * len(slopes)):
                    first[part] = 0.9 * first[part] + 0.1 * g
                    second[part] = 0.99 * second[part] + 0.01 * g * g
                    v[part] -= rate * (first[part] / (1 - 0.9 ** self.step)) / (np.sqrt(second[part] / (1 - 0.99 ** self.step)) + 1e-6)
                model.base -= rate * 10 * float(error.sum())


def _hashed(texts: pa.Array) -> list:
    hashes, at = word_hashes(texts)
    return [pa.ListArray.from_arrays(at.astype(np.int32), hashes.view(np.int64))]


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of labelled texts with their word hashes and offsets."""
    for batch in batches:
        for part in slices(batch, "hashes", SLICE_WORDS):
            at = part.column("hashes").offsets.to_numpy().astype(np.int64)
            yield part, part.column("hashes").values.to_numpy()[at[0]: at[-1]].view(np.uint64), at - at[0]


def first_model(texts: DataFrame, n_toxic: int, n_other: int, own_words: int = OWN_WORDS, shared: int = SHARED) -> TextCnn:
    """A model that knows the words of all labelled texts (hashes, toxic) with their class log-odds."""
    counts = cut_lineage(texts.select("toxic", F.explode(F.array_distinct("hashes")).alias("word")).groupBy("word")
                         .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).where(F.col("seen") >= MIN_DOCS_PER_WORD))
    own = cut_lineage(counts.orderBy(F.desc("seen"), "word").limit(own_words))
    rest = (counts.join(F.broadcast(own.select("word")), "word", "left_anti").groupBy(F.pmod("word", F.lit(shared)).alias("word"))
            .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow())

    def odds(seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((seen - toxic + 0.5) / (n_other + 1))

    known = own.toArrow()
    words = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    others = np.zeros((2, shared if rest.num_rows else 0))
    if rest.num_rows:
        others[:, rest["word"].to_numpy()] = rest["seen"].to_numpy(), rest["toxic"].to_numpy()
    return TextCnn.start(words[order], odds(known["seen"].to_numpy(), known["toxic"].to_numpy())[order], odds(*others))


def train(texts: DataFrame, n_toxic: int, n_other: int, rounds: int = ROUNDS) -> TextCnn:
    """Train on all labelled texts (hashes, toxic): each task goes on from the shared model, and the copies are averaged."""
    model = first_model(texts, n_toxic, n_other)
    copies = min(texts.sparkSession.sparkContext.defaultParallelism, -(-(n_toxic + n_other) // COPY_DOCS))
    texts, names = texts.select("hashes", "toxic").coalesce(copies), [f"p{i}" for i in range(DIMENSIONS)]
    for number in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(shared.value, number)
            for part, hashes, at in _labelled(batches):
                trainer.learn(hashes, at, part.column("toxic").to_numpy().astype(np.float32))
            used = np.flatnonzero(trainer.used)
            for some in np.array_split(used, -(-len(used) // 10_000)) if len(used) else []:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, trainer.used[some], *trainer.model.table[some].T)],
                                                 names=["at", "used", *names])

        trained = texts.mapInArrow(run, "at bigint, used double, " + ", ".join(f"{p} float" for p in names))
        mean = trained.groupBy("at").agg(*[(F.sum(F.col("used") * F.col(p)) / F.sum("used")).cast("float").alias(p)
                                           for p in names]).toArrow()
        table = model.table.copy()
        table[mean["at"].to_numpy()] = np.array([mean[p].to_numpy() for p in names], np.float32).T
        model = TextCnn(model.words, model.shared, table)
    return model


def best_thresholds(texts: DataFrame, model: TextCnn) -> dict[str, float]:
    """Per language, the score at which the F1 measure on the labelled texts (hashes, lang, toxic) is highest.

    Scores are counted in steps of 0.0001, so that only the steps reach the caller's process.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, at in _labelled(batches):
            scores = pa.array(shared.value.score(hashes, at).astype(np.float64))
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("toxic"), scores], names=["lang", "toxic", "score"])

    steps = (texts.select("hashes", "lang", "toxic").mapInArrow(run, "lang string, toxic int, score double")
             .groupBy("lang", F.floor(F.col("score") * 10_000).alias("step"))
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("score").alias("low"), F.max("score").alias("high"))
             .toPandas().sort_values("step", ascending=False))
    found = {}
    for lang, own in steps.groupby("lang"):
        n, toxic = own["n"].to_numpy(), own["toxic"].to_numpy()
        if 0 < toxic.sum() < n.sum():
            best = int(np.argmax(2 * np.cumsum(toxic) / (np.cumsum(n) + toxic.sum())))
            after = own["high"].iloc[best + 1] if best + 1 < len(own) else 0.0
            found[lang] = float((own["low"].iloc[best] + after) / 2)
    return found


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, lang: Column) -> DataFrame:
    """(text, lang, toxic, aside) of the labelled documents; those set aside calibrate the thresholds.

    The labels are sent to every task while they are small enough, so that no text is shuffled to meet its label.
    """
    labelled = labels.where("toxic IN (0, 1)").select(F.col(id_col).alias("__id"), F.col("toxic").cast("int").alias("toxic"))
    return docs.join(small_side(labelled, LABEL_ROW_BYTES), F.col(id_col) == F.col("__id")).select(
        F.col(text_col).alias("text"), lang.alias("lang"), labelled["toxic"], (F.pmod(F.xxhash64("__id", text_col), F.lit(5)) == 0).alias("aside"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   keep: list[str] | None = None) -> DataFrame:
    """Append `score` (0 to 1) and `flagged` (score at or above the language's threshold) to the documents.

    `labels` (id, toxic) names the documents to learn from; all of them are read.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col in docs.columns else F.lit("")
    texts = labelled_texts(docs, labels, id_col, text_col, lang)
    texts = cut_lineage(map_texts(texts, "text", "hashes array<bigint>", _hashed, ["lang", "toxic", "aside"]))
    count = {(r["aside"], r["toxic"]): r["count"] for r in texts.groupBy("aside", "toxic").count().collect()}
    both = [sum(count.get((aside, toxic), 0) for aside in (False, True)) for toxic in (0, 1)]
    thresholds: dict[str, float] = {}
    model = None
    if all(both):
        if len(count) == 4:
            model = train(texts.where("NOT aside"), count[False, 1], count[False, 0])
            thresholds = best_thresholds(texts.where("aside"), model)
        else:
            model = train(texts, both[1], both[0])
    constant = both[1] / sum(both) if any(both) else 0.5
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list:
        if shared.value is None:
            return [np.full(len(texts), constant)]
        return [shared.value.score(*word_hashes(texts)).astype(np.float64)]

    limit = F.coalesce(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[lang], F.lit(0.5)) if thresholds else F.lit(0.5)
    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("score", "flagged")]
    scored = map_texts(docs.withColumn("__limit", limit), text_col, "score double", score, [*carried, "__limit"], slice_bytes=1 << 20)
    return scored.withColumn("flagged", F.col("score") >= F.col("__limit")).drop("__limit")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document; every fifth id is held out from learning."""
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = score_toxicity(docs, labels.where(~held_out), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
