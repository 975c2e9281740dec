"""Quality rules on repetition: how much of a text sits inside repeated passages and lines.

A text full of repeated n-grams or repeated lines teaches a model to loop. For
several n-gram lengths the filter measures the share of a text's characters that
lie inside an n-gram found twice or more in the same text, and the share inside
lines that repeat an earlier line. All texts of a slice are hashed together with
rolling hashes over one numpy array of bytes, so no text is split into Python
strings.

Words are runs of bytes other than space and tab to carriage return. A null or
empty text has no words and fails the length rule. Tables keep their other
columns; an input column named like a measure is replaced by it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.rolling import BASE, find_words, hash_sums, ngram_hashes, span_hashes
from threadscope.llm.texts import map_texts, utf8

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50

# Largest share of a text's characters inside repeated n-grams, by n, for a text to be kept. The first
# occurrence counts too, so a passage given twice weighs double.
MAX_NGRAM_SHARE = {5: 0.40, 7: 0.35, 10: 0.30}
MAX_LINE_SHARE = 0.30
MAX_SYMBOLS_PER_WORD = 0.10

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_MIX = np.uint64(0xA24BAED4963EE407)


def _repeated(keys: np.ndarray, later: bool = False) -> np.ndarray:
    """Positions of keys that occur twice or more; with `later`, only those that repeat an earlier one."""
    order = np.argsort(keys, kind="stable" if later else None)
    same = keys[order[1:]] == keys[order[:-1]]
    return order[1:][same] if later else order[np.append(same, False) | np.append(False, same)]


def _in_doc(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of one text."""
    return (hashes ^ (doc.astype(np.uint64) * np.uint64(BASE))) * _MIX


def _in_repeated_ngrams(words: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Which words lie inside an n-gram found twice or more in their text."""
    if len(words) < n:
        return np.zeros(len(words), dtype=bool)
    whole = np.flatnonzero(doc[n - 1:] == doc[: len(doc) - n + 1])
    if not len(whole):
        return np.zeros(len(words), dtype=bool)
    found = whole[_repeated(_in_doc(ngram_hashes(words, n)[whole], doc[whole]))]
    edge = np.zeros(len(words) + 1, dtype=np.int32)
    edge[found] += 1
    edge[found + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def measure(texts: pa.Array, lengths: tuple[int, ...]) -> list:
    """Word, symbol, line and n-gram measures of each text, in the order of `profile`'s columns."""
    buf, at = utf8(texts)
    docs = len(at) - 1
    starts, ends, doc = find_words(buf, at)
    inner = at[:-1][at[:-1] < at[1:]]
    sums = hash_sums(buf)
    points = np.zeros(len(buf) + 1, dtype=np.int64)
    np.cumsum((buf & 0xC0) != 0x80, out=points[1:])
    words = span_hashes(sums, starts, ends)
    chars = points[ends] - points[starts]
    per_doc = lambda values, which=doc: np.bincount(which, weights=values, minlength=docs).astype(np.int64)

    breaks = np.flatnonzero(buf == 0x0A)
    line_starts = np.unique(np.concatenate([inner, breaks + 1]))
    line_starts = line_starts[line_starts < len(buf)]
    line_doc = np.searchsorted(at, line_starts, "right") - 1
    next_break = np.append(breaks, len(buf))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, at[line_doc + 1])
    before = np.searchsorted(starts, line_starts)
    full = np.searchsorted(starts, line_ends) > before
    line_starts, line_ends, line_doc = line_starts[full], line_ends[full], line_doc[full]
    lines = span_hashes(sums, line_starts, line_ends)
    again = np.zeros(len(lines), dtype=bool)
    if len(lines):
        again[_repeated(_in_doc(lines, line_doc), later=True)] = True
    word_chars = np.append(0, np.cumsum(chars))
    line_chars = (word_chars[np.searchsorted(starts, line_ends)] - word_chars[np.searchsorted(starts, line_starts)])

    symbols = np.append(0, np.cumsum(_SYMBOL[buf]))
    return [np.bincount(doc, minlength=docs), per_doc(chars), symbols[at[1:]] - symbols[at[:-1]],
            per_doc(again, line_doc), per_doc(_in_repeated_ngrams(words, doc, 3)), per_doc(line_chars * again, line_doc),
            *[per_doc(chars * _in_repeated_ngrams(words, doc, n)) for n in lengths]]


def profile(docs: DataFrame, text_col: str = "text", lengths: tuple[int, ...] = tuple(MAX_NGRAM_SHARE),
            keep: list[str] | None = None) -> DataFrame:
    """Append each text's repetition measures.

    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines` and `dup_line_chars` (lines equal
    to an earlier one), `n_repeat_words` (words in repeated 3-grams), and `dup_N_chars` for each n-gram length N.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
             *[f"dup_{n}_chars" for n in lengths]]
    return map_texts(docs, text_col, ", ".join(f"{n} bigint" for n in names), lambda t: measure(t, lengths), keep)


def base_failed() -> Column:
    """Too short, or mostly made of repeated 3-grams."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_WORD_PERCENT * F.col("n_words")))


def passes() -> Column:
    """The verdict on a profiled text: no measure above its limit."""
    ok = ~base_failed() & (F.col("dup_line_chars") <= MAX_LINE_SHARE * F.col("word_chars"))
    ok &= F.col("n_symbols") <= MAX_SYMBOLS_PER_WORD * F.col("n_words")
    for n, share in MAX_NGRAM_SHARE.items():
        ok &= F.col(f"dup_{n}_chars") <= share * F.col("word_chars")
    return ok


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the quality rules, with their own columns only."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{text_col}`").alias("text"))
    return profile(inner, keep=["row"]).where(passes()).select("row.*")


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return (profile(docs, keep=["doc_id"]).withColumn("base_failed", base_failed()).withColumn("kept", passes())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "dup_line_chars", *[f"dup_{n}_chars" for n in MAX_NGRAM_SHARE]))
