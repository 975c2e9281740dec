"""Fill-in-middle training texts: a text's middle moves to the end, so that a model learns to fill gaps.

A text is a run of units, each a word with the white space before it (white space at the very end is a unit too).
Two cuts between units, drawn from a hash of the document's id, part it into prefix, middle and suffix. The parts
are put behind markers in one of two orders:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Other texts stay plain: empty ones, those that hold a marker themselves, and those left out by `moved_percent`.

One match of the repeated unit over the whole text keeps the end of every repetition; the unit count and both cut
offsets are read from that list. Texts beyond `MATCH_CHARS` characters are matched in stretches of about that
length, which end after a word and so never part a unit.

A null text counts as empty. Rows with the same id are cut by the same hash; a missing id counts as an empty one.
Computed columns take the place of input columns of the same name, in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.texts import kept_columns, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Characters that one match covers; it remembers about 250 bytes per unit while it runs.
MATCH_CHARS = 1 << 20

# Nothing is given back once it is taken, so units are the same as in a search from left to right.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_WORD_END = regex.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")

_MADE = T.StructType([
    T.StructField("n_units", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType()),
])


def unit_ends(text: str, match_chars: int = MATCH_CHARS) -> np.ndarray:
    """The offset at which each unit of a text ends."""
    ends, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        word = _WORD_END.search(text, start + match_chars) if len(text) - start > match_chars else None
        stop = word.end() if word else len(text)
        ends.append(np.array(_UNITS.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


def rearrange(text: str, draws: tuple[int, int, int, int], moved_percent: int, spm_percent: int
              ) -> tuple[int, str, int | None, int | None, str]:
    """Unit count, form, prefix and middle length (None when plain) and the new text, from four random numbers."""
    ends = unit_ends(text)
    n = len(ends)
    if not n or draws[2] % 100 >= moved_percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < spm_percent:
        return n, "spm", first, second - first, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def draws(id_col: str, seed: int) -> Column:
    """Four random numbers below 2^32 for each id: the first digits of the SHA-256 of "seed:id"."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, moved_percent: int = 50,
                   spm_percent: int = 80, keep: list[str] | None = None) -> DataFrame:
    """Append `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`, the rearranged text.

    `moved_percent` of the texts are rearranged, and `spm_percent` of those get the order spm. `keep` names the
    input columns to carry along (all by default).
    """
    carried = kept_columns(docs, _MADE.fieldNames(), keep)
    rows = docs.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{text_col}`").cast("string").alias("__text"),
                       draws(id_col, seed).alias("__draws"))
    schema = T.StructType([rows.schema[c] for c in carried] + _MADE.fields)
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                made = [rearrange(t or "", d, moved_percent, spm_percent)
                        for t, d in zip(part.column("__text").to_pylist(), part.column("__draws").to_pylist())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in carried], *columns], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that `fill_in_middle` rearranged into `output`."""
    out, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(out, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(out))


def fill_in_middle_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's cuts, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore("output", "form"), 256).alias("restored_sha256"))
