"""Running numpy and string code over whole texts inside Spark tasks.

`map_texts` appends computed columns to a table in one narrow pass. Texts reach
the function about a megabyte at a time, so a task's memory is bounded by the
slice size plus the longest single text.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.sources.store import work_root

SLICE_BYTES = 1 << 20

# White space that separates words: space, and tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_TEXT = "__text"

# What this Python worker keeps from task to task, by the run it belongs to.
_kept: dict[str, object] = {}


def keep_for(run: str, make: Callable[[], object]) -> object:
    """What `make` returns, made once per Python worker and run."""
    if run not in _kept:
        _kept[run] = make()
    return _kept[run]


def free_others(run: str | None) -> None:
    """Drop what this worker has kept for other runs, so that it leaves its memory to the work at hand."""
    others = [r for r in _kept if r != run]
    for r in others:
        del _kept[r]
    if others:
        gc.collect()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offset into them (nulls are empty)."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset: filled.offset + len(filled) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[at[0]: at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most `most` bytes, or lists `most` items (or one longer row)."""
    length = pc.list_value_length if pa.types.is_list(batch.column(text).type) else pc.binary_length
    sizes = pc.fill_null(length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def kept_columns(df: DataFrame, new: list[str], keep: list[str] | None = None) -> list[str]:
    """Columns of df to carry along: computed columns take the place of input columns of the same name."""
    taken = {c.lower() for c in new}
    return [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]


def map_texts(df: DataFrame, text_col: str, new: str | T.StructType,
              compute: Callable[[pa.Array], list], keep: list[str] | None = None,
              slice_bytes: int = SLICE_BYTES, run_name: str | None = None) -> DataFrame:
    """Append the columns `new` (a schema) that `compute` makes from each slice of texts.

    `keep` names the input columns to carry along (all by default). `run_name` is the run under which `compute` keeps
    things in the workers (see `keep_for`).
    """
    fields = new if isinstance(new, T.StructType) else T.StructType.fromDDL(new)
    carried = kept_columns(df, fields.fieldNames(), keep)
    # A text that is carried along anyway is sent to the Python worker once.
    source = text_col if text_col in carried and df.schema[text_col].dataType == T.StringType() else _TEXT
    own = [F.col(f"`{text_col}`").cast("string").alias(_TEXT)] if source == _TEXT else []
    rows = df.select(*[F.col(f"`{c}`") for c in carried], *own)
    schema = T.StructType([rows.schema[c] for c in carried] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_others(run_name)
        for batch in batches:
            for part in slices(batch, source, slice_bytes):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(source))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in carried] + made,
                                                 names=carried + fields.fieldNames())

    return rows.mapInArrow(run, schema)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write df as Parquet into the shared checkpoint folder and continue from the files.

    Later steps then read the files instead of computing df again, also after
    an executor is lost.
    """
    path = work_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
