"""Work folders, versioned snapshots and publication markers on shared storage.

Parquet has no MERGE, so every write that replaces a table goes to a new
snapshot folder, never the one being read. A snapshot counts as published only
once a small marker table naming it has been written after it; readers take the
newest published snapshot. Each write attempt gets its own folder, so nothing is
ever overwritten or deleted; a replayed batch whose snapshot name is already
published is skipped, so retries change nothing. Tables that belong together
share a root and are published by one marker file, so readers see all of them
or none.

All folders live under the cluster's shared checkpoint directory
(`spark.checkpoint.dir`), or a root the caller passes in.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    On a cluster it must be configured (`spark.checkpoint.dir`); only a
    single-machine session (master local[...]) without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="threadscope-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return d.rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/threadscope/{job}/{uuid.uuid4().hex}"


def _markers(spark: SparkSession, table_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MARKER_SCHEMA).parquet(f"{table_root.rstrip('/')}/_published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_published(spark: SparkSession, table_root: str, snapshot: str) -> bool:
    m = _markers(spark, table_root)
    return m is not None and m.where(F.col("snapshot") == snapshot).limit(1).count() > 0


def write_snapshot(df: DataFrame, table_root: str, snapshot: str,
                   partition_by: list[str] | None = None, once: bool = False) -> str:
    """Write df as snapshot `snapshot` of a table and publish it as the newest; returns its path.

    A name can be used again: the later write replaces the earlier one for readers. With `once`, as for a
    replayed stream batch, a name that is already published is not written again.
    """
    spark = df.sparkSession
    if once and is_published(spark, table_root, snapshot):
        return snapshot_path(spark, table_root, snapshot)
    path = _write(df, table_root, snapshot, partition_by)
    publish(spark, table_root, snapshot, path)
    return path


def _write(df: DataFrame, table_root: str, snapshot: str, partition_by: list[str] | None = None) -> str:
    """Write a snapshot that readers don't see yet; returns its path."""
    path = f"{table_root.rstrip('/')}/snapshots/{snapshot}-{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_together(tables: dict[str, DataFrame], root: str) -> None:
    """Write several tables under one root and publish them at once.

    Each is read with `read_snapshot(spark, root, schema, name)`. When a write fails, none of them is published and
    readers keep the earlier ones.
    """
    paths = {name: _write(df, root, name) for name, df in tables.items()}
    _mark(next(iter(tables.values())).sparkSession, root, paths)


def publish(spark: SparkSession, table_root: str, snapshot: str, path: str) -> None:
    """Mark a completely written snapshot as the newest one."""
    _mark(spark, table_root, {snapshot: path})


def _mark(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """One marker file for all the snapshots: it appears as a whole."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    marker = spark.createDataFrame([(snapshot, path, now) for snapshot, path in paths.items()], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def snapshot_path(spark: SparkSession, table_root: str, snapshot: str | None = None) -> str | None:
    """Folder of a published snapshot (the newest by default), None when there is none."""
    m = _markers(spark, table_root)
    if m is None:
        return None
    if snapshot is not None:
        m = m.where(F.col("snapshot") == snapshot)
    row = m.orderBy(F.desc("published_at"), F.desc("path")).select("path").first()
    return row[0] if row else None


def read_snapshot(spark: SparkSession, table_root: str, schema: T.StructType | None = None,
                  snapshot: str | None = None) -> DataFrame | None:
    """Read a published snapshot (the newest by default); None when none exists."""
    path = snapshot_path(spark, table_root, snapshot)
    if path is None:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and continue from the copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def batch_name(batch_id: int) -> str:
    """Snapshot name of a micro-batch; names sort in batch order."""
    return f"batch-{batch_id:010d}"


def write_batch(df: DataFrame, table_root: str, batch_id: int) -> str:
    """Write one micro-batch's rows of an append-only table, once per batch id."""
    return write_snapshot(df, table_root, batch_name(batch_id), once=True)


def last_batch(spark: SparkSession, table_root: str) -> str | None:
    """Name of the latest published micro-batch, by batch id."""
    m = _markers(spark, table_root)
    return None if m is None else m.agg(F.max("snapshot")).first()[0]


def read_batches(spark: SparkSession, table_root: str, schema: T.StructType | None = None,
                 after: str | None = None) -> DataFrame | None:
    """The published batches of an append-only table (each batch id once), or those after the batch `after`.

    Without any batch: an empty table, or None when no schema is given.
    """
    m = _markers(spark, table_root)
    if m is not None and after is not None:
        m = m.where(F.col("snapshot") > F.lit(after))
    found = [] if m is None else m.groupBy("snapshot").agg(F.max_by("path", "published_at").alias("path")).collect()
    if not found:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[r["path"] for r in found])
