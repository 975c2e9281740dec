"""Even shards by histogram sort: find exact byte splitters first, then exchange the rows once.

Rows are ordered by a key made of the text's hash and the id's hash, so equal texts lie together and a
large group of copies can still be split. Each round counts the exact bytes in 4,096 ranges around every
splitter that is not settled and refines it, until each shard boundary lies within the tolerance of an even
share, or between two neighbouring keys. Only these counts reach the driver; their number depends on the number
of shards alone. The documents themselves then go through one exchange and are written, a folder for each shard.
Everything runs as DataFrame expressions.

A null text has no bytes and still weighs the row overhead. An empty table gives no rows. Repeated rows
are placed like any others. Extra columns are carried along; `shard` and `slot` take the place of input columns of
the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.texts import kept_columns, written
from threadscope.sources.store import work_root

KEY_BITS = 60
STEP_BITS = 12
ROW_OVERHEAD = 8

# Bytes of a shard that one task sorts and writes; larger shards are split into parts.
PART_BYTES = 32 << 20


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut `rows` (key, size) into `shards` ranges of nearly equal bytes; a key on a boundary goes right."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    targets = [total * i // shards for i in range(1, shards)]
    # For each splitter: the range that still holds it, as its high bits, and the bytes below that range.
    prefix, below, splitters = dict.fromkeys(range(shards - 1), 0), dict.fromkeys(range(shards - 1), 0), [0] * (shards - 1)
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        if not prefix:
            break
        open_ranges = sorted(set(prefix.values()))
        counts = (rows.withColumn("at", F.shiftright("key", shift))
                  .where(F.shiftright("at", STEP_BITS).isin(open_ranges)).groupBy("at").agg(F.sum("size").alias("size"))
                  .orderBy("at").collect())
        for i in list(prefix):
            low = below[i]
            for r in (r for r in counts if r["at"] >> STEP_BITS == prefix[i]):
                if low + r["size"] > targets[i]:
                    break
                low += r["size"]
            # The target lies in range r: cut before or after it if that is near enough, else look inside.
            before, after = targets[i] - low, low + r["size"] - targets[i]
            if min(before, after) <= tolerance * total / shards or not shift:
                splitters[i] = (r["at"] + (after < before)) << shift
                del prefix[i]
            else:
                prefix[i], below[i] = r["at"], low
    return splitters


def document_bytes(text_col: str = "text") -> Column:
    """What a document weighs in its shard."""
    return (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + ROW_OVERHEAD).cast("long")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = 0.001) -> DataFrame:
    """The documents, written as shards of nearly equal bytes, with `shard` and `slot`; slots are gapless from 0.

    Each shard has a folder `shard=N` of its own, and slots ascend within each of its files.
    """
    half = KEY_BITS // 2
    key = (F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 64 - half), half)
           + F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - half))
    keys = written(docs.select(key.alias("key"), F.xxhash64(F.col(id_col), key).alias("spread"), document_bytes(text_col).alias("size")),
                   "shard-keys")
    splitters = find_splitters(keys.select("key", "size"), shards, tolerance)
    parts = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // (shards * PART_BYTES)

    def place(key: Column, spread: Column) -> list[Column]:
        shard = sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
        return [shard.alias("shard"), F.pmod(spread, F.lit(parts)).alias("__part")]

    # Slots: a part's rows follow those of the shard's earlier parts.
    counts = keys.select(*place(F.col("key"), F.col("spread"))).groupBy("shard", "__part").count()
    first = counts.select("shard", "__part", (F.sum("count").over(Window.partitionBy("shard").orderBy("__part")) - F.col("count")).alias("__first"))
    columns = kept_columns(docs, ["shard", "slot"])
    part = Window.partitionBy("shard", "__part").orderBy("__id", "__key")
    placed = (docs.select(*[F.col(f"`{c}`") for c in columns], F.col(id_col).alias("__id"), key.alias("__key"),
                          *place(key, F.xxhash64(F.col(id_col), key)))
              .repartition(shards * parts, "shard", "__part").withColumn("__number", F.row_number().over(part))
              .join(F.broadcast(first), ["shard", "__part"])
              .select(*[F.col(f"`{c}`") for c in columns], "shard", (F.col("__first") + F.col("__number") - 1).cast("long").alias("slot")))
    path = work_root(docs.sparkSession, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path).select(placed.columns)


def training_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, read from the written shards."""
    placed = shard_documents(spark.read.parquet(f"{base}/documents.parquet"), 24)
    return placed.select("doc_id", document_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
