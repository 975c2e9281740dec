"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact, encode.

Every stage reads what the one before has written, so a stage can be repeated on its own. Null texts count
as empty and fall to the quality rules. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.llm import bpe, decontamination, near_duplicates, privacy, quality
from threadscope.llm.texts import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are short, full of symbols or repeat themselves."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a test question or answer."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return privacy.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Append each text's token ids, with half the encoder's usual memory: earlier stages have filled the executors."""
    return bpe.encode_texts(docs, remembered=100_000)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents under `base`."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), f"corpus/{name.replace(' ', '-')}")
    return docs
