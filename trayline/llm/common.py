"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS_PER_BATCH = 1000
_HASH_RANGE = 1 << 32


def small_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """Let a Python worker hold at most ``rows`` texts at once, so batches of long texts fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > rows:
        spark.conf.set(key, str(rows))


def id_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def seeded(key: str, seed: int) -> Column:
    """A repeatable pseudo-random number from 0 to 2^32 - 1 for each key."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_HASH_RANGE))


def bounded_sample(rows: DataFrame, bound: int, key: str, seed: int = 17) -> DataFrame:
    """All rows if there are at most ``bound``, else a repeatable sample of about ``bound`` rows."""
    total = rows.count()
    if total <= bound:
        return rows
    return rows.where(seeded(key, seed) < int(bound / total * _HASH_RANGE))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` into the shared run folder and read it back, which also cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_key(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """``rows`` with one row per non-null key; of differing values the largest stays."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(v).alias(v) for v in values])
