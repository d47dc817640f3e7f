"""Shared Spark helpers for materialization, row keys, sampling and grouped batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.llm.batches import rebatch_by_group
from meterhouse.sources.scratch import scratch_folder, scratch_scope

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_HASH_BUCKETS = 1 << 40


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    return _write(df, scratch_folder(df.sparkSession, "step"))


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and release its intermediate scratch data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(df.sparkSession, "step")
        with scratch_scope():
            return _write(step(df, *args, **kwargs), folder)

    return wrapper


def _write(df: DataFrame, folder: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle cleanup is enabled, as the shuffle files aren't needed afterwards."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(f"{folder}/rows")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MB, since several copies of each are held outside the JVM heap."""
    previous_value = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_value)


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def row_key(*content_cols: str) -> Column:
    """Build a join key that works even when ``doc_id`` is null or duplicated. Identical rows share a key."""
    return F.struct("doc_id", F.hash(*content_cols).alias("content")).alias("row_key")


def join_on_row_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``row_key``. Result columns replace document columns of the same name."""
    result_cols = [name for name in results.columns if name != "row_key"]
    keyed_docs = docs.drop(*result_cols).select(F.struct("*").alias("document"), key)
    return keyed_docs.join(results, "row_key", how).select("document.*", *result_cols)


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the first row per ``row_key``, ordered by the ``document`` fields other than ``text``.

    Spark applies this limit within each task before the shuffle.
    """
    key_window = Window.partitionBy("row_key").orderBy(
        F.to_json(F.col("document").dropFields("text"))
    )
    return (
        df.withColumn("place", F.row_number().over(key_window))
        .filter("place = 1")
        .drop("place")
    )


def bounded_sample(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ID hash, so the result is deterministic regardless of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(id_col), F.lit(_SAMPLE_HASH_BUCKETS))
    # Without the filter, every task would send its top ``max_rows`` rows to a single task.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(hash_bucket < int(fraction * _SAMPLE_HASH_BUCKETS))
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )


def map_batches(df: DataFrame, func: BatchFunction, schema) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the output batches as a DataFrame."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key_col: str, func: BatchFunction, schema: str, *sort_cols: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the numeric ``key_col`` and then ``sort_cols``.

    The caller must bound the group size. Unlike ``applyInArrow``, this handles many small groups in one call.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, key_col):
            yield from func(batch)

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, *sort_cols)
        .mapInArrow(apply, schema)
    )
