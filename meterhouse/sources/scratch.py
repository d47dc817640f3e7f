"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.files import HadoopFileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Local sessions fall back to ``spark.sql.warehouse.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return HadoopFileSystem(spark).temporary_folder(
        shared_folder(spark), f"meterhouse-{purpose}", _scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Long-running jobs need this to free storage."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the lineage. The result survives executor loss and has a known size.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'frozen')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits so that every action sees the same partitions.

    Otherwise each action recomputes the splits from the current settings and number of executors.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance the sparse partitions left by filtering a large scan, to avoid writing many small files."""
    return rows.hint("rebalance")


def row_count_upper_bound(rows: DataFrame) -> int:
    """Return the row count, or an upper bound on it if the DataFrame is filtered or aggregated.

    For a few files, reading the Parquet footers is faster than a Spark job. Not valid after a join or explode.
    """
    count = HadoopFileSystem(rows.sparkSession).rows_in_footers(rows)
    return rows.count() if count is None else count


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
