"""Streams that stage, load and deduplicate trips. Files must be moved into the input directory atomically."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.functions.clock import current_run_time
from meterhouse.functions.columns import pruning_predicate, named
from meterhouse.model import DISTINCT_TRIPS, STAGE, TRIP_FIELDS
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.policy import STRICT, LoadPolicy
from meterhouse.plans.dimensions import add_placeholder_zones
from meterhouse.plans.fact_load import SOURCE, STAGED_PICKUP_DATE, FactLoad
from meterhouse.plans.staging import append_to_staging
from meterhouse.session import run_concurrently
from meterhouse.sources.landing import whole_files
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import read_path_stream, read_row_stream, run_stream


def stage_arriving_files(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    every: str | None = None,
) -> None:
    """Append each CSV file that arrives under ``landing`` to staging, exactly once."""

    def process_batch(paths_df: DataFrame, commit_label: str) -> None:
        _stage_batch(warehouse, paths_df, now or current_run_time(), commit_label)

    run_stream(
        warehouse,
        "stage_files",
        read_path_stream(warehouse.spark, landing),
        process_batch,
        every=every,
    )


def load_arriving_files(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    every: str | None = None,
    policy: LoadPolicy = STRICT,
) -> None:
    """Stage each incoming CSV file once and load its trips into the fact table.

    Each micro-batch reads only its own staged rows, so its cost doesn't grow with the warehouse.
    """

    def process_batch(paths_df: DataFrame, commit_label: str) -> None:
        run_time = now or current_run_time()
        _load_batch(
            warehouse,
            _stage_batch(warehouse, paths_df, run_time, commit_label),
            policy,
            run_time,
            mark=True,
        )

    run_stream(
        warehouse,
        "load_files",
        read_path_stream(warehouse.spark, landing),
        process_batch,
        every=every,
    )


def load_arriving_rows(
    warehouse: Warehouse,
    inbox: str,
    now: datetime | None = None,
    every: str | None = None,
    policy: LoadPolicy = STRICT,
) -> None:
    """Load pending staged rows delivered by an upstream system. Redelivered rows are not loaded twice."""

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        # Check for duplicates first: the check shuffles only the source key, while deduplication shuffles full rows.
        keyed_df = batch_df.selectExpr("*", SOURCE)
        if not keyed_df.groupBy("source").count().filter("count > 1").isEmpty():
            flagged_df = keyed_df.selectExpr("*", f"{policy.eligible} AS is_eligible")
            batch_df = materialize(
                flagged_df.dropDuplicates(["source", "is_eligible"]).select(
                    *batch_df.columns
                )
            )
        _load_batch(warehouse, batch_df, policy, now or current_run_time(), mark=False)

    run_stream(
        warehouse,
        "load_rows",
        read_row_stream(warehouse.spark, inbox, STAGE),
        process_batch,
        every=every,
    )


def _stage_batch(
    warehouse: Warehouse, paths_df: DataFrame, now: datetime, commit_label: str
) -> DataFrame:
    """Stage each file in full. A file's parts can span batches, so it is skipped when its remaining parts arrive."""
    return append_to_staging(
        warehouse,
        whole_files([row.path for row in paths_df.collect()]),
        now,
        commit_label,
    )


def _load_batch(
    warehouse: Warehouse,
    staged_df: DataFrame,
    policy: LoadPolicy,
    now: datetime,
    mark: bool,
) -> None:
    """Load staged trips into the fact table. Streams run unattended, so unknown zones get placeholder rows first."""
    fact_load, _ = run_concurrently(
        warehouse.spark,
        partial(FactLoad, warehouse, staged_df, policy, now),
        partial(add_placeholder_zones, warehouse, staged_df, now),
    )
    fact_load.run(mark)


def keep_distinct_trips(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Deduplicate incoming staged trips using null-safe equality and append the new ones.

    Trips are deduplicated against the target table. Without a watermark, ``dropDuplicates`` would keep
    a second copy of every trip in the state store indefinitely.
    """

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        if not warehouse.has_commit(commit_label):
            warehouse.append(
                DISTINCT_TRIPS, unseen_trips(warehouse, batch_df), commit_label
            )

    run_stream(
        warehouse,
        DISTINCT_TRIPS.name,
        read_row_stream(warehouse.spark, inbox, STAGE),
        process_batch,
        every=every,
    )


def unseen_trips(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Return the batch's distinct trips that aren't in the target table yet, rebalanced by pickup date.

    The scan is pruned to the batch's pickup dates, and only existing trips with a matching hash are compared.
    """
    date_col = DISTINCT_TRIPS.partition_by
    hash_expr = f"xxhash64({', '.join(TRIP_FIELDS)}) AS trip_hash"
    df = batch_df.selectExpr(
        *TRIP_FIELDS, f"{STAGED_PICKUP_DATE} AS {date_col}", "false AS seen"
    )
    if warehouse.exists(DISTINCT_TRIPS):
        days, has_nulls = df.selectExpr(
            f"collect_set(unix_date({date_col}))", f"count_if({date_col} IS NULL) > 0"
        ).first()
        partition_filter = f"{pruning_predicate(f'unix_date({date_col})', days)} OR ({has_nulls} AND {date_col} IS NULL)"
        existing_df = (
            warehouse.read(DISTINCT_TRIPS)
            .filter(partition_filter)
            .selectExpr("*", "true AS seen", hash_expr)
        )
        hashes_df = broadcast_if_small(batch_df.selectExpr(hash_expr).distinct())
        df = df.unionByName(
            existing_df.join(hashes_df, "trip_hash", "left_semi").drop("trip_hash")
        )
    return (
        df.groupBy(*TRIP_FIELDS, date_col)
        .agg(*named(seen="any(seen)"))
        .filter("NOT seen")
        .hint("rebalance", date_col)
    )
