"""Dry runs of fact loads from the staging table."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named, union_all
from meterhouse.model import (
    DIMENSIONS,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FOREIGN_KEYS,
    MEASURE_NAMES,
    PAYMENT,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
    REJECTS,
    STAGE,
    STAR_TABLES,
    TRIP_NATURAL_KEY,
    VENDOR,
    ZONES,
)
from meterhouse.operators.numbering import number_rows
from meterhouse.operators.policy import LENIENT, STRICT
from meterhouse.operators.trips import with_surrogate_keys
from meterhouse.plans.dimensions import (
    add_codes,
    add_placeholder_zones,
    extend_calendar,
)
from meterhouse.plans.fact_load import FactLoad
from meterhouse.plans.facts import (
    backfill,
    fetch_batch,
    freeze_batch,
    load_facts,
    load_in_batches,
    retry_rejects,
)
from meterhouse.quality.before_load import compare_policies
from meterhouse.rehearsals.setting import (
    STAGED_FIRST_DAY,
    STAGED_LAST_DAY,
    STAGED_RUN_TIME,
    create_scratch_branch,
)
from meterhouse.session import run_concurrently
from meterhouse.sources.seeds import DEFAULT_MEMBERS, STANDARD_PAYMENTS, STANDARD_RATES
from meterhouse.sources.warehouse import Warehouse
from meterhouse.star import ROUTE_IDS, ROUTE_LABELS, StarSchema

log = logging.getLogger(__name__)

BATCH_SIZE = 10_000
SMALL_BATCH_SIZE = 20

_AFTER_STAGED = STAGED_LAST_DAY + timedelta(days=1)
_NEW_FACT_COLUMNS = (
    "stage_id",
    "viaje_id",
    *FOREIGN_KEYS,
    *MEASURE_NAMES,
    "store_and_fwd_flag",
)


def load_facts_strict(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Load all pending trips at minute grain and return the new facts."""
    return (
        load_facts(create_scratch_branch(spark, folder, *STAR_TABLES), STRICT, now)
        .new_facts()
        .selectExpr(*_NEW_FACT_COLUMNS)
    )


def load_next_batch(
    spark: SparkSession,
    folder: str,
    batch_size: int = BATCH_SIZE,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Load one batch at minute grain and return the new facts, as a trial before loading the full backlog."""
    return (
        load_facts(
            create_scratch_branch(spark, folder, *STAR_TABLES), STRICT, now, batch_size
        )
        .new_facts()
        .selectExpr(*_NEW_FACT_COLUMNS)
    )


def load_facts_lenient(
    spark: SparkSession,
    folder: str,
    start: date = STAGED_FIRST_DAY,
    end: date = _AFTER_STAGED,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Load a pickup window at hour grain and return the new facts with surrogate keys resolved to source codes."""
    branch = create_scratch_branch(spark, folder, *STAR_TABLES)
    load = load_facts(branch, LENIENT.between(start, end), now)
    log.info("first new facts: %s", load.new_facts().orderBy("viaje_id").take(5))
    code_columns = {
        VENDOR: ["vendor_id"],
        PAYMENT: ["payment_type"],
        RATE: ["rate_code_id"],
    }
    return (
        StarSchema(spark, branch.folder)
        .label(load.new_facts(), {**ROUTE_LABELS, **code_columns})
        .selectExpr(
            "stage_id",
            PICKUP_TIME.key,
            DROPOFF_TIME.key,
            *ROUTE_IDS,
            *(column for (column,) in code_columns.values()),
            *MEASURE_NAMES,
            "store_and_fwd_flag",
        )
    )


def load_facts_in_batches(
    spark: SparkSession,
    folder: str,
    batch_size: int = BATCH_SIZE,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Load the full backlog in batches and return the batch log."""
    return load_in_batches(
        create_scratch_branch(spark, folder, *STAR_TABLES), batch_size, now
    )


def backfill_by_pickup_day(
    spark: SparkSession,
    folder: str,
    first_day: date = STAGED_FIRST_DAY,
    last_day: date = STAGED_LAST_DAY,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Run an hour-grain backfill and return the load results per pickup date."""
    return backfill(
        create_scratch_branch(spark, folder, *STAR_TABLES), first_day, last_day, now
    )


def load_policy_comparison(
    spark: SparkSession,
    folder: str,
    start: date = STAGED_FIRST_DAY,
    end: date = _AFTER_STAGED,
) -> DataFrame:
    """Compare trip counts and amounts by outcome for minute-grain and hour-grain loads of the staged month."""
    return compare_policies(spark, folder, start, end)


def rejected_trips(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Return the pending trips that a minute-grain load rejects, each with its first failed check."""
    branch = create_scratch_branch(spark, folder, STAGE, *DIMENSIONS)
    FactLoad(branch, branch.read(STAGE), STRICT, now).store_rejects()
    return branch.read(REJECTS).select(
        "stage_id", "reason", "archivo_origen", "total_amount"
    )


def resume_interrupted_load(
    spark: SparkSession,
    folder: str,
    pickup_cutoff: date = date(2019, 1, 16),
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Simulate a load failure and restart, returning each staged row's status, fact count and reject count.

    The first run processes pickups before ``pickup_cutoff`` and stops immediately after writing its facts.
    """
    branch = create_scratch_branch(spark, folder, *STAR_TABLES)
    interrupted_load = FactLoad(
        branch, branch.read(STAGE), STRICT.between(date.min, pickup_cutoff), now
    )
    interrupted_load.store_facts()

    load_facts(Warehouse(spark, branch.folder), STRICT, now)

    load_outputs = [
        branch.read(STAGE).select("stage_id", "procesado"),
        interrupted_load.new_facts().select("stage_id", "viaje_id"),
        branch.read(REJECTS, missing_ok=True).select("stage_id", "reason"),
    ]
    return (
        union_all(load_outputs)
        .groupBy("stage_id")
        .agg(
            *named(
                procesado="max(procesado)",
                new_facts="count(viaje_id)",
                rejects="count(reason)",
            )
        )
    )


def retry_rejected_trips(
    spark: SparkSession,
    folder: str,
    first_day: date = STAGED_FIRST_DAY,
    last_day: date = date(2019, 2, 28),
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Retry the rejects of a minute-grain load after repairing the dimensions, and return their outcomes.

    The repair extends the calendar over the date range and adds all staged zones, the default members,
    and the codes for voided trips and shared rides.
    """
    branch = create_scratch_branch(spark, folder, *STAR_TABLES)
    load_facts(branch, STRICT, now)
    run_concurrently(
        spark,
        partial(extend_calendar, branch, first_day, last_day, now),
        partial(add_placeholder_zones, branch, branch.read(STAGE), now),
        partial(
            add_codes,
            branch,
            [STANDARD_PAYMENTS.only(6), STANDARD_RATES.only(6), *DEFAULT_MEMBERS],
            now,
        ),
    )
    return retry_rejects(branch, STRICT, now)


def snapshot_next_batch(
    spark: SparkSession,
    folder: str,
    batch_size: int = SMALL_BATCH_SIZE,
    start: date = STAGED_FIRST_DAY,
    end: date = STAGED_FIRST_DAY + timedelta(days=1),
) -> DataFrame:
    """Return the next small batch in a pickup window, flagging zones that would need a placeholder."""
    warehouse = Warehouse(spark, folder)
    policy = LENIENT.between(start, end)
    batch = fetch_batch(warehouse, freeze_batch(warehouse, policy, batch_size))
    batch_with_keys = with_surrogate_keys(batch, {ZONES: warehouse.read(ZONES)}, policy)
    return number_rows(
        batch_with_keys, "place", ["stage_id"], count=batch_size
    ).selectExpr(
        "stage_id",
        "CAST(place AS INT) AS place",
        *TRIP_NATURAL_KEY,
        "total_amount",
        *(
            f"{role.key} IS NULL AS new_{role.name}"
            for role in (PICKUP_ZONE, DROPOFF_ZONE)
        ),
    )
