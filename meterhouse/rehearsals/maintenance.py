"""Dry runs of maintenance jobs and data mart refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import named
from meterhouse.model import (
    AUDIT_COLUMNS,
    CALENDAR,
    DAILY_SUMMARY,
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    ZONE_LIST,
    ZONES,
)
from meterhouse.plans.maintenance import (
    compact_facts,
    deduplicate_facts,
    delete_unlisted_zones,
    quarantine_orphans,
    renumber_members,
    repair_orphans,
)
from meterhouse.plans.marts import export_wide_trips, refresh_daily_summary
from meterhouse.rehearsals.setting import STAGED_RUN_TIME, create_scratch_branch
from meterhouse.star import ROUTE_KEYS, TRIPS_AND_REVENUE


def zones_delete_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """Delete zones missing from the latest zone list unless a fact references them, and return each outcome."""
    branch = create_scratch_branch(spark, folder, ZONES, ZONE_LIST, FACTS)
    return delete_unlisted_zones(branch, branch.read(ZONE_LIST))


def zones_rekey_cascade(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Renumber zones from 1 in ID order and return each fact's zone keys with a change flag."""
    branch = create_scratch_branch(spark, folder, ZONES, FACTS)
    renumber_members(branch, ZONES, now)
    return branch.read(FACTS).selectExpr(
        "viaje_id", *ROUTE_KEYS, f"rekeyed_at <=> {wall_time(now)} AS changed"
    )


def fact_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact table and return each removed duplicate with the fact that was retained."""
    return deduplicate_facts(create_scratch_branch(spark, folder, FACTS))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return facts that reference a missing dimension member."""
    orphans = quarantine_orphans(
        create_scratch_branch(spark, folder, FACTS, *DIMENSIONS)
    )
    return orphans.select("viaje_id", "broken_keys", "broken_count", "monto_total_usd")


def repair_orphan_facts(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Repair orphan facts and return each with its outcome: remapped to the unknown members or quarantined."""
    repair_results = repair_orphans(
        create_scratch_branch(spark, folder, FACTS, *DIMENSIONS), now
    )
    return repair_results.select(
        "viaje_id", "outcome", *FOREIGN_KEYS, "monto_total_usd", *AUDIT_COLUMNS
    )


def fact_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact table and return trips and revenue per date partition (null for facts without a date)."""
    branch = create_scratch_branch(spark, folder, FACTS, CALENDAR)
    compact_facts(branch)
    return (
        branch.read(FACTS)
        .groupBy(*named(pickup_date=FACTS.partition_by))
        .agg(*named(**TRIPS_AND_REVENUE))
    )


def star_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the wide table of denormalized facts."""
    return export_wide_trips(create_scratch_branch(spark, folder, FACTS, *DIMENSIONS))


def daily_summary_refresh(
    spark: SparkSession, folder: str, last_refresh: datetime = datetime(2018, 12, 1)
) -> DataFrame:
    """Build the daily summary as of ``last_refresh``, incrementally merge later facts and return the result."""
    branch = create_scratch_branch(spark, folder, FACTS, CALENDAR, ZONES)
    refresh_daily_summary(branch, created_before=last_refresh)
    refresh_daily_summary(branch)
    return branch.read(DAILY_SUMMARY)
