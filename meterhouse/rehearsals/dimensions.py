"""Dry runs of dimension updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.periods import holiday_demand
from meterhouse.model import (
    AUDIT_COLUMNS,
    CALENDAR,
    DIMENSIONS,
    FACTS,
    HOLIDAY_LIST,
    STAGE,
    ZONE_LIST,
    ZONES,
)
from meterhouse.plans.dimensions import (
    add_codes,
    add_placeholder_zones,
    dimension_growth,
    extend_calendar,
    mark_holidays,
    merge_codes,
    merge_zone_list,
    update_dimensions,
)
from meterhouse.rehearsals.setting import (
    STAGED_FIRST_DAY,
    STAGED_LAST_DAY,
    STAGED_RUN_TIME,
    create_scratch_branch,
)
from meterhouse.sources.seeds import (
    DEFAULT_RATES,
    DEFAULT_VENDORS,
    STANDARD_PAYMENTS,
    STANDARD_RATES,
    STANDARD_VENDORS,
    Seed,
)
from meterhouse.sources.warehouse import Warehouse

OVERLAPPING_RANGES = (
    (date(2019, 1, 1), date(2019, 2, 28)),
    (date(2019, 2, 15), date(2019, 3, 31)),
)


def load_dimensions(
    spark: SparkSession,
    folder: str,
    first_day: date = STAGED_FIRST_DAY,
    last_day: date = STAGED_LAST_DAY,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Update all five dimensions for the staged trips and report the growth of each."""
    source = Warehouse(spark, folder)
    branch = create_scratch_branch(spark, folder, STAGE, *DIMENSIONS)
    update_dimensions(branch, source.read(ZONE_LIST), first_day, last_day, now)
    return dimension_growth(source, branch)


def calendar_extend(
    spark: SparkSession,
    folder: str,
    date_ranges: Sequence[tuple[date, date]] = OVERLAPPING_RANGES,
    now: datetime = STAGED_RUN_TIME,
) -> DataFrame:
    """Extend the calendar by each date range in order and return the new minute rows."""
    branch = create_scratch_branch(spark, folder, CALENDAR)
    max_key = branch.highest_key(CALENDAR)
    for first_day, last_day in date_ranges:
        extend_calendar(branch, first_day, last_day, now)
    return _natural_key_first(
        branch.read(CALENDAR).filter(f"tiempo_id > {max_key}L").drop(*AUDIT_COLUMNS)
    )


def zones_upsert(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Upsert the latest zone list and return the zone dimension."""
    branch = create_scratch_branch(spark, folder, ZONES, ZONE_LIST)
    merge_zone_list(branch, branch.read(ZONE_LIST), now)
    return _natural_key_first(branch.read(ZONES))


def zones_infer_placeholders(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Return the placeholders inferred for unknown staged zones, with the role that first required each."""
    branch = create_scratch_branch(spark, folder, ZONES, STAGE)
    max_key = branch.highest_key(ZONES)
    placeholders = add_placeholder_zones(branch, branch.read(STAGE), now)
    roles = placeholders.selectExpr(
        "location_id", "IF(dropoff_only = 1, 'dropoff', 'pickup') AS seen_as"
    )
    return (
        branch.read(ZONES)
        .filter(f"ubicacion_id > {max_key}L")
        .drop(*AUDIT_COLUMNS)
        .join(roles, "location_id")
    )


def payments_upsert(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Upsert the six standard payment methods and return the payment dimension."""
    return _upsert_codes(spark, folder, now, STANDARD_PAYMENTS)


def vendors_upsert(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Upsert the standard vendors, insert any missing default vendors and return the vendor dimension."""
    return _upsert_codes(spark, folder, now, STANDARD_VENDORS, DEFAULT_VENDORS)


def rates_upsert(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Upsert the standard rates, insert the unknown rate if missing and return the rate dimension."""
    return _upsert_codes(spark, folder, now, STANDARD_RATES, DEFAULT_RATES)


def _upsert_codes(
    spark: SparkSession, folder: str, now: datetime, seed: Seed, *default_seeds: Seed
) -> DataFrame:
    branch = create_scratch_branch(spark, folder, seed.table)
    merge_codes(branch, seed, now)
    add_codes(branch, default_seeds, now)
    return _natural_key_first(branch.read(seed.table))


def _natural_key_first(members: DataFrame) -> DataFrame:
    surrogate_key, natural_key, *attributes = members.columns
    return members.select(natural_key, surrogate_key, *attributes)


def calendar_mark_holidays(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Flag the listed holidays in the calendar and compare demand on each holiday with comparable days."""
    branch = create_scratch_branch(spark, folder, CALENDAR, FACTS, HOLIDAY_LIST)
    mark_holidays(branch, branch.read(HOLIDAY_LIST), now)
    return holiday_demand(spark, branch.folder)
