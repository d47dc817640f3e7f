"""Dry runs of the streaming jobs. Each replays a table in batches and restarts its query for every batch."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named
from meterhouse.functions.money import money_sum
from meterhouse.model import (
    DIMENSIONS,
    DISTINCT_TRIPS,
    DROPOFF_TIME,
    FACTS,
    FILE_QUALITY,
    HOURLY_DEMAND,
    PAYMENT,
    PICKUP_TIME,
    RATE,
    STAGE,
    TRIP_FIELDS,
    VENDOR,
    VENDOR_TOTALS,
    VENDORS,
)
from meterhouse.plans.dimensions import extend_calendar
from meterhouse.rehearsals.setting import (
    FILES_FIRST_DAY,
    FILES_LAST_DAY,
    FILES_RUN_TIME,
    STAGED_RUN_TIME,
    FileFeeder,
    land_files,
    create_scratch_branch,
    replay_table,
)
from meterhouse.star import ROUTE_IDS, ROUTE_LABELS, TRIPS_AND_REVENUE, StarSchema
from meterhouse.streaming.loads import (
    keep_distinct_trips,
    load_arriving_files,
    load_arriving_rows,
    stage_arriving_files,
)
from meterhouse.streaming.summaries import (
    track_file_quality,
    track_hourly_demand,
    track_vendor_totals,
)


def stream_ingest_files(
    spark: SparkSession, folder: str, now: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Stream the CSV files into staging and return the staged trips with their source file."""
    warehouse = create_scratch_branch(spark, folder)
    for landing_dir in FileFeeder(spark, land_files(spark, folder)).deliveries():
        stage_arriving_files(warehouse, landing_dir, now)
    return warehouse.read(STAGE, missing_ok=True).selectExpr(
        "archivo_origen", *TRIP_FIELDS
    )


def stream_files_to_facts(
    spark: SparkSession,
    folder: str,
    first_day: date = FILES_FIRST_DAY,
    last_day: date = FILES_LAST_DAY,
    now: datetime = FILES_RUN_TIME,
) -> DataFrame:
    """Stream the CSV files into the fact table and return the added trips, revenue and surcharges per pickup date."""
    warehouse = create_scratch_branch(spark, folder, FACTS, *DIMENSIONS)
    previous_max_key = warehouse.highest_key(FACTS)
    extend_calendar(warehouse, first_day, last_day, now)
    for landing_dir in FileFeeder(spark, land_files(spark, folder)).deliveries():
        load_arriving_files(warehouse, landing_dir, now)
    return (
        warehouse.read(FACTS)
        .filter(f"viaje_id > {previous_max_key}L")
        .groupBy(*named(pickup_date=FACTS.partition_by))
        .agg(*named(**TRIPS_AND_REVENUE, surcharges=money_sum("recargo_usd")))
    )


def stream_load_facts(
    spark: SparkSession, folder: str, now: datetime = STAGED_RUN_TIME
) -> DataFrame:
    """Stream the staged rows into an empty fact table and return the loaded facts."""
    warehouse = create_scratch_branch(spark, folder, *DIMENSIONS)
    for input_dir in replay_table(spark, folder, STAGE, count=3):
        load_arriving_rows(warehouse, input_dir, now)
    return (
        StarSchema(spark, warehouse.folder)
        .label(warehouse.read(FACTS, missing_ok=True), ROUTE_LABELS)
        .selectExpr(
            "stage_id",
            *(role.key for role in (PICKUP_TIME, DROPOFF_TIME)),
            *ROUTE_IDS,
            *(role.key for role in (VENDOR, PAYMENT, RATE)),
            "duracion_minutos",
            "recargo_usd",
            "monto_total_usd",
        )
    )


def stream_deduplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged rows and return the deduplicated trips."""
    warehouse = create_scratch_branch(spark, folder)
    for input_dir in replay_table(spark, folder, STAGE):
        keep_distinct_trips(warehouse, input_dir)
    return warehouse.read(DISTINCT_TRIPS, missing_ok=True).drop(
        *DISTINCT_TRIPS.tracking
    )


def stream_vendor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all facts and return the running totals per vendor."""
    warehouse = create_scratch_branch(spark, folder, VENDORS)
    for input_dir in replay_table(spark, folder, FACTS):
        track_vendor_totals(warehouse, input_dir)
    return warehouse.read(VENDOR_TOTALS, missing_ok=True)


def stream_zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged rows and return the pickup counts per zone and hour."""
    warehouse = create_scratch_branch(spark, folder)
    for input_dir in replay_table(spark, folder, STAGE):
        track_hourly_demand(warehouse, input_dir)
    return warehouse.read(HOURLY_DEMAND, missing_ok=True)


def stream_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged rows and return the data quality counts per source file."""
    warehouse = create_scratch_branch(spark, folder)
    for input_dir in replay_table(spark, folder, STAGE):
        track_file_quality(warehouse, input_dir)
    return warehouse.read(FILE_QUALITY, missing_ok=True)
