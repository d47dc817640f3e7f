"""Dry runs of table creation and staging loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named, union_all
from meterhouse.model import FACTS, PAYMENTS, STAGE, TRIP_LINES, ZONES
from meterhouse.operators.policy import STRICT
from meterhouse.plans.setup import MODES, create_tables, describe_tables
from meterhouse.plans.staging import (
    quarantine_malformed_lines,
    reload_staging,
    reset_processed,
)
from meterhouse.rehearsals.setting import (
    FILES_RUN_TIME,
    land_files,
    create_scratch_branch,
)


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run setup in each mode and describe the seven tables, starting from only zones, payments and facts."""
    warehouse = create_scratch_branch(spark, folder, ZONES, PAYMENTS, FACTS)
    summary_dfs = []
    for mode in MODES:
        create_tables(warehouse, mode)
        summary_dfs.append(
            describe_tables(warehouse).selectExpr(f"'{mode}' AS run_mode", "*")
        )
    return union_all(summary_dfs)


def stage_reload_from_csv(
    spark: SparkSession, folder: str, now: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Reload staging from the landed CSV files and return the staging table."""
    warehouse = create_scratch_branch(spark, folder)
    reload_staging(warehouse, land_files(spark, folder), now)
    return warehouse.read(STAGE).drop(*STAGE.tracking)


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return CSV lines with the wrong number of fields or invalid values."""
    warehouse = create_scratch_branch(spark, folder, TRIP_LINES)
    return quarantine_malformed_lines(warehouse, warehouse.read(TRIP_LINES))


def stage_reset_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the processed flags and count, per source file, rows changed and rows eligible to load before and after."""
    warehouse = create_scratch_branch(spark, folder, STAGE)
    before_df = warehouse.read(STAGE).select(
        "archivo_origen",
        *named(
            changed="NOT procesado <=> 0 OR fecha_procesamiento IS NOT NULL",
            was_eligible=STRICT.eligible,
        ),
    )
    reset_processed(warehouse)
    after_df = warehouse.read(STAGE).select(
        "archivo_origen", *named(is_eligible=STRICT.eligible)
    )
    return (
        union_all([before_df, after_df])
        .groupBy("archivo_origen")
        .agg(
            *named(
                row_count="count(changed)",
                rows_changed="count_if(changed)",
                eligible_before="count_if(was_eligible)",
                eligible_after="count_if(is_eligible)",
            )
        )
    )
