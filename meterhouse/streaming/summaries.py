"""Streaming aggregations that maintain summary tables.

Running totals are kept in Spark's state store, which holds one row per group and no individual
trips. Each micro-batch writes totals rather than deltas, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.clock import hour_start
from meterhouse.functions.columns import all_not_null, named
from meterhouse.functions.money import rounded_mean, money_sum
from meterhouse.model import (
    FACTS,
    FILE_QUALITY,
    HOURLY_DEMAND,
    PICKUP_TIME,
    PICKUP_ZONE,
    STAGE,
    VENDOR,
    VENDOR_TOTALS,
)
from meterhouse.quality.staging import QUALITY_CHECKS, QUALITY_COUNTERS
from meterhouse.sources.scratch import persisted
from meterhouse.sources.warehouse import Warehouse
from meterhouse.star import StarSchema
from meterhouse.streaming.runner import read_row_stream, run_stream

RETAINED_REVISIONS = 200


def track_vendor_totals(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Maintain trip count, revenue and mean total amount per known vendor from incoming fact rows."""
    totals_df = (
        read_row_stream(warehouse.spark, inbox, FACTS)
        .groupBy(VENDOR.key)
        .agg(*named(total_viajes="count(*)", revenue="sum(monto_total_usd)"))
        .select("*", *named(tarifa_promedio=rounded_mean("revenue", "total_viajes")))
    )

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        # Force full evaluation: an inner join may skip its input, and Spark commits state only for a fully read batch.
        with persisted(batch_df):
            batch_df.count()
            star = StarSchema(warehouse.spark, warehouse.folder)
            warehouse.replace(
                VENDOR_TOTALS,
                star.label(batch_df, {VENDOR: ["vendor_id", "proveedor_nombre"]}),
            )

    run_stream(
        warehouse, VENDOR_TOTALS.name, totals_df, process_batch, "complete", every
    )


def track_file_quality(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Maintain data quality counters per source file from incoming staged rows."""
    counters_df = (
        read_row_stream(warehouse.spark, inbox, STAGE)
        .groupBy("archivo_origen")
        .agg(
            *named(
                **QUALITY_COUNTERS,
                faulty_rows=f"count_if({' OR '.join(QUALITY_CHECKS.values())})",
            )
        )
    )

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        warehouse.replace(FILE_QUALITY, batch_df)

    run_stream(
        warehouse, FILE_QUALITY.name, counters_df, process_batch, "complete", every
    )


def track_hourly_demand(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Maintain pickup totals per zone and hour from incoming staged rows. Late trips update their pickup hour.

    Each micro-batch appends only the updated hours, and the table is compacted every ``RETAINED_REVISIONS`` batches.
    """
    aggregations = {
        "trips": "count(*)",
        "passengers": "sum(coalesce(passenger_count, 1))",
        "amount": money_sum("total_amount"),
    }
    demand_df = (
        read_row_stream(warehouse.spark, inbox, STAGE)
        .filter(all_not_null([PICKUP_TIME.field, PICKUP_ZONE.field]))
        .groupBy(PICKUP_ZONE.field, *named(hour_start=hour_start(PICKUP_TIME.field)))
        .agg(*named(**aggregations))
    )

    def process_batch(updates_df: DataFrame, commit_label: str) -> None:
        revision = warehouse.highest_key(HOURLY_DEMAND, "revision") + 1
        warehouse.append(
            HOURLY_DEMAND, updates_df.selectExpr("*", f"{revision}L AS revision")
        )
        if revision >= RETAINED_REVISIONS:
            warehouse.replace(HOURLY_DEMAND, warehouse.read(HOURLY_DEMAND))

    run_stream(warehouse, HOURLY_DEMAND.name, demand_df, process_batch, "update", every)
