"""Data marts derived from the star schema for reporting tools."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import case_when, literal, named
from meterhouse.functions.money import money_sum
from meterhouse.model import (
    DAILY_SUMMARY,
    DAILY_SUMMARY_COVERAGE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FACTS,
    PAYMENT,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
    VENDOR,
    WIDE_TRIPS,
)
from meterhouse.sources.warehouse import Warehouse
from meterhouse.star import PICKUP_DATE, StarSchema


def export_wide_trips(warehouse: Warehouse) -> DataFrame:
    """Overwrite the wide table with all facts joined to their seven dimension roles, partitioned by pickup date."""
    time_attributes = {
        PICKUP_TIME: [PICKUP_DATE, "fecha_completa AS pickup_time"],
        DROPOFF_TIME: ["fecha_completa AS dropoff_time"],
    }
    text_attributes = {
        PICKUP_ZONE: ["zona AS pickup_zone", "distrito AS pickup_borough"],
        DROPOFF_ZONE: ["zona AS dropoff_zone", "distrito AS dropoff_borough"],
        VENDOR: ["proveedor_nombre"],
        PAYMENT: ["metodo_pago_nombre"],
        RATE: ["tarifa_tipo"],
    }
    star = StarSchema(warehouse.spark, warehouse.folder)
    # Join the text attributes after the rebalance so that only keys and measures are shuffled.
    trips = star.trips(time_attributes, keep_unknown=True).hint(
        "rebalance", "pickup_date"
    )
    warehouse.replace(WIDE_TRIPS, star.label(trips, text_attributes, keep_unknown=True))
    return warehouse.read(WIDE_TRIPS).select(*WIDE_TRIPS.columns)


@dataclass(frozen=True)
class _Coverage:
    """High-water mark of the daily summary. IDs increase monotonically within an edition of the fact table."""

    edition: str
    last_id: int
    created_before: datetime

    @property
    def condition(self) -> str:
        before_cutoff = f"creacion_fecha IS NULL OR creacion_fecha < {wall_time(self.created_before)}"
        return f"(viaje_id <= {self.last_id}L AND ({before_cutoff}))"


def refresh_daily_summary(
    warehouse: Warehouse, created_before: datetime = datetime.max, rebuild: bool = False
) -> None:
    """Incrementally refresh the summary by pickup date and zone, including late-arriving trips.

    Facts created at or after ``created_before`` are deferred to a later refresh. The summary and its
    high-water mark are committed atomically, so a repeated or interrupted refresh never double-counts.
    A full rebuild runs automatically if the fact table was rewritten; set ``rebuild`` after adding
    the missing dimension members for orphan facts.
    """
    star = StarSchema(warehouse.spark, warehouse.folder)
    edition = warehouse.edition(FACTS)
    previous = None if rebuild else _read_coverage(warehouse, edition)
    if previous:
        created_before = max(created_before, previous.created_before)
    target = _Coverage(edition, warehouse.highest_key(FACTS), created_before)
    if target == previous:
        return

    new_facts = star.facts.filter(
        f"{target.condition} AND NOT {previous.condition if previous else 'false'}"
    )
    summary_input = star.label(
        new_facts, {PICKUP_TIME: [PICKUP_DATE], PICKUP_ZONE: ["location_id"]}
    ).select(
        "pickup_date",
        "location_id",
        *named(
            trips="1L", revenue="monto_total_usd", tips="propina_usd", is_new="true"
        ),
    )
    if previous:
        summary_input = summary_input.unionByName(
            warehouse.read(DAILY_SUMMARY)
            .drop("merge_action")
            .selectExpr("*", "false AS is_new")
        )
    action = case_when({"inserted": "every(is_new)", "updated": "any(is_new)"}, "kept")
    summary = summary_input.groupBy("pickup_date", "location_id").agg(
        *named(
            trips="sum(trips)",
            revenue=money_sum("revenue"),
            tips=money_sum("tips"),
            merge_action=action,
        )
    )
    coverage = warehouse.spark.range(1, numPartitions=1).select(
        *named(
            edition=literal(edition),
            last_id=literal(target.last_id),
            created_before=wall_time(created_before),
        )
    )
    warehouse.commit(
        replaced={DAILY_SUMMARY: summary, DAILY_SUMMARY_COVERAGE: coverage}
    )


def _read_coverage(warehouse: Warehouse, edition: str) -> _Coverage | None:
    row = (
        warehouse.read(DAILY_SUMMARY_COVERAGE, missing_ok=True)
        .filter(f"edition = {literal(edition)}")
        .first()
    )
    return _Coverage(**row.asDict()) if row else None
