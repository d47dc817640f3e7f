"""Build zone dimension members from a zone list, plus placeholders for zones that appear only in trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.columns import case_when, flag, named
from meterhouse.functions.text import contains_ci_ai
from meterhouse.model import DROPOFF_ZONE, PICKUP_ZONE

PLACEHOLDER_PREFIX = "Zona "
PLACEHOLDER_BOROUGH = "Desconocido"

# Placeholders for pickup zones are assigned surrogate keys before those for drop-off-only zones.
PLACEHOLDER_ORDER = ("dropoff_only", "location_id")


def validate_zone_list(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a zone list into valid rows ready to merge and rejected rows with a ``reason``.

    Airports are identified by zone name, not by service area.
    """
    reason = case_when(
        {
            "no_id": "locationid IS NULL",
            "no_name": "zone_name IS NULL",
            "no_borough": "borough IS NULL",
            "conflicting_rows": "count(*) OVER (PARTITION BY locationid) > 1",
        }
    )
    validated = zones.distinct().selectExpr("*", f"{reason} AS reason")
    members = validated.filter("reason IS NULL").select(
        *named(
            location_id="locationid",
            zona="zone_name",
            distrito="borough",
            servicio_zona="service_zone",
            es_aeropuerto=flag(contains_ci_ai("zone_name", "'Airport'")),
        )
    )
    return members, validated.filter("reason IS NOT NULL")


def explode_trip_zones(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each trip into one row per non-null zone, with ``location_id`` and ``is_dropoff`` (0 or 1)."""
    explode_expr = f"posexplode(array({PICKUP_ZONE.field}, {DROPOFF_ZONE.field})) AS (is_dropoff, location_id)"
    return trips.selectExpr(*passthrough_cols, explode_expr).filter(
        "location_id IS NOT NULL"
    )


def placeholder_zones(trips: DataFrame) -> DataFrame:
    """Build a placeholder member for each distinct zone in ``trips``, using a single scan."""
    return (
        explode_trip_zones(trips)
        .groupBy("location_id")
        .agg(*named(dropoff_only="min(is_dropoff)"))
        .select(
            "*",
            *named(
                zona=f"concat('{PLACEHOLDER_PREFIX}', location_id)",
                distrito=f"'{PLACEHOLDER_BOROUGH}'",
            ),
        )
    )
