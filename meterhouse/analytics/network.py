"""Graph analytics with zones as vertices and observed routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics.routes import route_totals
from meterhouse.functions.clock import Period
from meterhouse.functions.columns import named
from meterhouse.model import ZONES
from meterhouse.operators.graph import connected_components, page_rank, shortest_paths
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.sources.scratch import materialize
from meterhouse.star import ROUTE_KEYS, ROUTE_LABELS, StarSchema

MIN_TRIPS_PER_EDGE = 3

_EDGE_COLUMNS = ("pickup_location_id AS src", "dropoff_location_id AS dst")


def zone_flow_rank(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, which indicates where a taxi following demand ends up."""
    star = StarSchema(spark, folder, period)
    zones = star.table(ZONES).selectExpr("location_id AS id", "zona")
    scores = page_rank(
        zones, route_totals(star).selectExpr(*_EDGE_COLUMNS, "trips AS weight")
    )
    return zones.join(scores, "id").selectExpr("id AS location_id", "zona", "score")


def zone_fastest_paths(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Compute shortest travel times over observed routes, including between zones with no direct trips.

    Each route with at least ``MIN_TRIPS_PER_EDGE`` trips is an edge weighted by its median duration.
    """
    star = StarSchema(spark, folder, period)
    medians = exact_percentiles(
        star.facts.filter("duracion_minutos >= 1"),
        ROUTE_KEYS,
        "duracion_minutos",
        {"cost": 50},
    )
    edges = star.label(
        medians.filter(f"n >= {MIN_TRIPS_PER_EDGE}"), ROUTE_LABELS
    ).selectExpr(*_EDGE_COLUMNS, "cost")
    return shortest_paths(edges).toDF(
        "from_location_id", "to_location_id", "minutes", "legs"
    )


def zone_market_areas(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Group zones into market areas by linking each to its most frequent destination, excluding itself."""
    star = StarSchema(spark, folder, period)
    main_destinations = (
        route_totals(star)
        .filter("pickup_location_id <> dropoff_location_id")
        .groupBy(*named(id="pickup_location_id"))
        .agg(
            *named(
                main_destination="min_by(dropoff_location_id, struct(-trips, dropoff_location_id))"
            )
        )
    )
    zones = materialize(
        star.table(ZONES)
        .selectExpr("location_id AS id")
        .join(main_destinations, "id", "left")
    )
    components = connected_components(
        zones.selectExpr("id", "coalesce(main_destination, id) AS target")
    )
    areas = components.groupBy("group").agg(
        *named(area_id="min(id)", area_zones="count(*)")
    )
    return (
        zones.join(components, "id")
        .join(areas, "group")
        .selectExpr("id AS location_id", "main_destination", "area_id", "area_zones")
    )
