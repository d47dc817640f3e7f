"""Revenue, travel times and fares by route, an ordered pair of pickup and drop-off zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import Period
from meterhouse.functions.columns import case_when, named
from meterhouse.functions.money import cents, ratio
from meterhouse.model import DROPOFF_ZONE, PICKUP_ZONE, RATE
from meterhouse.operators.joins import join_groups
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.star import (
    ROUTE_IDS,
    ROUTE_KEYS,
    ROUTE_LABELS,
    TRIPS_AND_REVENUE,
    StarSchema,
)

MIN_FARES_FOR_OUTLIER_CHECK = 8
IQR_MULTIPLIER = 1.5


def route_totals(star: StarSchema) -> DataFrame:
    """Return trip count and revenue per route between known zones, with the id and name of both zones."""
    labels = {
        PICKUP_ZONE: [*ROUTE_LABELS[PICKUP_ZONE], "zona AS pickup_zone"],
        DROPOFF_ZONE: [*ROUTE_LABELS[DROPOFF_ZONE], "zona AS dropoff_zone"],
    }
    return star.label(
        star.facts.groupBy(*ROUTE_KEYS).agg(*named(**TRIPS_AND_REVENUE)), labels
    ).drop(*ROUTE_KEYS)


def top_routes(
    spark: SparkSession, folder: str, top_n: int = 20, period: Period | None = None
) -> DataFrame:
    """Return the top routes by revenue, breaking ties by lowest zone ids."""
    rank_expr = (
        f"row_number() OVER (ORDER BY revenue DESC, {', '.join(ROUTE_IDS)}) AS place"
    )
    return (
        route_totals(StarSchema(spark, folder, period))
        .orderBy(["revenue", *ROUTE_IDS], ascending=[False, True, True])
        .limit(top_n)
        .selectExpr(
            rank_expr, *ROUTE_IDS, "pickup_zone", "dropoff_zone", "trips", "revenue"
        )
    )


def top_destinations_per_zone(
    spark: SparkSession, folder: str, top_n: int = 3, period: Period | None = None
) -> DataFrame:
    """Return each pickup zone's top destinations by revenue, with their share of the zone's trips."""
    return (
        route_totals(StarSchema(spark, folder, period))
        .selectExpr(
            "pickup_location_id",
            "row_number() OVER (PARTITION BY pickup_location_id ORDER BY revenue DESC, dropoff_location_id) AS place",
            "dropoff_location_id",
            "trips",
            "revenue",
            f"{ratio('trips', 'sum(trips) OVER (PARTITION BY pickup_location_id)')} AS trip_share",
        )
        .filter(f"place <= {top_n}")
    )


def route_duration_percentiles(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum trip duration per route, without interpolation."""
    star = StarSchema(spark, folder, period)
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    durations = exact_percentiles(
        star.facts, ROUTE_KEYS, "duracion_minutos", percentiles
    )
    return star.label(durations, ROUTE_LABELS).selectExpr(
        *ROUTE_IDS, "n AS trips", *percentiles
    )


def route_fare_outliers(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return trips whose base fare is an outlier for their route and rate, using the interquartile range (IQR) rule."""
    group_keys = [*ROUTE_KEYS, RATE.key]
    paid_trips = (
        StarSchema(spark, folder, period)
        .facts.filter("tarifa_base_usd > 0")
        .select("viaje_id", "tarifa_base_usd", *group_keys)
    )
    quartiles = exact_percentiles(
        paid_trips, group_keys, "tarifa_base_usd", {"q1": 25, "q3": 75}
    )
    fare, q1, q3 = map(cents, ("tarifa_base_usd", "q1", "q3"))
    iqr_margin = f"{IQR_MULTIPLIER}D * ({q3} - {q1})"
    outlier_side = case_when(
        {
            "high": f"{fare} > {q3} + {iqr_margin}",
            "low": f"{fare} < {q1} - {iqr_margin}",
        }
    )
    return (
        join_groups(
            paid_trips,
            quartiles.filter(f"n >= {MIN_FARES_FOR_OUTLIER_CHECK}"),
            group_keys,
            "viaje_id",
        )
        .selectExpr(
            "viaje_id", "tarifa_base_usd", "q1", "q3", f"{outlier_side} AS side"
        )
        .filter("side IS NOT NULL")
    )
