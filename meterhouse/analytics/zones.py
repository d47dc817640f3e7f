"""Demand and flows by zone and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import Period
from meterhouse.functions.columns import named, inline_records
from meterhouse.functions.money import cents, mean, money_sum, ratio
from meterhouse.model import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    ZONE_LIST,
)
from meterhouse.operators.zones import validate_zone_list
from meterhouse.star import SUMMED_TRIPS_AND_REVENUE, TRIPS_AND_REVENUE, StarSchema

MAX_SPEED_MPH = 90

_VOLUME_METRICS = {
    "trips": "count(*)",
    "passengers": "sum(pasajeros_cantidad)",
    "revenue": money_sum("monto_total_usd"),
}


def top_zones(
    spark: SparkSession, folder: str, top_n: int = 20, period: Period | None = None
) -> DataFrame:
    """Return the top pickup zones by trip count with their share of all trips, breaking ties by lowest id."""
    star = StarSchema(spark, folder, period)
    labels = ["location_id", "zona", "distrito", "es_aeropuerto"]
    return (
        star.label(
            star.facts.groupBy(PICKUP_ZONE.key).agg(*named(trips="count(*)")),
            {PICKUP_ZONE: labels},
        )
        .selectExpr(
            "row_number() OVER (ORDER BY trips DESC, location_id) AS place",
            *labels,
            "trips",
            f"{ratio('trips', 'sum(trips) OVER ()')} AS trip_share",
        )
        .filter(f"place <= {top_n}")
    )


def borough_flow_matrix(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return weekday and weekend flows between boroughs, with each flow's share of its origin's trips."""
    labels = {
        PICKUP_TIME: ["es_fin_semana"],
        PICKUP_ZONE: ["distrito AS pickup_borough"],
        DROPOFF_ZONE: ["distrito AS dropoff_borough"],
    }
    outflow = "sum(trips) OVER (PARTITION BY pickup_borough, es_fin_semana)"
    return (
        StarSchema(spark, folder, period)
        .trips(labels)
        .groupBy("pickup_borough", "dropoff_borough", "es_fin_semana")
        .agg(*named(**_VOLUME_METRICS))
        .select("*", *named(outflow_share=ratio("trips", outflow)))
    )


def airport_traffic(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Aggregate trips from and to each airport by hour of day. Pickups and drop-offs are counted independently."""
    star = StarSchema(spark, folder, period)
    roles_by_direction = {
        "from": (PICKUP_ZONE, PICKUP_TIME),
        "to": (DROPOFF_ZONE, DROPOFF_TIME),
    }
    # Unpivot both endpoints into the pickup key columns, so each dimension needs only one lookup.
    endpoints = star.facts.selectExpr(
        "pasajeros_cantidad",
        "monto_total_usd",
        "distancia_millas",
        inline_records(
            {
                "direction": f"'{direction}'",
                PICKUP_ZONE.key: zone_role.key,
                PICKUP_TIME.key: time_role.key,
            }
            for direction, (zone_role, time_role) in roles_by_direction.items()
        ),
    )
    return (
        star.label(
            endpoints,
            {
                PICKUP_ZONE: ["location_id", "zona", "es_aeropuerto"],
                PICKUP_TIME: ["hora"],
            },
        )
        .filter("es_aeropuerto = 1")
        .groupBy("location_id", "direction", "hora", "zona")
        .agg(*named(**_VOLUME_METRICS, mean_distance=mean("distancia_millas")))
    )


def zone_net_flow_by_hour(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Compute drop-offs minus pickups per zone for all 24 hours of the day, to show taxi surpluses and shortages."""
    labels = {
        PICKUP_TIME: ["hora AS pickup_hour"],
        DROPOFF_TIME: ["hora AS dropoff_hour"],
        PICKUP_ZONE: ["location_id AS pickup_zone"],
        DROPOFF_ZONE: ["location_id AS dropoff_zone"],
    }
    events = [
        {"location_id": "pickup_zone", "hora": "pickup_hour", "is_pickup": "true"},
        {"location_id": "dropoff_zone", "hora": "dropoff_hour", "is_pickup": "false"},
    ]
    counts = {
        name: f"coalesce(try_element_at(by_hour, hora).{name}, 0)"
        for name in ("pickups", "dropoffs")
    }
    return (
        StarSchema(spark, folder, period)
        .trips(labels)
        .selectExpr(inline_records(events))
        .groupBy("location_id", "hora")
        .agg(*named(pickups="count_if(is_pickup)", dropoffs="count_if(NOT is_pickup)"))
        .groupBy("location_id")
        .agg(
            *named(
                by_hour="map_from_entries(collect_list(struct(hora, struct(pickups, dropoffs))))"
            )
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS hora")
        .select("location_id", "hora", *named(**counts))
        .select(
            "*",
            *named(
                net_flow="dropoffs - pickups",
                running_net="sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hora)",
            ),
        )
    )


def speed_by_borough_hour(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Compute average speed by pickup borough, weekend flag and hour.

    Trips with a non-positive distance or a speed above 90 mph are excluded from the average and counted separately.
    """
    is_plausible = f"distancia_millas > 0 AND 60 * {cents('distancia_millas')} <= 100 * {MAX_SPEED_MPH} * duracion_minutos"
    miles, minutes = (
        f"sum({name}) FILTER (WHERE plausible)"
        for name in ("distancia_millas", "duracion_minutos")
    )
    return (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: ["es_fin_semana", "hora"], PICKUP_ZONE: ["distrito"]})
        .selectExpr("*", f"({is_plausible}) AS plausible")
        .groupBy("distrito", "es_fin_semana", "hora")
        .agg(
            *named(
                plausible_trips="count_if(plausible)",
                implausible_trips="count_if(NOT plausible)",
                mph=ratio(f"60 * {miles}", minutes),
            )
        )
    )


def late_zone_restatement(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Preview how merging the latest zone list would reassign historical trips and revenue between boroughs."""
    star = StarSchema(spark, folder, period)
    valid_zones, _ = validate_zone_list(star.table(ZONE_LIST))
    zone_totals = star.facts.groupBy(PICKUP_ZONE.key).agg(*named(**TRIPS_AND_REVENUE))
    return (
        star.label(
            zone_totals, {PICKUP_ZONE: ["location_id", "distrito AS old_borough"]}
        )
        .join(valid_zones, "location_id", "left")
        .groupBy("old_borough", *named(new_borough="coalesce(distrito, old_borough)"))
        .agg(*named(zones="count(*)", **SUMMED_TRIPS_AND_REVENUE))
    )
