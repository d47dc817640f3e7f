"""Estimation of each rate's tariff by regression on the fares charged."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named
from meterhouse.functions.money import cents
from meterhouse.model import RATE
from meterhouse.star import StarSchema

MAX_TRIP_MINUTES = 180
IS_TYPICAL_TRIP = f"distancia_millas > 0 AND distancia_millas <= 100 AND duracion_minutos BETWEEN 1 AND {MAX_TRIP_MINUTES}"
IS_TYPICAL_FARE = "tarifa_base_usd > 0 AND tarifa_base_usd <= 500"
MIN_TRIPS_PER_TARIFF = 30

# Distance and duration count as collinear if their determinant is within floating-point error of 0.
_COLLINEARITY_TOLERANCE = "1e-14"


def fit_tariffs(facts_df: DataFrame) -> DataFrame:
    """Fit fare = base + per mile * distance + per minute * duration by least squares for each rate key.

    A single scan computes the sums and cross products as integers: longs within a partition, decimals across
    partitions. They are centred exactly, and only the final 2x2 solve uses floating point.
    The coefficients are null if there is no unique solution.
    """
    variables = {
        "x": cents("distancia_millas"),
        "z": "duracion_minutos",
        "y": cents("tarifa_base_usd"),
    }
    pairs = list(combinations_with_replacement(variables, 2))
    sums = {
        **{f"sum_{a}": f"sum({a})" for a in variables},
        **{f"sum_{a}{b}": f"sum({a} * {b})" for a, b in pairs},
    }
    centred_sums = {
        f"{a}{b}": f"CAST(trips * sum_{a}{b} - sum_{a} * sum_{b} AS DOUBLE)"
        for a, b in pairs
    }
    return (
        facts_df.filter(f"{IS_TYPICAL_TRIP} AND {IS_TYPICAL_FARE}")
        .select(RATE.key, *named(**variables, task="spark_partition_id()"))
        .groupBy(RATE.key, "task")
        .agg(*named(trips="count(*)", **sums))
        .groupBy(RATE.key)
        .agg(
            *named(
                trips="sum(trips)",
                **{name: f"sum(CAST({name} AS DECIMAL(20,0)))" for name in sums},
            )
        )
        .filter(f"trips >= {MIN_TRIPS_PER_TARIFF}")
        .select("*", *named(**centred_sums))
        .select(
            "*",
            *named(
                determinant=f"IF(xx * zz - xz * xz > {_COLLINEARITY_TOLERANCE} * xx * zz, xx * zz - xz * xz, NULL)"
            ),
        )
        .select(
            "*",
            *named(
                by_x="(xy * zz - zy * xz) / determinant",
                by_z="(zy * xx - xy * xz) / determinant",
            ),
        )
        .select(
            RATE.key,
            "trips",
            *named(
                base_usd="(sum_y - by_x * sum_x - by_z * sum_z) / trips / 100",
                per_mile_usd="by_x",
                per_minute_usd="by_z / 100",
                rmse="sqrt(abs(yy - by_x * xy - by_z * zy)) / trips / 100",
            ),
        )
    )


def fare_model_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted base charge, price per mile, price per minute and RMSE for each known rate."""
    star = StarSchema(spark, folder)
    rounded_columns = (
        f"round({name}, 6) AS {name}"
        for name in ("base_usd", "per_mile_usd", "per_minute_usd", "rmse")
    )
    return star.label(fit_tariffs(star.facts), {RATE: ["rate_code_id"]}).selectExpr(
        "rate_code_id", "trips", *rounded_columns
    )
