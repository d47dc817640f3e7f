"""Revenue by vendor, payment method, rate and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import Period
from meterhouse.functions.columns import named, inline_records
from meterhouse.functions.money import (
    as_money,
    cents,
    mean,
    rounded_mean,
    money_sum,
    ratio,
)
from meterhouse.functions.text import collate_ci_ai, spacing
from meterhouse.model import (
    CHARGE_COLUMNS,
    PAYMENT,
    PICKUP_TIME,
    RATE,
    VENDOR,
    DimensionRole,
)
from meterhouse.star import SUMMED_TRIPS_AND_REVENUE, TRIPS_AND_REVENUE, StarSchema

TIP_BAND_PERCENT = 5
MAX_TIP_BAND = 50

_TRIP_SHARE = f"{ratio('trips', 'sum(trips) OVER ()')} AS trip_share"


def _aggregate_by_dimension(
    star: StarSchema, role: DimensionRole, labels: list[str], **metrics: str
) -> DataFrame:
    """Aggregate metrics per member of a code dimension. Facts are pre-aggregated by key to keep the join small."""
    return star.label(
        star.facts.groupBy(role.key).agg(*named(**TRIPS_AND_REVENUE, **metrics)),
        {role: labels},
    )


def vendor_summary(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Trips and mean total per vendor name, busiest first. Names that differ only in case or accents are one."""
    return (
        _aggregate_by_dimension(
            StarSchema(spark, folder, period), VENDOR, ["proveedor_nombre AS name"]
        )
        .groupBy(*named(folded_name=collate_ci_ai("name"), spacing=spacing("name")))
        .agg(
            *named(
                proveedor_nombre="min(name)",
                total_viajes="sum(trips)",
                tarifa_promedio=rounded_mean("sum(revenue)", "sum(trips)"),
            )
        )
        .drop("folded_name", "spacing")
        .orderBy(["total_viajes", "proveedor_nombre"], ascending=[False, True])
    )


def vendor_comparison(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return trip count, market share, revenue, and mean distance, duration and tip per vendor."""
    labels = ["vendor_id", "proveedor_nombre"]
    mean_metrics = {
        "mean_distance": mean("distancia_millas"),
        "mean_duration": mean("duracion_minutos"),
        "mean_tip": mean("propina_usd"),
    }
    vendor_stats = _aggregate_by_dimension(
        StarSchema(spark, folder, period), VENDOR, labels, **mean_metrics
    )
    return vendor_stats.selectExpr(
        *labels, "trips", _TRIP_SHARE, "revenue", *mean_metrics
    )


def payment_tips(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return trip share and tip metrics per payment method. ``tip_ratio`` is total tips over total base fares."""
    labels = ["payment_type", "metodo_pago_nombre", "es_electronico"]
    tip_metrics = {
        "tipped_trips": "count_if(propina_usd > 0)",
        "mean_tip": mean("propina_usd"),
        "tip_ratio": ratio(money_sum("propina_usd"), "sum(tarifa_base_usd)"),
    }
    payment_stats = _aggregate_by_dimension(
        StarSchema(spark, folder, period), PAYMENT, labels, **tip_metrics
    )
    return payment_stats.selectExpr(*labels, "trips", _TRIP_SHARE, *tip_metrics)


def rate_revenue(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return total, per-trip and per-mile revenue for each rate code."""
    labels = ["rate_code_id", "tarifa_tipo"]
    return _aggregate_by_dimension(
        StarSchema(spark, folder, period),
        RATE,
        labels,
        miles=money_sum("distancia_millas"),
    ).select(
        *labels,
        "trips",
        "revenue",
        "miles",
        *named(
            revenue_per_trip=ratio("revenue", "trips"),
            revenue_per_mile=ratio("revenue", "miles"),
        ),
    )


def tip_rate_distribution(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return a histogram of tips as a percentage of the base fare for each payment method."""
    star = StarSchema(spark, folder, period)
    band_index = f"100 * {cents('propina_usd')} DIV ({TIP_BAND_PERCENT} * {cents('tarifa_base_usd')})"
    band_counts = (
        star.facts.filter("tarifa_base_usd > 0 AND propina_usd >= 0")
        .groupBy(
            PAYMENT.key,
            *named(
                band=f"CAST(least({band_index} * {TIP_BAND_PERCENT}, {MAX_TIP_BAND}) AS INT)"
            ),
        )
        .agg(*named(trips="count(*)"))
    )
    total_trips = "sum(trips) OVER (PARTITION BY payment_type)"
    cumulative_trips = "sum(trips) OVER (PARTITION BY payment_type ORDER BY band)"
    return star.label(band_counts, {PAYMENT: ["payment_type"]}).select(
        "payment_type",
        "band",
        "trips",
        *named(
            trip_share=ratio("trips", total_trips),
            cumulative_share=ratio(cumulative_trips, total_trips),
        ),
    )


def monthly_revenue_components(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Break down each pickup month's revenue into its six charges and an unexplained residual.

    Facts are pre-aggregated per minute before the calendar join, so raw rows are not shuffled at any calendar size.
    """
    amounts = {
        **{charge: charge for charge in CHARGE_COLUMNS},
        "unexplained": f"revenue - ({' + '.join(CHARGE_COLUMNS)})",
    }
    components = inline_records(
        {"component": f"'{name}'", "amount": as_money(amount)}
        for name, amount in amounts.items()
    )
    star = StarSchema(spark, folder, period)
    sums = named(**{name: money_sum(name) for name in ("revenue", *CHARGE_COLUMNS)})
    minute_totals = (
        star.facts.withColumnRenamed("monto_total_usd", "revenue")
        .groupBy(PICKUP_TIME.key)
        .agg(*sums)
    )
    return (
        star.label(minute_totals, {PICKUP_TIME: ["anio_mes"]})
        .groupBy("anio_mes")
        .agg(*sums)
        .selectExpr("anio_mes", "revenue", components)
        .select(
            "anio_mes",
            "component",
            "amount",
            *named(revenue_share=ratio("amount", "revenue")),
        )
    )


def vendor_payment_rate_cube(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Build a cube of totals by month, vendor, payment method and rate. Null marks a rolled-up dimension.

    Facts are pre-aggregated by key and then to the cube's finest grain, so only those rows expand to the 16 grouping sets.
    """
    labels = {
        PICKUP_TIME: ["anio_mes"],
        VENDOR: ["vendor_id"],
        PAYMENT: ["payment_type"],
        RATE: ["rate_code_id"],
    }
    cube_columns = [name for (name,) in labels.values()]
    star = StarSchema(spark, folder, period)
    key_totals = star.facts.groupBy(*(role.key for role in labels)).agg(
        *named(
            **TRIPS_AND_REVENUE,
            tips="sum(propina_usd)",
            passengers="sum(pasajeros_cantidad)",
        )
    )
    sums = named(
        **SUMMED_TRIPS_AND_REVENUE, tips=money_sum("tips"), passengers="sum(passengers)"
    )
    return (
        star.label(key_totals, labels)
        .groupBy(*cube_columns)
        .agg(*sums)
        .cube(*cube_columns)
        .agg(*sums)
    )
