"""Approximate aggregates and sampling for exploring large fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.analytics.routes import route_totals
from meterhouse.functions.clock import Period
from meterhouse.functions.columns import named, inline_records, union_all
from meterhouse.model import PICKUP_TIME, PICKUP_ZONE
from meterhouse.operators.joins import join_groups
from meterhouse.operators.numbering import number_rows
from meterhouse.sources.scratch import materialize, rebalance, row_count_upper_bound
from meterhouse.star import PICKUP_DATE, ROUTE_IDS, ROUTE_KEYS, StarSchema

QUANTILE_MEASURES = ("distancia_millas", "duracion_minutos", "monto_total_usd")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 2000

ROUTE_SKETCH_BITS = 14

# The sampling key is a signed 64-bit hash, collision-free for 64-bit ids. Its top 8 bits are the bucket id.
_SAMPLE_BUCKET_SHIFT = 56


def approx_measure_quantiles(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Estimate monthly quantiles of distance, duration and total amount, with a rank error of at most 0.05%.

    Unlike means, quantiles reveal a bad load while remaining robust to a few outliers.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantile_exprs = {
        name: f"percentile_approx(CAST({name} AS DOUBLE), array({probabilities}), {QUANTILE_ACCURACY})"
        for name in QUANTILE_MEASURES
    }
    measure_records = (
        {
            "measure": f"'{name}'",
            "trips": "trips",
            **{label: f"{name}[{i}]" for i, label in enumerate(QUANTILES)},
        }
        for name in QUANTILE_MEASURES
    )
    return (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: ["anio_mes"]})
        .groupBy("anio_mes")
        .agg(*named(trips="count(*)", **quantile_exprs))
        .selectExpr("anio_mes", inline_records(measure_records))
    )


def approx_distinct_routes(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall, with a standard error of 0.8%.

    One theta sketch is built per day. Monthly and overall counts union these sketches to avoid extra scans.
    """
    period_labels = (
        "array(CAST(pickup_date AS STRING), date_format(pickup_date, 'yyyy-MM'), 'all')"
    )
    sketch = f"theta_sketch_agg(xxhash64({', '.join(ROUTE_KEYS)}), {ROUTE_SKETCH_BITS})"
    return (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: [PICKUP_DATE]})
        .groupBy("pickup_date")
        .agg(*named(trips="count(*)", sketch=sketch))
        .selectExpr("*", f"explode({period_labels}) AS period_label")
        .groupBy("period_label")
        .agg(
            *named(
                trips="sum(trips)",
                routes=f"theta_sketch_estimate(theta_union_agg(sketch, {ROUTE_SKETCH_BITS}))",
            )
        )
    )


def approx_frequent_routes(
    spark: SparkSession,
    folder: str,
    support_denominator: int = 500,
    period: Period | None = None,
) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of all trips.

    The zone dimension bounds route cardinality, so map-side aggregation is cheaper than a
    frequent-items sketch and gives exact counts.
    """
    routes = route_totals(StarSchema(spark, folder, period)).selectExpr(
        *ROUTE_IDS, "trips AS estimated_trips"
    )
    total_trips = routes.selectExpr("sum(estimated_trips)").scalar()
    return routes.filter(
        F.expr(f"estimated_trips * {support_denominator}") >= total_trips
    )


def stratified_trip_sample(
    spark: SparkSession,
    folder: str,
    downsample_factor: int = 100,
    seed: int = 0,
    period: Period | None = None,
) -> DataFrame:
    """Draw a reproducible random sample of exactly ceil(n / ``downsample_factor``) of each pickup zone's n trips.

    The rows with the lowest id hashes are selected. Row counts per hash bucket identify the cutoff bucket
    where a zone reaches its quota. Lower buckets are included in full, so only the cutoff bucket needs ranking.
    """
    zone_key = PICKUP_ZONE.key
    hashed_trips = (
        StarSchema(spark, folder, period)
        .facts.selectExpr(
            "viaje_id",
            zone_key,
            "monto_total_usd",
            f"xxhash64({seed}L, viaje_id) AS ticket",
        )
        .selectExpr("*", f"shiftright(ticket, {_SAMPLE_BUCKET_SHIFT}) AS lot")
    )
    cutoffs = (
        hashed_trips.groupBy(zone_key, "lot")
        .count()
        .select(
            zone_key,
            *named(
                last_lot="lot",
                stratum_trips=f"sum(count) OVER (PARTITION BY {zone_key})",
                through_lot=f"sum(count) OVER (PARTITION BY {zone_key} ORDER BY lot)",
                in_lot="count",
            ),
        )
        .select(
            "*",
            *named(
                quota=f"(stratum_trips + {downsample_factor - 1}) DIV {downsample_factor}",
                before_lot="through_lot - in_lot",
            ),
        )
        .filter("before_lot < quota AND quota <= through_lot")
    )
    candidates = materialize(
        rebalance(
            join_groups(hashed_trips, cutoffs, [zone_key], "viaje_id").filter(
                "lot <= last_lot"
            )
        )
    )
    cutoff_rows = number_rows(
        candidates.filter("lot = last_lot"),
        "place",
        ["ticket"],
        [zone_key],
        row_count_upper_bound(candidates),
    )
    return union_all(
        [
            candidates.filter("lot < last_lot"),
            cutoff_rows.filter("before_lot + place <= quota"),
        ]
    ).selectExpr(
        "viaje_id",
        zone_key,
        "monto_total_usd",
        "stratum_trips",
        "stratum_trips / quota AS weight",
    )
