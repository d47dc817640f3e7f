"""Peer-group anomaly scoring of trips, for reviewing meter faults and fraud."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named, inline_records
from meterhouse.model import (
    CHARGE_COLUMNS,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
)
from meterhouse.models.tariffs import MAX_TRIP_MINUTES, fit_tariffs
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.quantiles import percentiles_of_counts
from meterhouse.sources.scratch import materialize
from meterhouse.star import StarSchema

MIN_PEER_GROUP_SIZE = 30
REVIEW_THRESHOLD = 8
TYPICAL_MINUTES_PER_MILE = 4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_OUTPUT_COLUMNS = (
    "viaje_id",
    "distancia_millas",
    "duracion_minutos",
    "tarifa_base_usd",
    "monto_total_usd",
)
_EXTRA_CHARGE_COLUMNS = (
    "recargo_usd",
    "impuesto_mta_usd",
    "peaje_usd",
    "mejora_recargo_usd",
)


def _sum_charges_sql(*charges: str) -> str:
    return (
        "("
        + " + ".join(f"coalesce(CAST({charge} AS DOUBLE), 0)" for charge in charges)
        + ")"
    )


@dataclass(frozen=True)
class AnomalySignal:
    """One component of the anomaly score: a SQL expression, its peer-group columns and a lower bound on its spread."""

    name: str
    value: str
    peers: str
    least_spread: float


# asinh is a log-like transform that also handles zero and negative values.
ANOMALY_SIGNALS = (
    AnomalySignal(
        "fare", "asinh(tarifa_base_usd) - asinh(tariff_fare)", "rate_code_id", 0.12
    ),
    AnomalySignal(
        "duration",
        "asinh(duracion_minutos) - asinh(usual_minutes)",
        "pickup_borough, hora",
        0.25,
    ),
    AnomalySignal(
        "distance", "asinh(distancia_millas)", "pickup_borough, dropoff_borough", 0.4
    ),
    AnomalySignal(
        "tip",
        f"asinh({_sum_charges_sql('propina_usd')} / greatest(abs(tarifa_base_usd), 1))",
        "rate_code_id",
        0.15,
    ),
    AnomalySignal(
        "extras",
        f"asinh({_sum_charges_sql(*_EXTRA_CHARGE_COLUMNS)})",
        "rate_code_id",
        0.6,
    ),
    AnomalySignal(
        "total",
        f"asinh(monto_total_usd - {_sum_charges_sql(*CHARGE_COLUMNS)})",
        "rate_code_id",
        0.4,
    ),
)


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's ``anomaly_score``, its largest component (``main_signal``) and a ``needs_review`` flag.

    Each signal becomes a robust z-score within the trip's peer group, using the median and IQR so that
    the outliers being detected don't skew the baseline. The score is the L2 norm of those z-scores.
    """
    trips_df = _with_expected_values(StarSchema(spark, folder)).selectExpr(
        *_OUTPUT_COLUMNS,
        *(f"{signal.value} AS {signal.name}" for signal in ANOMALY_SIGNALS),
        *(
            f"xxhash64({signal.peers}) AS {signal.name}_peers"
            for signal in ANOMALY_SIGNALS
        ),
    )
    peer_stats_df = materialize(_peer_group_stats(trips_df))
    for signal in ANOMALY_SIGNALS:
        peer_key = f"{signal.name}_peers"
        signal_stats_df = peer_stats_df.filter(f"signal = '{signal.name}'").selectExpr(
            f"peers AS {peer_key}", "median", "spread"
        )
        z_score_sql = f"abs({signal.name} - median) / greatest(spread, {signal.least_spread}D) AS {signal.name}"
        trips_df = trips_df.join(broadcast_if_small(signal_stats_df), peer_key, "left")
        trips_df = trips_df.selectExpr(
            f"* EXCEPT ({signal.name}, median, spread)", z_score_sql
        )

    score_sql = f"sqrt({' + '.join(f'{signal.name} * {signal.name}' for signal in ANOMALY_SIGNALS)})"
    signal_structs_sql = ", ".join(
        f"struct({signal.name} AS size, '{signal.name}' AS name)"
        for signal in ANOMALY_SIGNALS
    )
    return trips_df.select(
        *_OUTPUT_COLUMNS,
        *named(
            anomaly_score=score_sql,
            main_signal=f"greatest({signal_structs_sql}).name",
            needs_review=f"{score_sql} >= {REVIEW_THRESHOLD}",
        ),
    )


def _with_expected_values(star: StarSchema) -> DataFrame:
    """Return all trips with their peer-group attributes and the expected fare and duration for their distance.

    A rate with too few trips to fit a tariff falls back to the most common rate's tariff. A meter left
    running may or may not have been billed, so neither case is treated as a fare anomaly.
    """
    dimension_columns = {
        PICKUP_TIME: ["hora"],
        PICKUP_ZONE: ["distrito AS pickup_borough"],
        DROPOFF_ZONE: ["distrito AS dropoff_borough"],
        RATE: ["rate_code_id"],
    }
    tariffs_df = materialize(fit_tariffs(star.facts).filter("base_usd IS NOT NULL"))
    fallback_tariff = tariffs_df.orderBy(
        ["trips", RATE.key], ascending=[False, True]
    ).first()
    base, per_mile, per_minute = (
        f"coalesce({column}, {fallback_tariff[column] if fallback_tariff else 0}D)"
        for column in ("base_usd", "per_mile_usd", "per_minute_usd")
    )
    metered_fare_sql, distance_fare_sql = (
        f"({base} + {per_mile} * distancia_millas + {per_minute} * {minutes})"
        for minutes in ("duracion_minutos", "usual_minutes")
    )
    unbilled_time_sql = f"""duracion_minutos > {MAX_TRIP_MINUTES}
                            AND abs(tarifa_base_usd - {distance_fare_sql}) < abs(tarifa_base_usd - {metered_fare_sql})"""
    return (
        star.trips(dimension_columns, keep_unknown=True)
        .join(broadcast_if_small(tariffs_df), RATE.key, "left")
        .select(
            "*", *named(usual_minutes=f"{TYPICAL_MINUTES_PER_MILE}D * distancia_millas")
        )
        .select(
            "*",
            *named(
                tariff_fare=f"IF({unbilled_time_sql}, {distance_fare_sql}, {metered_fare_sql})"
            ),
        )
    )


def _peer_group_stats(trips_df: DataFrame) -> DataFrame:
    """Compute each signal's ``median`` and ``spread`` per peer group. Small groups fall back to global statistics."""
    signal_records = (
        {
            "signal": f"'{signal.name}'",
            "peers": f"{signal.name}_peers",
            "step": f"floor({signal.name} * 100 + 0.5D)",
        }
        for signal in ANOMALY_SIGNALS
    )
    counts_df = (
        trips_df.selectExpr(inline_records(signal_records))
        .groupBy("signal", "peers", "step")
        .count()
    )
    counts_with_global_df = counts_df.selectExpr(
        "signal", "explode(array(peers, NULL)) AS peers", "step", "count"
    )
    stats_sql = (
        f"struct(median / 100 AS median, (q3 - q1) / 100 / {_NORMAL_IQR}D AS spread)"
    )
    global_stats_sql = (
        f"max(IF(peers IS NULL, {stats_sql}, NULL)) OVER (PARTITION BY signal)"
    )
    return (
        percentiles_of_counts(
            counts_with_global_df,
            ["signal", "peers"],
            "step",
            {"q1": 25, "median": 50, "q3": 75},
        )
        .selectExpr(
            "signal",
            "peers",
            f"IF(n >= {MIN_PEER_GROUP_SIZE}, {stats_sql}, {global_stats_sql}) AS norm",
        )
        .select("signal", "peers", "norm.*")
    )
