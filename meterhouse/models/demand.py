"""Zone demand models: week-ahead pickup forecasts and clustering by hourly demand profile."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import MINUTES_PER_HOUR, first_minute_of, period_number
from meterhouse.functions.columns import named, union_all
from meterhouse.model import PICKUP_TIME, PICKUP_ZONE
from meterhouse.sources.scratch import materialize, persisted
from meterhouse.star import StarSchema

FIRST_FORECAST_DAY = date(2018, 12, 25)
HOURS_PER_WEEK = 168

# (window partition keys, prior weight), from coarse to fine. The prior weight is the number of
# expected pickups at which the zone's own history has the same weight as the previous level's forecast.
_SMOOTHING_LEVELS = (
    ("location_id", 0),
    ("location_id, slot % 24", 4),
    ("location_id, slot % 24, is_weekend", 10),
    ("location_id, slot", 25),
)

MIN_PICKUPS_PER_PROFILE = 20
_PROFILE_PARTITIONS = 4
_CLUSTERING_ATTEMPTS = 20


def forecast_zone_demand(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return hourly forecast and actual pickups per zone for the week from ``start_date``, trained on earlier data.

    The citywide weekly pattern is scaled to each zone and then to the zone's hours, shrinking toward
    the coarser estimate where pickups are sparse. High-volume zones therefore follow their own
    history, while low-volume zones stay close to the citywide pattern.
    """
    start_hour = first_minute_of(start_date) // MINUTES_PER_HOUR
    hours_ahead_sql = f"{period_number('fecha_completa', MINUTES_PER_HOUR)} - {start_hour} AS hours_ahead"
    slot_counts_df = materialize(
        StarSchema(spark, folder)
        .trips({PICKUP_TIME: [hours_ahead_sql], PICKUP_ZONE: ["location_id"]})
        .filter(f"hours_ahead < {HOURS_PER_WEEK}")
        .groupBy("location_id", *named(slot=f"pmod(hours_ahead, {HOURS_PER_WEEK})"))
        .agg(
            *named(
                seen="count_if(hours_ahead < 0)",
                actual="count_if(hours_ahead >= 0)",
                earliest="min(hours_ahead)",
            )
        )
    )
    history_days = slot_counts_df.selectExpr(
        "coalesce(-floor(min(earliest) / 24), 0)"
    ).first()[0]
    zones_df = slot_counts_df.select("location_id").distinct()
    all_slots_df = zones_df.selectExpr(
        "*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS slot"
    )
    history_weeks_sql = f"({history_days} + slot DIV 24) DIV 7"
    forecast_df = (
        union_all([slot_counts_df, all_slots_df])
        .groupBy("location_id", "slot")
        .agg(*named(seen="coalesce(sum(seen), 0)", actual="coalesce(sum(actual), 0)"))
        .select(
            "*",
            *named(
                is_weekend=f"({start_date.weekday()} + slot DIV 24) % 7 >= 5",
                forecast=f"""coalesce(try_divide(sum(seen) OVER (PARTITION BY slot), {history_weeks_sql}),
                                      try_divide(sum(seen) OVER (PARTITION BY slot % 24), {history_days}))""",
            ),
        )
    )
    for partition_keys, prior_weight in _SMOOTHING_LEVELS:
        observed_sql = (
            f"{prior_weight} + sum(seen) OVER (PARTITION BY {partition_keys})"
        )
        expected_sql = f"{prior_weight} + sum(forecast * ({history_weeks_sql})) OVER (PARTITION BY {partition_keys})"
        forecast_df = forecast_df.selectExpr(
            "* EXCEPT (forecast)",
            f"forecast * try_divide({observed_sql}, {expected_sql}) AS forecast",
        )
    return (
        forecast_df.selectExpr(
            "*", "sum(seen) OVER (PARTITION BY location_id) AS history"
        )
        .filter("history > 0")
        .selectExpr(
            "location_id",
            f"TIMESTAMP_NTZ '{start_date}' + CAST(slot AS INTERVAL HOUR) AS hour_start",
            "actual AS actual_trips",
            "forecast AS forecast_trips",
        )
    )


def cluster_zones_by_demand(
    spark: SparkSession, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by k-means on their 24 hourly pickup shares, with each zone's distance to its centroid."""
    hourly_shares_sql = f"array({', '.join(f'sum(IF(hora = {hour}, count, 0)) / sum(count)' for hour in range(24))})"
    profiles_df = materialize(
        StarSchema(spark, folder)
        .trips({PICKUP_TIME: ["hora"], PICKUP_ZONE: ["location_id"]})
        .groupBy("location_id", "hora")
        .count()
        .groupBy("location_id")
        .agg(*named(trips="sum(count)", profile=hourly_shares_sql))
        .filter(f"trips >= {MIN_PICKUPS_PER_PROFILE}")
    )
    clustered_df = _k_means(
        profiles_df, min(num_clusters, profiles_df.select("profile").distinct().count())
    )
    return (
        clustered_df.selectExpr(
            "location_id", "trips", "cluster_id", "posexplode(profile) AS (hora, share)"
        )
        .selectExpr(
            "*", "share - avg(share) OVER (PARTITION BY cluster_id, hora) AS offset"
        )
        .groupBy("location_id", "trips", "cluster_id")
        .agg(*named(distance="sqrt(sum(offset * offset))"))
    )


def _k_means(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``. Fixed partitioning and sort order make seeded initialization independent of input layout."""
    if num_clusters < 2:
        return profiles_df.selectExpr("*", "0 AS cluster_id")
    profiles_df = profiles_df.withColumn("features", array_to_vector("profile"))
    training_df = profiles_df.repartition(
        _PROFILE_PARTITIONS, "location_id"
    ).sortWithinPartitions("location_id")
    with persisted(training_df):
        for seed in range(_CLUSTERING_ATTEMPTS):
            model = KMeans(
                predictionCol="cluster_id",
                k=num_clusters,
                seed=seed,
                maxIter=500,
                tol=1e-9,
            ).fit(training_df)
            if all(model.summary.clusterSizes):
                return model.transform(profiles_df)
    raise RuntimeError(f"every start left one of the {num_clusters} clusters empty")
