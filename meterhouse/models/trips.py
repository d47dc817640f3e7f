"""Trip-level prediction models. Each trains on pickups before a cutoff date and predicts from that date onward."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import flag, named
from meterhouse.model import DROPOFF_ZONE, PAYMENT, PICKUP_TIME, PICKUP_ZONE
from meterhouse.models.tariffs import MAX_TRIP_MINUTES, IS_TYPICAL_TRIP
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.quantiles import percentiles_of_counts
from meterhouse.sources.scratch import materialize
from meterhouse.star import StarSchema

FIRST_PREDICTED_DAY = date(2018, 12, 15)
IS_TYPICAL_TIP = (
    "tarifa_base_usd > 0 AND tarifa_base_usd <= 200 AND propina_usd BETWEEN 0 AND 200"
)
MIN_TIPS_PER_GROUP = 200

_LOG_MILES = "ln(1 + least(greatest(distancia_millas, 0), 100))"


def _build_trip_features(star: StarSchema, first_predicted_day: date) -> DataFrame:
    """Build time, location and distance features and a ``training`` flag for trips with a known pickup time."""
    time_columns = [
        f"fecha_completa < {wall_time(first_predicted_day)} AS training",
        "es_fin_semana * 24 + hora AS time_slot",
    ]
    zone_columns = {
        PICKUP_ZONE: ["distrito AS pickup_borough", "location_id AS pickup_zone"],
        DROPOFF_ZONE: ["distrito AS dropoff_borough"],
    }
    trips_df = star.label(
        star.trips({PICKUP_TIME: time_columns}), zone_columns, keep_unknown=True
    )
    return trips_df.selectExpr("*", f"{_LOG_MILES} AS log_miles")


def _fit_and_predict(
    trips_df: DataFrame,
    categories: Sequence[str],
    hash_size: int,
    regression: Estimator,
    prediction: Column,
) -> DataFrame:
    """Fit ``label`` on the training rows and return the remaining rows with a ``predicted`` column.

    Training rows are aggregated into one weighted row per combination of categories and distance bucket.
    ``regParam`` is divided by the number of training trips, so regularization weakens as the data grows.
    Feature hashing needs no pass over the data and handles categories not seen in training.
    """
    class_keys = (
        ["label AS class"] if isinstance(regression, LogisticRegression) else []
    )
    # Round to multiples of 1/1024 so equal means match exactly. Otherwise the solver would fit floating-point noise.
    mean_log_miles_sql = "rint(avg(log_miles) * 1024) / 1024"
    training_df = materialize(
        trips_df.filter("training")
        .groupBy(
            *categories,
            *map(F.expr, ["floor(log_miles * 3) AS distance_band", *class_keys]),
        )
        .agg(
            *named(weight="count(*)", log_miles=mean_log_miles_sql, label="avg(label)")
        )
    )
    holdout_df = trips_df.filter("NOT training")
    training_count = training_df.selectExpr("sum(weight)").first()[0]
    if not training_count and holdout_df.isEmpty():
        return holdout_df.selectExpr("*", "0D AS predicted")
    if not training_count:
        raise ValueError(
            "there are no trips to learn from before the first predicted day"
        )
    stages = [
        FeatureHasher(
            inputCols=categories,
            categoricalCols=categories,
            outputCol="hashed",
            numFeatures=hash_size,
        ),
        VectorAssembler(inputCols=["log_miles", "hashed"], outputCol="features"),
        regression.setWeightCol("weight").setRegParam(
            regression.getRegParam() / training_count
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(training_df)
        .transform(holdout_df)
        .withColumn("predicted", prediction)
    )


def predict_trip_duration(
    spark: SparkSession, folder: str, first_predicted_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return actual and predicted durations in minutes for trips from ``first_predicted_day`` onward.

    Uses ridge regression on log duration, so the hour and locations have a multiplicative effect
    on the distance-based travel time.
    """
    trips_df = _build_trip_features(
        StarSchema(spark, folder), first_predicted_day
    ).filter(IS_TYPICAL_TRIP)
    return _fit_and_predict(
        trips_df.selectExpr("*", "ln(duracion_minutos) AS label"),
        categories=["time_slot", "pickup_borough", "dropoff_borough"],
        hash_size=2**9,
        regression=LinearRegression(regParam=1, solver="normal"),
        prediction=F.expr(f"least(exp(prediction), {MAX_TRIP_MINUTES})"),
    ).selectExpr("viaje_id", "duracion_minutos", "predicted AS predicted_minutes")


def predict_electronic_payment(
    spark: SparkSession, folder: str, first_predicted_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return each holdout trip's electronic payment flag and its probability predicted by logistic regression."""
    star = StarSchema(spark, folder)
    return _fit_and_predict(
        star.label(
            _build_trip_features(star, first_predicted_day),
            {PAYMENT: [f"{flag('es_electronico = 1')} AS label"]},
        ),
        categories=["time_slot", "pickup_borough", "pickup_zone"],
        hash_size=2**12,
        regression=LogisticRegression(
            regParam=10, standardization=False, family="binomial", maxIter=30, tol=1e-5
        ),
        prediction=vector_to_array("probability")[1],
    ).selectExpr("viaje_id", "label AS electronic", "predicted AS probability")


def predict_tip_amount(
    spark: SparkSession, folder: str, first_predicted_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return actual and predicted tips for electronically paid trips from ``first_predicted_day`` onward.

    Riders tip a percentage of the fare, and the median tip rate minimizes absolute error. It is computed
    per pickup borough and fare bucket; small or unseen groups fall back to the global median.
    """
    star = StarSchema(spark, folder)
    trips_df = (
        star.label(
            _build_trip_features(star, first_predicted_day),
            {PAYMENT: ["es_electronico"]},
        )
        .filter(f"es_electronico = 1 AND {IS_TYPICAL_TIP}")
        .selectExpr(
            "*", "xxhash64(pickup_borough, floor(log2(tarifa_base_usd))) AS peers"
        )
    )
    tip_per_mille_sql = (
        "floor(1000 * CAST(propina_usd AS DOUBLE) / tarifa_base_usd + 0.5)"
    )
    counts_df = (
        trips_df.filter("training")
        .groupBy("peers", *named(per_mille=tip_per_mille_sql))
        .count()
    )
    counts_with_global_df = counts_df.selectExpr(
        "explode(array(peers, NULL)) AS peers", "per_mille", "count"
    )
    medians_df = materialize(
        percentiles_of_counts(
            counts_with_global_df, ["peers"], "per_mille", {"usual": 50}
        )
    )
    global_median = medians_df.filter("peers IS NULL").select("usual").scalar()
    return (
        trips_df.filter("NOT training")
        .join(
            broadcast_if_small(medians_df.filter(f"n >= {MIN_TIPS_PER_GROUP}")),
            "peers",
            "left",
        )
        .withColumn("usual", F.coalesce("usual", global_median, F.lit(0)))
        .selectExpr(
            "viaje_id",
            "propina_usd",
            "tarifa_base_usd * (usual / 1000D) AS predicted_tip",
        )
    )
