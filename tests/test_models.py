"""Test models against exact solutions and against simple baselines on held-out trips."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from meterhouse.models.anomalies import trip_anomaly_scores
from meterhouse.models.demand import cluster_zones_by_demand, forecast_zone_demand
from meterhouse.models.tariffs import fare_model_by_rate
from meterhouse.models.trips import (
    predict_electronic_payment,
    predict_tip_amount,
    predict_trip_duration,
)
from tests.support import (
    FIRST_DAY,
    LAST_DAY,
    query_duckdb,
    fact,
    collect_map,
    collect_records,
    settings,
)

DATED_FACTS = "fact_trips JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id"
FACTS_WITH_ZONES = (
    f"{DATED_FACTS} JOIN dim_ubicacion ON ubicacion_id = ubicacion_recogida_id"
)
IS_TYPICAL_TRIP = "distancia_millas > 0 AND distancia_millas <= 100 AND duracion_minutos BETWEEN 1 AND 180"
IS_TYPICAL_ELECTRONIC_TIP = "es_electronico = 1 AND tarifa_base_usd > 0 AND tarifa_base_usd <= 200 AND propina_usd BETWEEN 0 AND 200"

PREDICTIONS = {
    "predicted_minutes": predict_trip_duration,
    "predicted_tip": predict_tip_amount,
    "probability": predict_electronic_payment,
}


@pytest.fixture(params=["sample_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def held_out(spark, folder, prediction_col, label_expr, from_clause):
    """Return the training labels, holdout labels and holdout predictions for a time-based split."""
    query = f"SELECT viaje_id, {label_expr}::DOUBLE AS y, fecha_completa < '2018-12-15' AS training FROM {from_clause}"
    trips = query_duckdb(folder, query).to_pandas().set_index("viaje_id")
    predicted = collect_map(
        PREDICTIONS[prediction_col](spark, folder), "viaje_id", prediction_col
    )
    holdout = trips[~trips.training]
    assert set(predicted) == set(holdout.index)
    y_pred = np.array([predicted[viaje_id] for viaje_id in holdout.index])
    assert np.isfinite(y_pred).all() and (y_pred >= 0).all()
    return trips[trips.training].y.to_numpy(), holdout.y.to_numpy(), y_pred


def relative_mae(y_train, y_true, y_pred):
    return np.abs(y_true - y_pred).mean() / np.abs(y_true - np.median(y_train)).mean()


def test_duration_model_beats_median_baseline(spark, folder):
    results = held_out(
        spark,
        folder,
        "predicted_minutes",
        "duracion_minutos",
        f"{DATED_FACTS} WHERE {IS_TYPICAL_TRIP}",
    )
    assert relative_mae(*results) <= 0.65


def test_tip_model_beats_median_baseline(spark, folder):
    from_clause = (
        f"{DATED_FACTS} JOIN dim_pago USING (pago_id) WHERE {IS_TYPICAL_ELECTRONIC_TIP}"
    )
    assert (
        relative_mae(
            *held_out(spark, folder, "predicted_tip", "propina_usd", from_clause)
        )
        <= 0.75
    )


def test_payment_model_meets_auc_and_calibration_thresholds(spark, folder):
    from_clause = f"{DATED_FACTS} JOIN dim_pago USING (pago_id)"
    _, y_true, y_prob = held_out(
        spark, folder, "probability", "(es_electronico = 1)", from_clause
    )
    negatives = np.sort(y_prob[y_true == 0])
    mean_rank = (
        sum(
            np.searchsorted(negatives, y_prob[y_true == 1], side).mean()
            for side in ("left", "right")
        )
        / 2
    )
    assert mean_rank / len(negatives) >= 0.58
    assert y_prob.max() <= 1 and abs(y_prob.mean() - y_true.mean()) <= 0.06


@pytest.mark.parametrize("prediction", PREDICTIONS)
def test_holdout_outliers_are_scored_without_label_leakage(
    spark, make_warehouse, prediction
):
    train_rows = [
        fact(n, distancia_millas=n, duracion_minutos=3 * n, pago_id=101 + n % 2)
        for n in range(1, 30)
    ]
    label_cols = {
        "predicted_minutes": "duracion_minutos",
        "predicted_tip": "propina_usd",
        "probability": "pago_id",
    }

    def predict_with_label(label):
        holdout_row = fact(
            50,
            "2019-03-10 02:30",
            9,
            3,
            distancia_millas=100,
            **{label_cols[prediction]: label},
        )
        warehouse = make_warehouse(fact_trips=[*train_rows, holdout_row])
        return collect_map(
            PREDICTIONS[prediction](spark, warehouse.folder, LAST_DAY),
            "viaje_id",
            prediction,
        )

    baseline = predict_with_label(101)
    assert list(baseline) == [50] and 0 <= baseline[50] <= 180
    assert predict_with_label(102) == pytest.approx(baseline)


def test_models_learn_simple_patterns_and_generalize_to_next_day(spark, make_warehouse):
    """Trips from zone 1 take twice as long as those from zone 2, and 90% are paid by card, versus 10%."""

    def make_fact(n, day):
        origin, fare = 1 + n % 2, 10 + n % 7
        paid_by_card = (n // 2 % 10 > 0) == (origin == 1)
        labels = {
            "duracion_minutos": 40 // origin,
            "pago_id": 101 if paid_by_card else 102,
            "propina_usd": fare / 5,
        }
        return fact(n, f"{day} 10:00", origin, tarifa_base_usd=fare, **labels)

    rows = [make_fact(n, FIRST_DAY if n < 2000 else LAST_DAY) for n in range(2040)]
    folder = make_warehouse(fact_trips=rows).folder
    minutes, tips, probs = (
        collect_map(job(spark, folder, LAST_DAY), "viaje_id", col)
        for col, job in PREDICTIONS.items()
    )

    holdout = {row["viaje_id"]: row for row in rows[2000:]}
    assert minutes == pytest.approx(
        {n: row["duracion_minutos"] for n, row in holdout.items()}, rel=0.01
    )
    assert tips == pytest.approx(
        {n: row["propina_usd"] for n, row in holdout.items() if row["pago_id"] == 101}
    )
    assert probs == pytest.approx({n: 0.1 if n % 2 else 0.9 for n in holdout}, abs=0.02)


def test_prediction_without_training_data_raises(spark, make_warehouse):
    with pytest.raises(ValueError, match="no trips to learn from"):
        predict_trip_duration(
            spark, make_warehouse(fact_trips=[fact(1)]).folder, FIRST_DAY
        )


def test_fare_model_matches_least_squares_fit(spark, folder):
    query = f"""
        SELECT rate_code_id, distancia_millas::DOUBLE AS x, duracion_minutos AS z, tarifa_base_usd::DOUBLE AS y
        FROM fact_trips JOIN dim_tarifa USING (tarifa_id) WHERE {IS_TYPICAL_TRIP} AND y > 0 AND y <= 500"""
    expected = {}
    for rate, trips in query_duckdb(folder, query).to_pandas().groupby("rate_code_id"):
        if len(trips) >= 30:
            design_matrix = np.column_stack([np.ones(len(trips)), trips.x, trips.z])
            coefficients = np.linalg.lstsq(design_matrix, trips.y)[0]
            rmse = np.sqrt(np.mean((design_matrix @ coefficients - trips.y) ** 2))
            expected[rate] = pytest.approx((len(trips), *coefficients, rmse), abs=1e-6)
    assert {
        row[0]: tuple(row)[1:] for row in fare_model_by_rate(spark, folder).collect()
    } == expected


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        (lambda n: 3 * n + 1, (None,) * 4),
        (lambda n: 7, (None,) * 4),
        (lambda n: n * n % 17 + 1, (2.5, 2, 0.25, 0)),
    ],
    ids=["collinear", "constant", "exact"],
)
def test_fare_model_requires_non_collinear_features(
    spark, make_warehouse, minutes, expected
):
    features = [(n / 10, minutes(n)) for n in range(1, 31)]
    rows = [
        fact(
            n,
            distancia_millas=miles,
            duracion_minutos=time,
            tarifa_base_usd=f"{2.5 + 2 * miles + time / 4:.2f}",
        )
        for n, (miles, time) in enumerate(features)
    ]
    assert tuple(
        fare_model_by_rate(spark, make_warehouse(fact_trips=rows).folder).first()
    ) == (1, 30, *expected)


def test_forecast_matches_or_beats_seasonal_mean_baseline(spark, folder):
    start = datetime(2018, 12, 25)
    query = f"SELECT location_id, date_trunc('hour', fecha_completa) FROM {FACTS_WITH_ZONES}"
    pickups = Counter(
        tuple(row.values()) for row in query_duckdb(folder, query).to_pylist()
    )
    history = Counter(
        (zone, hour.weekday(), hour.hour)
        for zone, hour in pickups.elements()
        if hour < start
    )
    history_days = (start.date() - min(hour for _, hour in pickups).date()).days
    weekdays = Counter(
        (start - timedelta(days=n + 1)).weekday() for n in range(history_days)
    )
    grid = sorted(
        {
            (zone, start + timedelta(hours=n))
            for zone in {key[0] for key in history}
            for n in range(168)
        }
    )

    rows = collect_records(
        forecast_zone_demand(spark, folder), "location_id", "hour_start"
    )

    assert [
        (row["location_id"], row["hour_start"], row["actual_trips"]) for row in rows
    ] == [(*key, pickups[key]) for key in grid]
    actual, forecast = (
        np.array([row[name] for row in rows])
        for name in ("actual_trips", "forecast_trips")
    )
    baseline = np.array(
        [
            history[zone, hour.weekday(), hour.hour] / weekdays[hour.weekday()]
            for zone, hour in grid
        ]
    )
    assert (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= np.linalg.norm(baseline - actual)


def test_forecast_handles_short_history_and_ignores_future_data(spark, make_warehouse):
    def run_forecast(*future_rows):
        warehouse = make_warehouse(
            fact_trips=[fact(1), fact(2, origin=2), *future_rows]
        )
        rows = collect_records(
            forecast_zone_demand(spark, warehouse.folder, date(2019, 3, 10)),
            "location_id",
            "hour_start",
        )
        return [row["forecast_trips"] for row in rows]

    baseline = run_forecast()
    assert baseline == pytest.approx(
        [float(hour % 24 == 10) for hour in range(2 * 168)]
    )
    assert (
        run_forecast(fact(3, "2019-03-10 02:30"), fact(4, "2019-03-10 10:00", origin=3))
        == baseline
    )


def test_clustering_assigns_zones_to_nearest_centroid(spark, folder):
    pickups = query_duckdb(
        folder, f"SELECT location_id, hora FROM {FACTS_WITH_ZONES}"
    ).to_pandas()
    counts = pickups.value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    rows = collect_records(cluster_zones_by_demand(spark, folder), "location_id")

    assert [(row["location_id"], row["trips"]) for row in rows] == list(
        counts.sum(axis=1).items()
    )
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assert [row["distance"] for row in rows] == pytest.approx(distances.min(axis=0))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        rerun_rows = collect_records(
            cluster_zones_by_demand(spark, folder), "location_id"
        )
    assert [row["cluster_id"] for row in rerun_rows] == list(labels)


def test_cluster_count_is_limited_by_distinct_profiles(spark, make_warehouse):
    trips = [
        (pickup, origin)
        for origin, pickup in ((1, "08:00"), (2, "08:30"), (3, "22:00"))
        for _ in range(20)
    ]
    warehouse = make_warehouse(
        fact_trips=[fact(n, *trip) for n, trip in enumerate(trips)]
    )
    clusters = collect_map(
        cluster_zones_by_demand(spark, warehouse.folder), "location_id", "cluster_id"
    )
    assert clusters[1] == clusters[2] != clusters[3]


def test_injected_anomalies_are_flagged_with_their_main_signal(spark, make_warehouse):
    rng = random.Random(4)

    def make_fact(
        n, miles=None, pace=None, markup=1, tip=2, unexplained=0, **overrides
    ):
        miles = miles or round(rng.uniform(1, 6), 2)
        minutes = round(miles * (pace or rng.uniform(3, 6)))
        fare = round(markup * (3 + 2 * miles + 0.4 * minutes), 2)
        total = round(fare + tip + 3.8 + unexplained, 2)
        amounts = {
            "tarifa_base_usd": fare,
            "propina_usd": tip,
            "monto_total_usd": total,
        }
        return fact(
            n, distancia_millas=miles, duracion_minutos=minutes, **amounts, **overrides
        )

    anomalies = {
        "fare": make_fact(1, markup=50),
        "duration": make_fact(2, pace=300),
        "distance": make_fact(3, miles=900),
        "tip": make_fact(4, tip=500),
        "total": make_fact(5, unexplained=400),
    }
    orphan = make_fact(6, origin=9, tarifa_id=-1, tiempo_recogida_id=-1)
    warehouse = make_warehouse(
        fact_trips=[*anomalies.values(), orphan, *(make_fact(n) for n in range(7, 300))]
    )

    scores_df = trip_anomaly_scores(spark, warehouse.folder)

    assert (
        np.isfinite(
            list(collect_map(scores_df, "viaje_id", "anomaly_score").values())
        ).sum()
        == 299
    )
    flagged = collect_map(scores_df.where("needs_review"), "viaje_id", "main_signal")
    assert flagged == {row["viaje_id"]: signal for signal, row in anomalies.items()}
