"""Test checks and reports against hand-calculated results, covering ties, nulls and orphaned foreign keys."""

from decimal import Decimal

import pytest

from meterhouse.catalog import reports
from tests.support import parse_time, fact, collect_records, trip, write_tables

REPORTS = reports()

FACTS = [
    fact(
        1,
        "10:46",
        1,
        2,
        monto_total_usd=10,
        duracion_minutos=20,
        propina_usd=3,
        distancia_millas=2,
    ),
    fact(
        2,
        "10:46",
        1,
        2,
        monto_total_usd=10,
        duracion_minutos=10,
        propina_usd=None,
        distancia_millas=2,
    ),
    fact(
        3,
        "10:50",
        2,
        1,
        monto_total_usd=20,
        duracion_minutos=0,
        propina_usd=0,
        distancia_millas=0,
    ),
    fact(
        4,
        "2019-03-10 02:30",
        2,
        2,
        monto_total_usd=-5,
        duracion_minutos=1,
        distancia_millas=1,
        pago_id=102,
    )
    | {"propina_usd": None, "tarifa_base_usd": 0},
    fact(
        5,
        "11:00",
        9,
        1,
        monto_total_usd=40,
        duracion_minutos=2,
        distancia_millas=3,
        pago_id=9,
        tarifa_id=9,
    ),
    fact(
        6,
        "10:46",
        3,
        9,
        monto_total_usd=15,
        duracion_minutos=3,
        distancia_millas=4,
        pago_id=8,
    )
    | {"tiempo_recogida_id": -1},
]
STAGED = [
    trip(1, total_amount=10, procesado=1),
    trip(2, total_amount=10, procesado=1),
    trip(3, total_amount=10, procesado=1),
    trip(4, total_amount=-10, trip_distance=0, passenger_count=256),
    trip(
        5, total_amount=-10, trip_distance=-1, store_and_fwd_flag="NO", procesado=None
    ),
    trip(6, total_amount=-11, trip_distance=None, pulocationid=None),
    trip(7, total_amount=None, vendorid=None, tpep_pickup_datetime=None, procesado=1),
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that collects a report's optionally filtered rows as sorted tuples, nulls first."""
    zones = [{"locationid": 1, "borough": "", "zone_name": None}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        fact_trips=FACTS,
        stage_trips=STAGED,
        zone_lookup=zones,
    )

    def collect_report_rows(report_name, condition="true"):
        report_df = REPORTS[report_name](spark, data_dir).filter(condition)
        return [
            tuple(row.values())
            for row in collect_records(report_df, *report_df.columns)
        ]

    return collect_report_rows


def test_stage_quality_profile(rows_of):
    assert rows_of("stage_quality_profile") == [(7, 1, 1, 1, 2, 4)]


def test_check_required_values(rows_of):
    assert len(rows_of("check_required_values", "passed")) == 18
    assert rows_of("check_required_values", "NOT passed") == [
        ("stage_trips", "procesado", 7, 1, False),
        ("stage_trips", "pulocationid", 7, 1, False),
        ("stage_trips", "tpep_pickup_datetime", 7, 1, False),
        ("zone_lookup", "zone_name", 1, 1, False),
    ]


def test_check_unique_keys(rows_of):
    assert rows_of(
        "check_unique_keys", "table_name IN ('dim_pago', 'fact_trips', 'stage_trips')"
    ) == [
        ("dim_pago", "natural", 3, 3, 0, 1),
        ("dim_pago", "primary", 3, 3, 0, 1),
        ("fact_trips", "natural", 6, 5, 1, 2),
        ("fact_trips", "primary", 6, 6, 0, 1),
        ("stage_trips", "natural", 5, 1, 1, 5),
        ("stage_trips", "primary", 7, 7, 0, 1),
    ]


def test_check_value_ranges(rows_of):
    assert rows_of("check_value_ranges", "checked < 7 OR too_low + too_high > 0") == [
        ("distancia_millas", 6, 0, 0, -1, Decimal("3.10")),
        ("distrito", 1, 0, 0, 0, 0),
        ("duracion_minutos", 6, 0, 0, 16, 16),
        ("monto_total_usd", 6, 0, 0, -11, 10),
        ("pasajeros_cantidad", 7, 0, 1, 2, 256),
        ("servicio_zona", 0, 0, 0, None, None),
        ("store_and_fwd_flag", 7, 0, 1, 1, 2),
        ("zona", 0, 0, 0, None, None),
    ]


def test_check_foreign_keys(rows_of):
    assert rows_of("check_foreign_keys") == [
        ("pago_id", "dim_pago", 2, 2, 55),
        ("proveedor_id", "dim_proveedor", 0, 0, 0),
        ("tarifa_id", "dim_tarifa", 1, 1, 40),
        ("tiempo_destino_id", "dim_tiempo", 0, 0, 0),
        ("tiempo_recogida_id", "dim_tiempo", 1, 1, 15),
        ("ubicacion_destino_id", "dim_ubicacion", 1, 1, 15),
        ("ubicacion_recogida_id", "dim_ubicacion", 1, 1, 40),
    ]


def test_demand_by_hour_weekday(rows_of):
    assert rows_of("demand_by_hour_weekday") == [
        (6, 10, 3, 10.0, 40),
        (6, 11, 1, 2.0, 40),
        (7, 2, 1, 1.0, -5),
    ]


def test_top_routes_breaks_ties_by_lowest_zone_id(rows_of):
    assert rows_of("top_routes") == [
        (1, 1, 2, "Quarter 1", "Quarter 2", 2, 20),
        (2, 2, 1, "Quarter 2", "Quarter 1", 1, 20),
        (3, 2, 2, "Quarter 2", "Quarter 2", 1, -5),
    ]


def test_top_zones_breaks_ties_by_lowest_zone_id(rows_of):
    assert rows_of("top_zones") == [
        (1, 1, "Quarter 1", "North", 0, 2, 0.4),
        (2, 2, "Quarter 2", "South", 0, 2, 0.4),
        (3, 3, "Quarter 3", "North", 0, 1, 0.2),
    ]


def test_payment_tips(rows_of):
    assert rows_of("payment_tips") == [
        (1, "Card", 1, 3, 0.75, 1, 1.5, 3 / 36),
        (2, "Efectivo", 0, 1, 0.25, 0, None, None),
    ]


def test_rate_revenue(rows_of):
    assert rows_of("rate_revenue") == [(1, "Town", 5, 50, 9, 10.0, 50 / 9)]


def test_time_rollup(rows_of):
    assert rows_of("time_rollup") == [
        ("all", None, None, None, None, 5, 75),
        ("day", 2019, 3, 9, None, 4, 80),
        ("day", 2019, 3, 10, None, 1, -5),
        ("hour", 2019, 3, 9, 10, 3, 40),
        ("hour", 2019, 3, 9, 11, 1, 40),
        ("hour", 2019, 3, 10, 2, 1, -5),
        ("month", 2019, 3, None, None, 5, 75),
        ("year", 2019, None, None, None, 5, 75),
    ]


def test_refunds_match_charges_one_to_one_in_order(rows_of):
    assert rows_of("refund_matching") == [(4, 1, -10), (5, 2, -10), (6, None, -11)]


def test_trips_in_progress(rows_of):
    assert rows_of("trips_in_progress") == [
        (parse_time("10:00"), 2, parse_time("10:46"), 24),
        (parse_time("11:00"), 2, parse_time("11:00"), 8),
        (parse_time("2019-03-10 02:00"), 1, parse_time("2019-03-10 02:30"), 1),
    ]


def test_fares_at_iqr_bounds_are_not_outliers(spark, make_warehouse):
    """Of twelve positive fares, the third (Q1) is 10 and the ninth (Q3) is 12, so the outlier bounds are 7 and 15."""
    fares = ["6.99", 7, 10, 10, 11, 11, 11, 12, 12, 12, 15, "15.01", 0, -50]
    facts = [fact(i, origin=9, tarifa_base_usd=fare) for i, fare in enumerate(fares)]
    small_sample_facts = [
        fact(100 + i, tarifa_base_usd=900 if i == 0 else 10) for i in range(7)
    ]
    outliers_df = REPORTS["route_fare_outliers"](
        spark, make_warehouse(fact_trips=facts + small_sample_facts).folder
    )
    assert sorted(map(tuple, outliers_df.collect())) == [
        (0, Decimal("6.99"), 10, 12, "low"),
        (11, Decimal("15.01"), 10, 12, "high"),
    ]
