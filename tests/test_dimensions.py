from datetime import date, timedelta

import pytest

from meterhouse.functions.clock import week_in_year
from meterhouse.model import (
    CALENDAR,
    DIMENSIONS,
    HOLIDAY_LIST,
    REJECTED_ZONES,
    ZONE_LIST,
    ZONES,
)
from meterhouse.plans.dimensions import (
    extend_calendar,
    mark_holidays,
    merge_zone_list,
    update_dimensions,
)
from meterhouse.quality.constraints import (
    check_calendar_attributes,
    check_dimension_values,
)
from meterhouse.sources.zone_list import STARTER, read_zone_list
from tests.support import (
    EARLIER,
    LAST_DAY,
    NOW,
    parse_time,
    collect_map,
    minute,
    collect_records,
    trip,
    zone,
)


def test_week_numbers_do_not_roll_over_at_year_boundaries(spark):
    days_df = spark.range(31 * 366).selectExpr(
        "DATE '2000-01-01' + CAST(id AS INT) AS day"
    )
    for day, week in collect_map(
        days_df.selectExpr("day", f"{week_in_year('day')} AS week"), "day", "week"
    ).items():
        assert week == (day - date.fromisocalendar(day.year, 1, 1)).days // 7 + 1


@pytest.mark.parametrize("huge", [False, True])
def test_overlapping_ranges_add_each_minute_once_in_time_order(
    make_warehouse, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    warehouse = make_warehouse(
        dim_tiempo=[minute(parse_time("2019-01-02 12:00"), tiempo_id=70, es_feriado=1)]
    )
    ranges = [
        (date(2019, 1, 1), date(2019, 1, 2)),
        (date(2019, 1, 2), date(2019, 1, 3)),
    ]

    insert_counts = [
        extend_calendar(warehouse, *date_range, NOW).count()
        for date_range in (*ranges, ranges[0])
    ]

    existing_row, *new_rows = collect_records(warehouse.read(CALENDAR), "tiempo_id")
    assert insert_counts == [2879, 1440, 0]
    assert (
        existing_row["tiempo_id"],
        existing_row["es_feriado"],
        existing_row["creacion_fecha"],
    ) == (70, 1, None)
    assert [row["tiempo_id"] for row in new_rows] == list(range(71, 71 + 4319))
    assert [row["fecha_completa"] for row in new_rows] == sorted(
        {row["fecha_completa"] for row in new_rows}
    )
    assert {
        (row["es_feriado"], row["creacion_fecha"], row["actualizacion_fecha"])
        for row in new_rows
    } == {(0, NOW, NOW)}


def test_upsert_updates_only_name_and_borough_of_existing_zone(make_warehouse):
    lookup_rows = [
        {
            "locationid": 1,
            "borough": "North",
            "zone_name": "Quarter 1",
            "service_zone": "Other",
        },
        {
            "locationid": 2,
            "borough": "West",
            "zone_name": "West Airport",
            "service_zone": "Airports",
        },
    ]
    warehouse = make_warehouse(
        dim_ubicacion=[zone(1), zone(2)], zone_lookup=lookup_rows
    )

    merge_zone_list(warehouse, warehouse.read(ZONE_LIST), NOW)

    assert collect_records(warehouse.read(ZONES), "location_id") == [
        zone(1, servicio_zona=None, actualizacion_fecha=EARLIER),
        zone(
            2,
            servicio_zona=None,
            zona="West Airport",
            distrito="West",
            actualizacion_fecha=NOW,
        ),
    ]


def test_invalid_zone_rows_are_quarantined(spark, make_warehouse, tmp_path):
    lines = [
        "7,A,Twice,",
        "7,A,Twice,",
        "8,A,This,",
        "8,A,That,",
        "9,,Lost,",
        "10,A,,",
        "x,A,B,",
    ]
    (tmp_path / "zones.csv").write_text("\n".join(["id,borough,zone,service", *lines]))
    warehouse = make_warehouse(dim_ubicacion=[])

    merge_zone_list(warehouse, read_zone_list(spark, str(tmp_path / "zones.csv")), NOW)

    assert collect_map(warehouse.read(ZONES), "location_id", "ubicacion_id") == {7: 1}
    reason_counts = collect_map(
        warehouse.read(REJECTED_ZONES).groupBy("reason").count(), "reason", "count"
    )
    assert reason_counts == {
        "conflicting_rows": 2,
        "no_borough": 1,
        "no_name": 1,
        "no_id": 1,
    }


def test_update_dimensions_is_idempotent(spark, make_warehouse):
    warehouse = make_warehouse(
        dim_ubicacion=[], stage_trips=[trip(1, pulocationid=900, dolocationid=800)]
    )

    def update_and_collect(now):
        update_dimensions(
            warehouse,
            read_zone_list(spark, STARTER),
            LAST_DAY,
            LAST_DAY + timedelta(days=1),
            now,
        )
        return [
            collect_records(warehouse.read(table), table.key) for table in DIMENSIONS
        ]

    first_result = update_and_collect(NOW)
    assert update_and_collect(NOW + timedelta(days=1)) == first_result
    zones = first_result[DIMENSIONS.index(ZONES)]
    assert [row["location_id"] for row in zones if row["es_aeropuerto"]] == [
        1,
        262,
        263,
    ]
    assert [row["zona"] for row in zones[-2:]] == ["Zona 900", "Zona 800"]


def test_new_zones_get_default_name_and_airport_flag_without_zone_list(
    spark, make_warehouse
):
    warehouse = make_warehouse(stage_trips=[trip(1, pulocationid=262)])
    update_dimensions(warehouse, read_zone_list(spark), LAST_DAY, LAST_DAY, NOW)
    airport_flags = collect_map(warehouse.read(ZONES), "zona", "es_aeropuerto")
    assert airport_flags == {
        "Quarter 1": 0,
        "Quarter 2": 0,
        "Quarter 3": 0,
        "Zona 262": 0,
    }


def test_mark_holidays_sets_update_timestamp_only_on_changed_rows(make_warehouse):
    minutes = [
        minute(parse_time("08:00"), es_feriado=0),
        minute(parse_time("2019-03-10 02:30"), es_feriado=0),
        minute(
            parse_time("2019-03-11 08:00"), es_feriado=1, nombre_feriado="Abolished"
        ),
    ]
    holiday = {"holiday_id": 1, "holiday_date": LAST_DAY, "holiday_name": "Spring Day"}
    warehouse = make_warehouse(dim_tiempo=minutes, holiday_list=[holiday])
    for now in (NOW, NOW + timedelta(days=1)):
        mark_holidays(warehouse, warehouse.read(HOLIDAY_LIST), now)
    calendar_rows = collect_records(warehouse.read(CALENDAR), "tiempo_id")
    actual = [
        (row["es_feriado"], row["nombre_feriado"], row["actualizacion_fecha"])
        for row in calendar_rows
    ]
    assert actual == [(0, None, None), (1, "Spring Day", NOW), (0, None, NOW)]


def test_detects_calendar_attribute_violations(spark, make_warehouse):
    year_end = parse_time("2019-12-30 00:00")
    warehouse = make_warehouse(
        dim_tiempo=[
            minute(parse_time("08:00"), dia_semana=7),
            minute(parse_time("09:00")),
            minute(year_end),
        ]
    )
    violations_df = check_calendar_attributes(spark, warehouse.folder).filter(
        "violations > 0"
    )
    assert collect_map(violations_df, "column_name", "first_violation") == {
        "dia_semana": parse_time("08:00"),
        "semana_anio": year_end,
    }


def test_detects_not_null_and_max_length_violations(spark, make_warehouse):
    zones = [
        zone(1, zona="ñ" * 100),
        zone(2, zona="n" * 101),
        zone(3, distrito=None, es_aeropuerto=None),
    ]
    checks_df = check_dimension_values(
        spark, make_warehouse(dim_ubicacion=zones).folder
    )
    violations = sorted(
        map(tuple, checks_df.filter("missing + too_long > 0").collect())
    )
    assert violations == [
        ("dim_ubicacion", "distrito", 3, 1, 0),
        ("dim_ubicacion", "zona", 3, 0, 1),
    ]
