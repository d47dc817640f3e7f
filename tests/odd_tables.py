"""A small synthetic warehouse of edge-case rows. A third of its trips are duplicates of a single trip."""

import random
from datetime import date, timedelta

from meterhouse.model import FOREIGN_KEYS, HOLIDAY_LIST, TRIP_FIELDS
from tests.support import (
    HEADER,
    parse_time,
    calendar,
    csv_line,
    fact,
    minute_key,
    trip,
    zone,
)

_DAYS = (
    date(2018, 10, 31),
    date(2019, 1, 1),
    date(2019, 1, 2),
    date(2019, 1, 20),
    date(2019, 3, 10),
)
_MISSING_HOUR = parse_time("2019-01-01 05:00")
_HOT_PICKUP = parse_time("2019-01-01 23:30:10")

_EDGE_CASE_FIELDS = {
    "vendorid": [0, 2, 4, -1, 2**40],
    "passenger_count": [0, 255, 256, -1, 2**31 - 1],
    "trip_distance": ["0", "-0.01", "999999.99", "1000000", "-99999999.99"],
    "ratecodeid": [6, 99, 7],
    "store_and_fwd_flag": ["y", "Y", "", "🚕", "NO"],
    "pulocationid": [3, 4, 900, -5, 2**62],
    "dolocationid": [1, 5, 900, 901, 0],
    "payment_type": [2, 5, 6, 9],
    "extra": ["999997.49", "999997.50", "-1000000", "99999999.99"],
    "total_amount": ["-17.80", "0", "-999999.99", "1000000"],
    "tpep_pickup_datetime": [
        _MISSING_HOUR,
        parse_time("1969-12-31 23:59:30"),
        parse_time("0001-01-01"),
        parse_time("2019-03-10 01:59:59"),
    ],
    "tpep_dropoff_datetime": [
        parse_time("9999-12-31 23:59:59"),
        parse_time("2019-03-10 02:30:45"),
        parse_time("2019-02-01 00:00:01"),
    ],
    "procesado": [1, 1, 2],
    "archivo_origen": ["", "MARCH.csv", "it's ${odd}\\.csv"],
}

_EDGE_CASE_MEASURES = {
    "distancia_millas": ["0", "-2", "24.00", "24.01", "999999.99"],
    "duracion_minutos": [0, 1, 60, 1440, 5000],
    "tarifa_base_usd": ["0", "-12", "10", "0.01", "400", "999999.99"],
    "propina_usd": [None, "0", "-1", "2.40", "999999.99"],
    "recargo_usd": [None, "0"],
    "monto_total_usd": ["-17.80", "0", "17.81", "-999999.99"],
    "store_and_fwd_flag": [None, "n"],
    "proveedor_id": [102, 103],
    "pago_id": [102, 105],
    "creacion_fecha": [
        None,
        parse_time("2018-11-30 23:59:59"),
        parse_time("2018-12-01 00:00"),
        parse_time("2019-03-10 02:30"),
    ],
    **{f"unknown {key}": [-7] for key in FOREIGN_KEYS},
}

# Deliberately corrupted values.
_EDGE_CASE_STRINGS = [
    "",
    r"\N",
    " 1 ",
    '"2"',
    '"1,200.50"',
    "1e3",
    "+4.",
    ".5",
    "-",
    "0.005",
    "４",
    "99999999.995",
    '","',
    "x",
]


def make_edge_case_tables():
    """Return deterministic edge-case rows keyed by table name."""
    rng = random.Random(7)
    minutes = [row for day in _DAYS for row in calendar(day, day)]
    tables = {
        "dim_tiempo": [
            row
            for row in minutes
            if row["fecha_completa"].replace(minute=0) != _MISSING_HOUR
            and row["tiempo_id"] % 97
        ],
        "dim_ubicacion": [
            zone(1, es_aeropuerto=1),
            zone(2, es_aeropuerto=None),
            zone(3, zona="Quarter 1", distrito="north"),
            zone(4, zona="Zona 4", distrito="Desconocido"),
            zone(5),
            zone(6, creacion_fecha=None),
        ],
        "dim_proveedor": [
            {"proveedor_id": code + 100, "vendor_id": code, "proveedor_nombre": name}
            for code, name in (
                (1, "Taxímetros Sur"),
                (2, "TAXIMETROS SUR"),
                (3, "Taxímetros Sur "),
            )
        ],
        "zone_lookup": [
            {"locationid": 1, "borough": "North", "zone_name": "Quarter 1"},
            {"locationid": 2, "borough": "South ", "zone_name": "Quarter 2"},
            {"locationid": 3, "borough": "East"},
            {"locationid": 4, "borough": "", "zone_name": "Old Airport"},
            {
                "locationid": 20,
                "borough": "West",
                "zone_name": 'New AÍRPORT, "Gate 1"',
                "service_zone": "",
            },
            {"locationid": 21, "borough": "West", "zone_name": ""},
            {"locationid": 22, "zone_name": "Nowhere"},
        ],
        "stage_trips": [
            _random_staged_row(rng, stage_id) for stage_id in range(3, 900, 3)
        ],
        "fact_trips": [_random_fact(rng, viaje_id) for viaje_id in range(2, 600, 2)],
        "trip_lines": _random_csv_lines(rng),
        "holiday_list": [
            dict(zip(HOLIDAY_LIST.columns, row))
            for row in (
                (9, _DAYS[1], "Later name"),
                (2, _DAYS[1], None),
                (5, _DAYS[1], " 🎉" * 30),
                (3, _DAYS[2], None),
                (4, _DAYS[3], ""),
                (1, None, "No date"),
                (7, date(2020, 1, 1), "Beyond the calendar"),
            )
        ],
    }
    return {**tables, "corrected_lines": _make_corrected_lines(tables["trip_lines"])}


def _make_corrected_lines(lines):
    """Return lines for four files: one unchanged, one with two lines swapped, one header-only, and one new."""

    def get_file_lines(prefix):
        return [line for line in lines if line["file_name"].startswith(prefix)]

    swapped = [
        {**line, "line_no": {2: 3, 3: 2}.get(line["line_no"], line["line_no"])}
        for line in get_file_lines("_2019-03")
    ]
    return [
        *get_file_lines("Z"),
        *swapped,
        get_file_lines("trips")[0],
        *(
            {**line, "file_name": "new [1].csv"}
            for line in get_file_lines("trips")[:30]
        ),
    ]


def _random_timestamp(rng):
    return parse_time(f"{rng.choice(_DAYS)} 00:00") + timedelta(
        seconds=rng.randrange(86_400)
    )


def _random_staged_row(rng, stage_id):
    is_hot_key = stage_id % 9 == 0
    pickup = _HOT_PICKUP if is_hot_key else _random_timestamp(rng)
    seconds = 1020 if is_hot_key else rng.choice([-90, -30, 20, 900, 900, 4000])
    row = trip(
        stage_id,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + timedelta(seconds=seconds),
    )
    if is_hot_key:
        return {
            **row,
            "procesado": rng.choice([0, 1, 1]),
            "total_amount": rng.choice(["17.80"] * 3 + ["-17.80"]),
        }
    for name in rng.sample(sorted(_EDGE_CASE_FIELDS), rng.randrange(3)):
        row[name] = rng.choice(_EDGE_CASE_FIELDS[name])
    for name in rng.sample(
        [*TRIP_FIELDS, "procesado", "archivo_origen", "fecha_carga"], rng.randrange(3)
    ):
        row[name] = None
    return row


def _random_fact(rng, viaje_id):
    if viaje_id % 6 == 0:
        return fact(
            viaje_id,
            f"{_HOT_PICKUP:%Y-%m-%d %H:%M}",
            monto_total_usd=rng.choice(["17.80", "9", "9", "9"]),
        )
    row = fact(viaje_id, origin=rng.randint(1, 4), destination=rng.randint(1, 5))
    row["tiempo_recogida_id"] = minute_key(_random_timestamp(rng))
    row["tiempo_destino_id"] = row["tiempo_recogida_id"] + 17
    for name in rng.sample(sorted(_EDGE_CASE_MEASURES), 3):
        row[name.removeprefix("unknown ")] = rng.choice(_EDGE_CASE_MEASURES[name])
    return row


def _random_csv_lines(rng):
    def make_line():
        pickup = parse_time("2019-01-01 00:00") + timedelta(
            seconds=rng.randrange(91 * 86_400)
        )
        fields = {
            "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup + timedelta(minutes=9),
        }
        fields["pulocationid"] = rng.choice([1, 2, 700, 701])
        for name in rng.sample(list(TRIP_FIELDS), rng.randrange(2)):
            fields[name] = rng.choice(_EDGE_CASE_STRINGS)
        full_line = csv_line(**fields)
        return rng.choice(
            [full_line] * 8
            + [f"{full_line}\r", f"{full_line},", full_line[:30], "", "  \r", HEADER]
        )

    files = {
        "trips 2019-02 ñ+%41.csv": [
            f"\ufeff{HEADER.upper()}\r",
            *(make_line() for _ in range(120)),
        ],
        "_2019-03.csv": ["", *(make_line() for _ in range(60))],
        "Z.csv": [make_line() for _ in range(40)],
        "header-only.csv": [",".join(f'"{name}"' for name in TRIP_FIELDS)],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
