"""Builders for small synthetic test tables and helpers for comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.model import (
    CORRECTED_LINES,
    HOLIDAY_LIST,
    STAR_TABLES,
    TRIP_FIELDS,
    TRIP_LINES,
    ZONE_LIST,
)
from meterhouse.sources.warehouse import Warehouse

INPUT_TABLES = (*STAR_TABLES, TRIP_LINES, CORRECTED_LINES, HOLIDAY_LIST, ZONE_LIST)

# The calendar covers the DST transition (02:00 to 03:00) in the test session's time zone.
FIRST_DAY = date(2019, 3, 9)
LAST_DAY = date(2019, 3, 10)
NOW = datetime(2019, 4, 5)
EARLIER = datetime(2019, 1, 1)

HEADER = ",".join(TRIP_FIELDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
}


def parse_time(text):
    """Parse an ISO timestamp, or a time of day on the first day of the test calendar."""
    return (
        datetime.fromisoformat(text)
        if "-" in text
        else datetime.combine(FIRST_DAY, time.fromisoformat(text))
    )


def minute_key(timestamp):
    return (timestamp - datetime(2018, 1, 1)) // timedelta(minutes=1)


def minute(timestamp, **changes):
    return {
        "tiempo_id": minute_key(timestamp),
        "fecha_completa": timestamp,
        "anio": timestamp.year,
        "mes": timestamp.month,
        "dia": timestamp.day,
        "hora": timestamp.hour,
        "minuto": timestamp.minute,
        "dia_semana": timestamp.isoweekday(),
        "nombre_dia_semana": f"{timestamp:%A}",
        "es_fin_semana": int(timestamp.isoweekday() > 5),
        "trimestre": (timestamp.month + 2) // 3,
        "nombre_mes": f"{timestamp:%B}",
        "anio_mes": f"{timestamp:%Y-%m}",
        "semana_anio": timestamp.isocalendar().week,
        **changes,
    }


def calendar(first_day=FIRST_DAY, last_day=LAST_DAY):
    start = datetime.combine(first_day, time.min)
    return [
        minute(start + timedelta(minutes=n))
        for n in range(((last_day - first_day).days + 1) * 1440)
    ]


def zone(location_id, **changes):
    """Build a zone row. The surrogate key is the natural key plus 100, so tests catch use of the wrong key."""
    return {
        "ubicacion_id": location_id + 100,
        "location_id": location_id,
        "zona": f"Quarter {location_id}",
        "distrito": "North" if location_id % 2 else "South",
        "es_aeropuerto": 0,
        "creacion_fecha": EARLIER,
        "actualizacion_fecha": EARLIER,
        **changes,
    }


def trip(stage_id, **changes):
    """Build an unprocessed staging row that is valid under every load policy."""
    return {
        "stage_id": stage_id,
        "vendorid": 1,
        "tpep_pickup_datetime": parse_time("10:46:40"),
        "tpep_dropoff_datetime": parse_time("11:03:10"),
        "passenger_count": 2,
        "trip_distance": "3.10",
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": "12.00",
        "extra": "0.50",
        "mta_tax": "0.50",
        "tip_amount": "2.00",
        "tolls_amount": "0.00",
        "improvement_surcharge": "0.30",
        "total_amount": "17.80",
        "congestion_surcharge": "2.50",
        "procesado": 0,
        "archivo_origen": "march.csv",
        "fecha_carga": EARLIER,
        **changes,
    }


def csv_line(**changes):
    """Format the default ``trip`` as a CSV line with the given field overrides."""
    fields = trip(0, **changes)
    return ",".join(
        "" if fields[name] is None else str(fields[name]) for name in TRIP_FIELDS
    )


def fact(viaje_id, pickup="10:46", origin=1, destination=2, **changes):
    """Build the fact row corresponding to ``trip`` at minute grain."""
    return {
        "viaje_id": viaje_id,
        "tiempo_recogida_id": minute_key(parse_time(pickup)),
        "tiempo_destino_id": minute_key(parse_time(pickup)) + 17,
        "ubicacion_recogida_id": origin + 100,
        "ubicacion_destino_id": destination + 100,
        "proveedor_id": 101,
        "pago_id": 101,
        "tarifa_id": 101,
        "distancia_millas": "3.10",
        "duracion_minutos": 16,
        "tarifa_base_usd": "12.00",
        "recargo_usd": "3.00",
        "impuesto_mta_usd": "0.50",
        "propina_usd": "2.00",
        "peaje_usd": "0.00",
        "mejora_recargo_usd": "0.30",
        "monto_total_usd": "17.80",
        "pasajeros_cantidad": 2,
        "store_and_fwd_flag": "N",
        "creacion_fecha": EARLIER,
        **changes,
    }


def standard_dimensions():
    return {
        "dim_tiempo": calendar(),
        "dim_ubicacion": [zone(location_id) for location_id in (1, 2, 3)],
        "dim_proveedor": [
            {
                "proveedor_id": code + 100,
                "vendor_id": code,
                "proveedor_nombre": f"Fleet {code}",
            }
            for code in (1, 2)
        ],
        "dim_pago": [
            {
                "pago_id": code + 100,
                "payment_type": code,
                "metodo_pago_nombre": name,
                "es_electronico": int(code == 1),
            }
            for code, name in ((1, "Card"), (2, "Efectivo"), (5, "Unknown"))
        ],
        "dim_tarifa": [{"tarifa_id": 101, "rate_code_id": 1, "tarifa_tipo": "Town"}],
    }


def write_parquet(path, table, rows):
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder, **rows):
    """Write all input tables. Omitted dimensions use the standard rows; other omitted tables are empty."""
    rows = {**standard_dimensions(), **rows}
    for table in INPUT_TABLES:
        write_parquet(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def write_csv(path, lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in [header, *lines]).encode())


def collect_records(df, *sort_cols):
    """Collect rows as dictionaries, using Arrow to preserve timezone-naive timestamps."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def collect_map(df, key_col, value_col):
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    rows = collect_records(df.select(key_col, value_col))
    mapping = {row[key_col]: row[value_col] for row in rows}
    assert len(mapping) == len(rows), f"{key_col} repeats"
    return mapping


def query_duckdb(folder, query):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(
                f"{folder.removeprefix('file:')}/{table.name}.parquet"
            ).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def sort_rows(table):
        rows = zip(*(table[name].to_pylist() for name in names))
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    assert actual.num_rows == expected.num_rows
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, left, right)
        ), f"{dict(zip(names, left))} != {dict(zip(names, right))}"


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text, with adaptive query execution disabled and metadata untruncated."""
    explain_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.select("*").explain(mode)
    return stdout.getvalue()


class FailingWarehouse(Warehouse):
    """Test double that shares a warehouse's folder but fails every write to the given table."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.folder)
        self._failing_table = table

    def _write(self, table, *args):
        if table is self._failing_table:
            raise OSError("made-up failure")
        super()._write(table, *args)


@contextmanager
def settings(spark, changes):
    """Override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
