"""Star schema definitions: tables, dimension roles and fact measures.

Tables and columns have Spanish names: *tiempo* time, *ubicacion* zone, *distrito* borough,
*proveedor* vendor, *pago* payment, *tarifa* rate or fare, *viaje* trip, *recogida* pickup,
*destino* drop-off, *recargo* surcharge, *propina* tip, *peaje* toll, *procesado* processed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and partitioning of a stored table.

    ``columns`` maps names to Spark types. The first is the primary key and, in a dimension, the
    second is the natural key. ``tracking`` holds the lineage columns that this library's jobs add;
    tables imported from elsewhere lack them. ``defaults`` gives the SQL value of columns that an
    insert may omit. If ``revised_by`` is set, a row supersedes earlier rows with the same values in those columns.
    """

    name: str
    columns: Mapping[str, str]
    tracking: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    revised_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return list(self.columns)[0]

    @property
    def natural_key(self) -> str:
        return list(self.columns)[1]

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.tracking}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


AUDIT_COLUMNS = {
    "creacion_fecha": "timestamp_ntz",
    "actualizacion_fecha": "timestamp_ntz",
}

# Columns that default to the run timestamp if an insert omits them.
CLOCK_COLUMNS = ("fecha_carga", *AUDIT_COLUMNS)

# Trip fields, in CSV column order.
TRIP_FIELDS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "decimal(10,2)",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "decimal(10,2)",
    "extra": "decimal(10,2)",
    "mta_tax": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "tolls_amount": "decimal(10,2)",
    "improvement_surcharge": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "congestion_surcharge": "decimal(10,2)",
}

# The business key that identifies a trip.
TRIP_NATURAL_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

STAGE = Table(
    "stage_trips",
    {
        "stage_id": "bigint",
        **TRIP_FIELDS,
        "procesado": "int",
        "fecha_procesamiento": "timestamp_ntz",
        "archivo_origen": "string",
        "fecha_carga": "timestamp_ntz",
    },
    tracking={"fila_origen": "bigint", "malformed_text": "string"},
    defaults={"procesado": "0"},
)

CALENDAR = Table(
    "dim_tiempo",
    {
        "tiempo_id": "bigint",
        "fecha_completa": "timestamp_ntz",
        "anio": "int",
        "mes": "int",
        "dia": "int",
        "hora": "int",
        "minuto": "int",
        "dia_semana": "int",
        "nombre_dia_semana": "string",
        "es_fin_semana": "int",
        "trimestre": "int",
        "nombre_mes": "string",
        "anio_mes": "string",
        "semana_anio": "int",
        "es_feriado": "int",
        "nombre_feriado": "string",
        **AUDIT_COLUMNS,
    },
    defaults={"es_feriado": "0"},
)

ZONES = Table(
    "dim_ubicacion",
    {
        "ubicacion_id": "bigint",
        "location_id": "bigint",
        "zona": "string",
        "distrito": "string",
        "servicio_zona": "string",
        "es_aeropuerto": "int",
        **AUDIT_COLUMNS,
    },
    defaults={"es_aeropuerto": "0"},
)

VENDORS = Table(
    "dim_proveedor",
    {
        "proveedor_id": "bigint",
        "vendor_id": "bigint",
        "proveedor_nombre": "string",
        **AUDIT_COLUMNS,
    },
)

PAYMENTS = Table(
    "dim_pago",
    {
        "pago_id": "bigint",
        "payment_type": "bigint",
        "metodo_pago_nombre": "string",
        "es_electronico": "int",
        **AUDIT_COLUMNS,
    },
)

RATES = Table(
    "dim_tarifa",
    {
        "tarifa_id": "bigint",
        "rate_code_id": "bigint",
        "tarifa_tipo": "string",
        "tarifa_descripcion": "string",
        **AUDIT_COLUMNS,
    },
)

DIMENSIONS = (CALENDAR, ZONES, VENDORS, PAYMENTS, RATES)


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key of the fact table: its column, its dimension and the staging field used for the lookup."""

    name: str
    key: str
    dimension: Table
    field: str


PICKUP_TIME = DimensionRole(
    "pickup_time", "tiempo_recogida_id", CALENDAR, "tpep_pickup_datetime"
)
DROPOFF_TIME = DimensionRole(
    "dropoff_time", "tiempo_destino_id", CALENDAR, "tpep_dropoff_datetime"
)
PICKUP_ZONE = DimensionRole(
    "pickup_zone", "ubicacion_recogida_id", ZONES, "pulocationid"
)
DROPOFF_ZONE = DimensionRole(
    "dropoff_zone", "ubicacion_destino_id", ZONES, "dolocationid"
)
VENDOR = DimensionRole("vendor", "proveedor_id", VENDORS, "vendorid")
PAYMENT = DimensionRole("payment", "pago_id", PAYMENTS, "payment_type")
RATE = DimensionRole("rate", "tarifa_id", RATES, "ratecodeid")

ROLES = (PICKUP_TIME, DROPOFF_TIME, PICKUP_ZONE, DROPOFF_ZONE, VENDOR, PAYMENT, RATE)


def roles_of(dimension: Table) -> list[DimensionRole]:
    """Return the roles through which the fact table references the dimension."""
    return [role for role in ROLES if role.dimension is dimension]


@dataclass(frozen=True)
class Measure:
    """A numeric column of the fact table and its valid range."""

    name: str
    kind: str = "decimal(8,2)"
    low: Decimal | int = Decimal("-999999.99")
    high: Decimal | int = Decimal("999999.99")


MEASURES = (
    Measure("distancia_millas"),
    Measure("duracion_minutos", "bigint", 0, 4_294_967_295),
    Measure("tarifa_base_usd"),
    Measure("recargo_usd"),
    Measure("impuesto_mta_usd"),
    Measure("propina_usd"),
    Measure("peaje_usd"),
    Measure("mejora_recargo_usd"),
    Measure("monto_total_usd"),
    Measure("pasajeros_cantidad", "int", 0, 255),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

# The charges that should sum to monto_total_usd.
CHARGE_COLUMNS = (
    "tarifa_base_usd",
    "recargo_usd",
    "impuesto_mta_usd",
    "propina_usd",
    "peaje_usd",
    "mejora_recargo_usd",
)

FOREIGN_KEYS = tuple(role.key for role in ROLES)

FACTS = Table(
    "fact_trips",
    {
        "viaje_id": "bigint",
        **dict.fromkeys(FOREIGN_KEYS, "bigint"),
        **{measure.name: measure.kind for measure in MEASURES},
        "store_and_fwd_flag": "string",
        **AUDIT_COLUMNS,
    },
    tracking={
        "stage_id": "bigint",
        "archivo_origen": "string",
        "fila_origen": "bigint",
        "rekeyed_at": "timestamp_ntz",
        "fecha_recogida": "date",
    },
    defaults=dict.fromkeys(CHARGE_COLUMNS[1:], "0"),
    partition_by="fecha_recogida",
)

STAR_TABLES = (STAGE, FACTS, *DIMENSIONS)

# Inputs that are delivered as tables.
TRIP_LINES = Table(
    "trip_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
CORRECTED_LINES = Table("corrected_lines", TRIP_LINES.columns)
HOLIDAY_LIST = Table(
    "holiday_list",
    {"holiday_id": "bigint", "holiday_date": "date", "holiday_name": "string"},
)
ZONE_LIST = Table(
    "zone_lookup",
    {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
)

# Control and error tables that the load jobs maintain alongside the star schema.
STAGED_FILES = Table(
    "staged_files",
    {
        "file_name": "string",
        "line_count": "bigint",
        "content_hash": "bigint",
        "in_staging": "boolean",
    },
    defaults={"in_staging": "true"},
)
LOAD_LOG = Table(
    "load_ranges",
    {
        "entry_no": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
        "condition": "string",
        "processed_at": "timestamp_ntz",
    },
)
WITHDRAWALS = {
    table: Table(
        f"{table.name}_withdrawals", {"file_name": "string", "last_key": "bigint"}
    )
    for table in (STAGE, FACTS)
}
MERGE_LOG = Table("merge_log", {"source_folder": "string", "last_id": "bigint"})
REJECTS = Table(
    "rejected_trips",
    {**STAGE.stored_columns, "reason": "string", "rejected_at": "timestamp_ntz"},
)
REJECTED_ZONES = Table("rejected_zones", {**ZONE_LIST.columns, "reason": "string"})
MALFORMED_LINES = Table(
    "malformed_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "field_count": "int",
        "invalid_fields": "int",
        "first_invalid": "string",
        "line_text": "string",
    },
)
ORPHANS = Table(
    "orphan_facts",
    {**FACTS.stored_columns, "broken_keys": "string", "broken_count": "int"},
)
QUARANTINED_FACTS = Table(
    "quarantined_facts", {**ORPHANS.columns, "source_folder": "string"}
)

# Tables for reporting tools.
WIDE_TRIPS = Table(
    "wide_trips",
    {
        "viaje_id": "bigint",
        "pickup_date": "date",
        "pickup_time": "timestamp_ntz",
        "dropoff_time": "timestamp_ntz",
        "pickup_zone": "string",
        "pickup_borough": "string",
        "dropoff_zone": "string",
        "dropoff_borough": "string",
        "proveedor_nombre": "string",
        "metodo_pago_nombre": "string",
        "tarifa_tipo": "string",
        **{measure.name: measure.kind for measure in MEASURES},
        "store_and_fwd_flag": "string",
    },
    partition_by="pickup_date",
)
DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "pickup_date": "date",
        "location_id": "bigint",
        "trips": "bigint",
        "revenue": "decimal(20,2)",
        "tips": "decimal(20,2)",
        "merge_action": "string",
    },
)
DAILY_SUMMARY_COVERAGE = Table(
    "daily_summary_coverage",
    {"edition": "string", "last_id": "bigint", "created_before": "timestamp_ntz"},
)

# Tables maintained by streaming jobs.
VENDOR_TOTALS = Table(
    "vendor_totals",
    {
        "vendor_id": "bigint",
        "proveedor_nombre": "string",
        "total_viajes": "bigint",
        "revenue": "decimal(20,2)",
        "tarifa_promedio": "decimal(10,2)",
    },
)
HOURLY_DEMAND = Table(
    "hourly_demand",
    {
        "pulocationid": "bigint",
        "hour_start": "timestamp_ntz",
        "trips": "bigint",
        "passengers": "bigint",
        "amount": "decimal(20,2)",
    },
    tracking={"revision": "bigint"},
    defaults={"revision": "0"},
    revised_by=("pulocationid", "hour_start"),
)
FILE_QUALITY = Table(
    "file_quality",
    {
        "archivo_origen": "string",
        "total_registros": "bigint",
        "null_vendor": "bigint",
        "null_pickup_time": "bigint",
        "null_pickup_location": "bigint",
        "invalid_distance": "bigint",
        "invalid_amount": "bigint",
        "faulty_rows": "bigint",
    },
)
DISTINCT_TRIPS = Table(
    "distinct_trips",
    TRIP_FIELDS,
    tracking={"pickup_date": "date"},
    partition_by="pickup_date",
)

DERIVED_TABLES = (
    STAGED_FILES,
    LOAD_LOG,
    *WITHDRAWALS.values(),
    MERGE_LOG,
    REJECTS,
    REJECTED_ZONES,
    MALFORMED_LINES,
    ORPHANS,
    QUARANTINED_FACTS,
    WIDE_TRIPS,
    DAILY_SUMMARY,
    DAILY_SUMMARY_COVERAGE,
    VENDOR_TOTALS,
    HOURLY_DEMAND,
    FILE_QUALITY,
    DISTINCT_TRIPS,
)
