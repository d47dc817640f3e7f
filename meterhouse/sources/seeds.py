"""Seed data for the standard lookup codes used in trip records."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import literal
from meterhouse.model import PAYMENTS, RATES, VENDORS, ZONE_LIST, ZONES, Table


@dataclass(frozen=True)
class Seed:
    """A small set of static rows for a subset of a table's columns."""

    table: Table
    columns: tuple[str, ...]
    rows: tuple[tuple, ...]

    def only(self, *codes: int) -> Seed:
        """Return a copy containing only the rows whose first column is in ``codes``."""
        return replace(self, rows=tuple(row for row in self.rows if row[0] in codes))

    def frame(self, spark: SparkSession) -> DataFrame:
        cast_exprs = ", ".join(
            f"CAST({name} AS {self.table.columns[name]}) AS {name}"
            for name in self.columns
        )
        values = ", ".join(f"({', '.join(map(literal, row))})" for row in self.rows)
        return spark.sql(
            f"SELECT {cast_exprs} FROM VALUES {values} AS seed({', '.join(self.columns)})"
        )


UNKNOWN_PAYMENT = 5
UNKNOWN_RATE = 99

# Payment codes, their names and whether they are electronic.
STANDARD_PAYMENTS = Seed(
    PAYMENTS,
    ("payment_type", "metodo_pago_nombre", "es_electronico"),
    (
        (1, "Tarjeta de crédito", 1),
        (2, "Efectivo", 0),
        (3, "Sin cargo", 0),
        (4, "Disputa", 0),
        (5, "Desconocido", 0),
        (6, "Viaje anulado", 0),
    ),
)

# Vendor codes and their names.
STANDARD_VENDORS = Seed(
    VENDORS,
    ("vendor_id", "proveedor_nombre"),
    ((1, "Creative Mobile Technologies, LLC"), (2, "VeriFone Inc.")),
)

# Rate codes, their names and descriptions.
STANDARD_RATES = Seed(
    RATES,
    ("rate_code_id", "tarifa_tipo", "tarifa_descripcion"),
    (
        (1, "Estándar", "Tarifa regular"),
        (2, "JFK", "Tarifa fija para JFK"),
        (3, "Newark", "Tarifa Newark"),
        (4, "Nassau o Westchester", "Fuera de la ciudad"),
        (5, "Tarifa negociada", "Precio acordado"),
        (6, "Viaje compartido", "Múltiples pasajeros"),
    ),
)

STANDARD_CODES = (STANDARD_PAYMENTS, STANDARD_VENDORS, STANDARD_RATES)

# Fallback dimension members for codes that appear in trips but not in the standard lists.
DEFAULT_VENDORS = Seed(
    VENDORS,
    ("vendor_id", "proveedor_nombre"),
    ((0, "Proveedor Desconocido"), (4, "Otro Proveedor")),
)
DEFAULT_RATES = Seed(
    RATES, ("rate_code_id", "tarifa_tipo"), ((UNKNOWN_RATE, "Desconocido"),)
)

DEFAULT_MEMBERS = (DEFAULT_VENDORS, DEFAULT_RATES)

# The unknown member of each lookup dimension.
UNKNOWN_MEMBERS = (
    Seed(ZONES, ("location_id", "zona", "distrito"), ((0, "Zona 0", "Desconocido"),)),
    DEFAULT_VENDORS.only(0),
    STANDARD_PAYMENTS.only(UNKNOWN_PAYMENT),
    DEFAULT_RATES,
)

# Sample zones for trying a load without a zone file; every other zone becomes a placeholder.
STARTER_ZONES = Seed(
    ZONE_LIST,
    ("locationid", "borough", "zone_name", "service_zone"),
    (
        (1, "EWR", "Newark Airport", "EWR"),
        (2, "Queens", "Jamaica Bay", "Boro Zone"),
        (3, "Bronx", "Allerton/Pelham Gardens", "Boro Zone"),
        (4, "Manhattan", "Alphabet City", "Yellow Zone"),
        (5, "Staten Island", "Arden Heights", "Boro Zone"),
        (6, "Staten Island", "Arrochar/Fort Wadsworth", "Boro Zone"),
        (7, "Queens", "Astoria", "Boro Zone"),
        (262, "Manhattan", "JFK Airport", "Airports"),
        (263, "Manhattan", "LaGuardia Airport", "Airports"),
    ),
)
