"""Load policies: which staged trips are eligible for a load, and how their fields map to measures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from meterhouse.functions.clock import MINUTES_PER_HOUR, elapsed_minutes, wall_time
from meterhouse.functions.columns import all_not_null, literal
from meterhouse.functions.money import or_zero
from meterhouse.model import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
    VENDOR,
)
from meterhouse.sources.seeds import (
    DEFAULT_MEMBERS,
    UNKNOWN_PAYMENT,
    UNKNOWN_RATE,
    Seed,
)

IS_PENDING = "procesado = 0"
HAS_TIMES = all_not_null([PICKUP_TIME.field, DROPOFF_TIME.field])
HAS_ZONES = all_not_null([PICKUP_ZONE.field, DROPOFF_ZONE.field])
HAS_VENDOR = all_not_null([VENDOR.field])


@dataclass(frozen=True)
class LoadPolicy:
    """Configuration for a fact load.

    ``grain_minutes``: a timestamp resolves to the lowest calendar key within its period of this length.
    ``needs_vendor``: trips without a vendor remain pending instead of being rejected.
    ``pickup_window``: only pickups in the half-open interval [start, end) are eligible.
    ``files``: only rows from source files with these names are eligible.
    ``null_values``: the default SQL value for a null code or flag.
    ``surcharge_fields``: the staged amounts that are summed into ``recargo_usd``.
    ``default_members``, ``adds_zones``: members to insert, if missing, before the key lookup.
    ``clamps``: clamp out-of-range measures instead of rejecting the trip.
    """

    grain_minutes: int = 1
    needs_vendor: bool = False
    pickup_window: tuple[date | datetime, date | datetime] | None = None
    files: tuple[str, ...] = ()
    null_values: Mapping[str, str] = field(default_factory=dict)
    surcharge_fields: tuple[str, ...] = ("extra", "congestion_surcharge")
    default_members: tuple[Seed, ...] = ()
    adds_zones: bool = False
    clamps: bool = False

    def between(self, start: date | datetime, end: date | datetime) -> LoadPolicy:
        """Return a copy of this policy for pickups from ``start`` (inclusive) to ``end`` (exclusive)."""
        return replace(self, pickup_window=(start, end))

    @property
    def eligible(self) -> str:
        """SQL predicate that selects the staged rows to process. All other rows remain pending."""
        conditions = [IS_PENDING, HAS_TIMES, HAS_ZONES]
        if self.needs_vendor:
            conditions.append(HAS_VENDOR)
        if self.pickup_window:
            start, end = map(wall_time, self.pickup_window)
            conditions += [
                f"{PICKUP_TIME.field} >= {start}",
                f"{PICKUP_TIME.field} < {end}",
            ]
        if self.files:
            conditions.append(
                f"archivo_origen IN ({', '.join(map(literal, self.files))})"
            )
        return f"({' AND '.join(conditions)})"

    def value_of(self, staged_field: str) -> str:
        """Return a SQL expression for the field that replaces nulls with its default, if it has one."""
        default = self.null_values.get(staged_field)
        return (
            staged_field if default is None else f"coalesce({staged_field}, {default})"
        )

    @property
    def measure_sources(self) -> dict[str, str]:
        """SQL that derives each measure from staged fields, preserving nulls. The total is copied, never recomputed."""
        return {
            "distancia_millas": "trip_distance",
            "duracion_minutos": elapsed_minutes(PICKUP_TIME.field, DROPOFF_TIME.field),
            "tarifa_base_usd": "fare_amount",
            "recargo_usd": " + ".join(map(or_zero, self.surcharge_fields)),
            "impuesto_mta_usd": "mta_tax",
            "propina_usd": "tip_amount",
            "peaje_usd": "tolls_amount",
            "mejora_recargo_usd": "improvement_surcharge",
            "monto_total_usd": "total_amount",
            "pasajeros_cantidad": "passenger_count",
        }


STRICT = LoadPolicy()

LENIENT = LoadPolicy(
    grain_minutes=MINUTES_PER_HOUR,
    needs_vendor=True,
    null_values={
        PAYMENT.field: str(UNKNOWN_PAYMENT),
        RATE.field: str(UNKNOWN_RATE),
        "store_and_fwd_flag": "'N'",
    },
    surcharge_fields=("extra",),
    default_members=DEFAULT_MEMBERS,
    adds_zones=True,
)
