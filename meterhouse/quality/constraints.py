"""Warehouse constraint checks, needed because Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import (
    all_not_null,
    flag,
    named,
    inline_records,
    union_all,
)
from meterhouse.functions.money import as_money, money_sum
from meterhouse.model import (
    AUDIT_COLUMNS,
    CALENDAR,
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    MEASURES,
    ROLES,
    STAGE,
    TRIP_NATURAL_KEY,
    ZONE_LIST,
    DimensionRole,
    Table,
)
from meterhouse.operators.calendar import CALENDAR_ATTRIBUTES
from meterhouse.operators.policy import STRICT
from meterhouse.star import StarSchema

REQUIRED_COLUMNS = {
    STAGE: (
        "stage_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "procesado",
    ),
    ZONE_LIST: ("locationid", "borough", "zone_name"),
    FACTS: (
        "viaje_id",
        *FOREIGN_KEYS,
        "distancia_millas",
        "duracion_minutos",
        "tarifa_base_usd",
        "monto_total_usd",
        "pasajeros_cantidad",
    ),
}

NATURAL_KEYS = {
    STAGE: TRIP_NATURAL_KEY,
    FACTS: FOREIGN_KEYS,
    **{table: (table.natural_key,) for table in DIMENSIONS},
}

# Nullable dimension columns, in addition to the audit timestamps.
OPTIONAL_ATTRIBUTES = (
    "es_feriado",
    "nombre_feriado",
    "servicio_zona",
    "es_aeropuerto",
    "tarifa_descripcion",
)

# Maximum length of each text column, in characters.
MAX_TEXT_LENGTHS = {
    "nombre_dia_semana": 10,
    "nombre_mes": 10,
    "anio_mes": 7,
    "nombre_feriado": 50,
    "zona": 100,
    "distrito": 50,
    "servicio_zona": 50,
    "proveedor_nombre": 100,
    "metodo_pago_nombre": 50,
    "tarifa_tipo": 50,
    "tarifa_descripcion": 255,
    "store_and_fwd_flag": 1,
}

# Maps warehouse text columns to their source columns, per source table.
SOURCE_TEXT_COLUMNS = {
    STAGE: {"store_and_fwd_flag": "store_and_fwd_flag"},
    ZONE_LIST: {
        "zona": "zone_name",
        "distrito": "borough",
        "servicio_zona": "service_zone",
    },
}


class IntegrityError(Exception):
    """Raised when stored tables violate a constraint that a job guarantees."""


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column, scanning each table once."""
    star = StarSchema(spark, folder)

    def count_nulls(table: Table, columns: Sequence[str]) -> DataFrame:
        counts = star.table(table).select(
            *named(row_count="count(*)", **{name: f"count({name})" for name in columns})
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            inline_records(
                {
                    "column_name": f"'{name}'",
                    "row_count": "row_count",
                    "violations": f"row_count - {name}",
                    "passed": f"row_count = {name}",
                }
                for name in columns
            ),
        )

    return union_all(
        count_nulls(table, columns) for table, columns in REQUIRED_COLUMNS.items()
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate primary and natural keys in each table, ignoring keys that contain a null."""
    star = StarSchema(spark, folder)

    def count_duplicates(
        table: Table, key_kind: str, key_columns: Sequence[str]
    ) -> DataFrame:
        counts = (
            star.table(table)
            .filter(all_not_null(key_columns))
            .groupBy(*key_columns)
            .count()
        )
        return counts.select(
            *named(
                table_name=f"'{table.name}'",
                key_kind=f"'{key_kind}'",
                rows_checked="coalesce(sum(count), 0)",
                distinct_keys="count(*)",
                repeated_keys="count_if(count > 1)",
                most_rows="coalesce(max(count), 0)",
            )
        )

    return union_all(
        count_duplicates(table, key_kind, key_columns)
        for table, natural_key in NATURAL_KEYS.items()
        for key_kind, key_columns in (
            ("primary", [table.key]),
            ("natural", natural_key),
        )
    )


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check source values against the numeric ranges and length limits of their target columns."""
    star = StarSchema(spark, folder)
    range_checks = {
        table: [
            (name, f"length({source})", 0, MAX_TEXT_LENGTHS[name])
            for name, source in column_map.items()
        ]
        for table, column_map in SOURCE_TEXT_COLUMNS.items()
    }
    range_checks[STAGE] += [
        (m.name, STRICT.measure_sources[m.name], m.low, m.high) for m in MEASURES
    ]

    def build_stats_expr(name: str, value_expr: str, min_value, max_value) -> str:
        return f"""named_struct(
            'column_name', '{name}', 'checked', count({value_expr}),
            'too_low', count_if({value_expr} < {min_value}), 'too_high', count_if({value_expr} > {max_value}),
            'lowest', {as_money(f"min({value_expr})")}, 'highest', {as_money(f"max({value_expr})")})"""

    return union_all(
        star.table(table)
        .selectExpr(
            f"array({', '.join(build_stats_expr(*check) for check in checks)}) AS columns"
        )
        .selectExpr("inline(columns)")
        for table, checks in range_checks.items()
    )


def check_dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count not-null and maximum-length violations for each dimension column."""
    star = StarSchema(spark, folder)

    def build_stats_expr(name: str) -> str:
        is_missing = "false" if name in OPTIONAL_ATTRIBUTES else f"{name} IS NULL"
        is_too_long = (
            f"length({name}) > {MAX_TEXT_LENGTHS[name]}"
            if name in MAX_TEXT_LENGTHS
            else "false"
        )
        return f"""named_struct(
            'column_name', '{name}', 'checked', count(*),
            'missing', count_if({is_missing}), 'too_long', count_if({is_too_long}))"""

    def check_dimension(table: Table) -> DataFrame:
        stats_exprs = ", ".join(
            build_stats_expr(name)
            for name in table.columns
            if name not in AUDIT_COLUMNS
        )
        column_stats = star.table(table).selectExpr(f"array({stats_exprs}) AS columns")
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_all(map(check_dimension, DIMENSIONS))


def is_broken(role: DimensionRole) -> str:
    """Return a SQL predicate for ``facts_with_key_checks`` rows with no dimension match for ``role``."""
    return f"{role.name}_found IS NULL"


def facts_with_key_checks(star: StarSchema) -> DataFrame:
    """Return all facts with the per-role match flags used by ``is_broken``."""
    return star.trips(
        {role: [f"true AS {role.name}_found"] for role in ROLES}, keep_unknown=True
    )


def find_orphans(star: StarSchema) -> DataFrame:
    """Return facts with unmatched foreign keys, listed in ``broken_keys`` and counted in ``broken_count``."""
    key_name_exprs = ", ".join(
        f"IF({is_broken(role)}, '{role.key}', NULL)" for role in ROLES
    )
    predicates = list(map(is_broken, ROLES))
    violation_columns = named(
        broken_keys=f"concat_ws(',', {key_name_exprs})",
        broken_count=" + ".join(map(flag, predicates)),
    )
    return (
        facts_with_key_checks(star)
        .filter(" OR ".join(predicates))
        .select(*FACTS.stored_columns, *violation_columns)
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orphan count, distinct missing keys and orphan revenue per foreign key in a single scan."""
    orphan_stats = (
        find_orphans(StarSchema(spark, folder))
        .selectExpr(
            "*",
            inline_records(
                {"column_name": f"'{key}'", "value": key} for key in FOREIGN_KEYS
            ),
        )
        .filter("find_in_set(column_name, broken_keys) > 0")
        .groupBy("column_name")
        .agg(
            *named(
                facts="count(*)",
                keys="count(DISTINCT value)",
                revenue=money_sum("monto_total_usd"),
            )
        )
    )
    checks = inline_records(
        {"column_name": f"'{role.key}'", "dimension_name": f"'{role.dimension.name}'"}
        for role in ROLES
    )
    metrics = named(
        orphan_facts="coalesce(facts, 0)",
        missing_keys="coalesce(keys, 0)",
        orphan_revenue=as_money("coalesce(revenue, 0)"),
    )
    foreign_keys = spark.sql(f"SELECT {checks}")
    return foreign_keys.join(orphan_stats, "column_name", "left").select(
        "column_name", "dimension_name", *metrics
    )


def require_no_orphans(spark: SparkSession, folder: str) -> None:
    """Raise ``IntegrityError`` if any of a fact's seven foreign keys has no dimension match."""
    orphan_count = find_orphans(StarSchema(spark, folder)).count()
    if orphan_count:
        raise IntegrityError(
            f"{orphan_count} facts in {folder} point to members that don't exist"
        )


def check_calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows inconsistent with their timestamp for each calendar attribute, and report the earliest.

    Reports group by these stored attributes, so an imported calendar with different week or weekday
    conventions would be silently inconsistent with rows added later.
    """
    checks = (
        {
            "column_name": f"'{name}'",
            "wrong_at": f"IF({name} <=> ({expected_expr}), NULL, fecha_completa)",
        }
        for name, expected_expr in CALENDAR_ATTRIBUTES.items()
    )
    return (
        StarSchema(spark, folder)
        .table(CALENDAR)
        .selectExpr(inline_records(checks))
        .groupBy("column_name")
        .agg(
            *named(
                checked="count(*)",
                violations="count(wrong_at)",
                first_violation="min(wrong_at)",
            )
        )
    )
