"""Load jobs for the five dimensions. They never delete a member or change a surrogate key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.functions.columns import named, union_all
from meterhouse.model import CALENDAR, DIMENSIONS, REJECTED_ZONES, STAGE, ZONES, Table
from meterhouse.operators.calendar import calendar_minutes, with_holidays
from meterhouse.operators.members import find_missing_members, build_new_members, upsert
from meterhouse.operators.zones import (
    PLACEHOLDER_ORDER,
    placeholder_zones,
    validate_zone_list,
)
from meterhouse.session import parallel_map, run_concurrently
from meterhouse.sources.scratch import materialize, row_count_upper_bound
from meterhouse.sources.seeds import STANDARD_CODES, Seed
from meterhouse.sources.warehouse import Warehouse


def insert_missing_members(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    order_by: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Append the candidates missing from the dimension, assigning keys by ``order_by``, and return those candidates."""
    dimension = warehouse.read(table)
    missing = materialize(find_missing_members(dimension, candidates, table))
    if count := row_count_upper_bound(missing):
        warehouse.append(
            table, build_new_members(dimension, missing, table, now, order_by, count)
        )
    return missing


def extend_calendar(
    warehouse: Warehouse, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Insert the missing calendar minutes for an inclusive date range. Ranges may overlap.

    The range is passed in rather than derived from the trips, since one bad timestamp could extend it by years.
    """
    return insert_missing_members(
        warehouse,
        CALENDAR,
        calendar_minutes(warehouse.spark, first_day, last_day),
        ["minute_no"],
        now,
    )


def mark_holidays(warehouse: Warehouse, holidays: DataFrame, now: datetime) -> None:
    """Replace the calendar's holidays with the given dates. Idempotent."""
    warehouse.replace(CALENDAR, with_holidays(warehouse.read(CALENDAR), holidays, now))


def add_placeholder_zones(
    warehouse: Warehouse, trips: DataFrame, now: datetime
) -> DataFrame:
    """Insert a placeholder for each zone in the staged ``trips`` that is missing from the dimension."""
    return insert_missing_members(
        warehouse, ZONES, placeholder_zones(trips), PLACEHOLDER_ORDER, now
    )


def add_codes(warehouse: Warehouse, seeds: Sequence[Seed], now: datetime) -> None:
    """Insert missing seed codes into their tables, in code order. Existing members are unchanged."""

    def insert_codes(table: Table) -> None:
        codes = union_all(
            seed.frame(warehouse.spark) for seed in seeds if seed.table is table
        )
        insert_missing_members(warehouse, table, codes, [table.natural_key], now)

    parallel_map(warehouse.spark, insert_codes, {seed.table for seed in seeds})


def merge_codes(warehouse: Warehouse, seed: Seed, now: datetime) -> None:
    """Upsert a code list whose second column is the name. For existing codes, only the name is updated."""
    name = seed.columns[1]
    merged = upsert(
        warehouse.read(seed.table),
        seed.frame(warehouse.spark),
        seed.table,
        [name],
        now,
        len(seed.rows),
    )
    warehouse.replace(seed.table, merged)


def merge_zone_list(warehouse: Warehouse, zone_list: DataFrame, now: datetime) -> None:
    """Upsert a zone list and quarantine its invalid rows. For existing zones, only name and borough are updated."""
    members, rejected = validate_zone_list(zone_list)
    merged = upsert(
        warehouse.read(ZONES),
        members,
        ZONES,
        ["zona", "distrito"],
        now,
        zone_list.count(),
    )
    warehouse.commit(replaced={ZONES: merged, REJECTED_ZONES: rejected})


def update_dimensions(
    warehouse: Warehouse,
    zone_list: DataFrame,
    first_day: date,
    last_day: date,
    now: datetime,
) -> None:
    """Prepare all five dimensions for a load: calendar, zone list, placeholders and standard codes."""

    def update_zones() -> None:
        merge_zone_list(warehouse, zone_list, now)
        add_placeholder_zones(warehouse, warehouse.read(STAGE), now)

    run_concurrently(
        warehouse.spark,
        update_zones,
        partial(extend_calendar, warehouse, first_day, last_day, now),
        *(partial(merge_codes, warehouse, seed, now) for seed in STANDARD_CODES),
    )


def dimension_growth(before: Warehouse, after: Warehouse) -> DataFrame:
    """Report each dimension's row counts in two warehouse snapshots, their difference and the final max key."""

    def compute_growth(table: Table) -> DataFrame:
        old_keys = before.read(table).selectExpr(f"{table.key} AS old")
        new_keys = after.read(table).selectExpr(f"{table.key} AS new")
        return union_all([old_keys, new_keys]).select(
            *named(
                table_name=f"'{table.name}'",
                rows_before="count(old)",
                rows_inserted="count(new) - count(old)",
                rows_after="count(new)",
                highest_key="max(new)",
            )
        )

    return union_all(map(compute_growth, DIMENSIONS))
