"""Warehouse maintenance: member deletion and re-keying, fact deduplication, orphan repair and compaction."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import union_all
from meterhouse.model import (
    CALENDAR,
    DIMENSIONS,
    DISTINCT_TRIPS,
    FACTS,
    FOREIGN_KEYS,
    HOURLY_DEMAND,
    MEASURE_NAMES,
    ORPHANS,
    PICKUP_TIME,
    QUARANTINED_FACTS,
    REJECTS,
    STAGE,
    STAGED_FILES,
    ZONES,
    DimensionRole,
    Table,
    roles_of,
)
from meterhouse.operators.duplicates import find_duplicates
from meterhouse.operators.joins import broadcast_if_small, is_broadcastable
from meterhouse.operators.members import build_new_members, validate_deletes, rekey
from meterhouse.operators.numbering import number_rows
from meterhouse.quality.constraints import (
    facts_with_key_checks,
    find_orphans,
    is_broken,
    require_no_orphans,
)
from meterhouse.session import parallel_map
from meterhouse.sources.scratch import materialize, rebalance, row_count_upper_bound
from meterhouse.sources.seeds import UNKNOWN_MEMBERS, Seed
from meterhouse.sources.warehouse import Warehouse
from meterhouse.star import StarSchema


def delete_members(
    warehouse: Warehouse, table: Table, requests: DataFrame
) -> DataFrame:
    """Delete the members in ``requests`` that no fact references, and return the result of each request."""
    results = materialize(validate_deletes(requests, warehouse.read(FACTS), table))
    deleted = broadcast_if_small(results.filter("deleted"))
    warehouse.replace(
        table, warehouse.read(table).join(deleted, table.key, "left_anti")
    )
    return results


def delete_unlisted_zones(warehouse: Warehouse, zone_list: DataFrame) -> DataFrame:
    """Delete zones missing from the list unless a fact references them, and return the result for each."""
    listed_ids = zone_list.selectExpr("locationid AS location_id")
    unlisted = (
        warehouse.read(ZONES)
        .join(listed_ids, "location_id", "left_anti")
        .select("location_id", "ubicacion_id")
    )
    return delete_members(warehouse, ZONES, unlisted).withColumnsRenamed(
        {"pickup_zone_facts": "pickup_facts", "dropoff_zone_facts": "dropoff_facts"}
    )


def rekey_members(
    warehouse: Warehouse, table: Table, mapping: DataFrame, now: datetime
) -> None:
    """Remap surrogate keys from ``old_key`` to ``new_key`` in the dimension and all facts in a single commit.

    Check for orphans first: their keys are unchanged, so one that equals a new key would reference the wrong member.
    """
    members = warehouse.read(table)
    dimension, facts = rekey(members, warehouse.read(FACTS), table, mapping, now)
    warehouse.commit(
        replaced={table: dimension, FACTS: _repartition_if_shuffled(facts, members)}
    )


def renumber_members(warehouse: Warehouse, table: Table, now: datetime) -> None:
    """Renumber a code dimension's surrogate keys consecutively from 1, in code order."""
    mapping = number_rows(
        warehouse.read(table), "new_key", [table.natural_key]
    ).withColumnRenamed(table.key, "old_key")
    rekey_members(warehouse, table, mapping, now)


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts on all foreign keys, measures and the flag, keeping the first; return the removed rows."""
    facts = warehouse.read(FACTS)
    duplicates = find_duplicates(
        facts, "viaje_id", [*FOREIGN_KEYS, *MEASURE_NAMES, "store_and_fwd_flag"]
    )
    removed = materialize(
        duplicates.selectExpr(
            "viaje_id", "original_id AS kept_viaje_id", "monto_total_usd"
        )
    )
    if row_count_upper_bound(removed):
        ids = removed.select("viaje_id")
        warehouse.replace(
            FACTS,
            _repartition_if_shuffled(
                facts.join(broadcast_if_small(ids), "viaje_id", "left_anti"), ids
            ),
        )
    return removed


def quarantine_orphans(warehouse: Warehouse) -> DataFrame:
    """Overwrite the orphans table with a copy of every fact that has a broken foreign key, and return it."""
    warehouse.replace(
        ORPHANS, rebalance(find_orphans(StarSchema(warehouse.spark, warehouse.folder)))
    )
    return warehouse.read(ORPHANS)


def repair_orphans(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Resolve all broken foreign keys, and return each affected fact, as now stored, with its ``outcome``.

    Facts with a broken time key are quarantined unchanged. In the rest, each broken key is set to its
    dimension's unknown member, which is inserted if missing. All changes are written in a single commit.
    """
    star = StarSchema(warehouse.spark, warehouse.folder)
    orphans = materialize(rebalance(find_orphans(star)))
    appended, replaced = {}, {}

    def get_or_create_unknown_key(seed: Seed) -> int:
        table = seed.table
        members = star.table(seed.table)
        is_unknown = f"{table.natural_key} = {seed.rows[0][0]}"
        key, max_key = members.selectExpr(
            f"min({table.key}) FILTER (WHERE {is_unknown})", f"max({table.key})"
        ).first()
        if key is not None:
            return key
        appended[table] = build_new_members(
            members, seed.frame(warehouse.spark), table, now, [table.natural_key], 1
        )
        return (max_key or 0) + 1

    seed_keys = zip(
        UNKNOWN_MEMBERS,
        parallel_map(warehouse.spark, get_or_create_unknown_key, UNKNOWN_MEMBERS),
    )
    fallback_keys = {
        role: key for seed, key in seed_keys for role in roles_of(seed.table)
    }
    undated = orphans.filter(
        " OR ".join(
            f"find_in_set('{role.key}', broken_keys) > 0" for role in roles_of(CALENDAR)
        )
    )
    if row_count_upper_bound(orphans):
        appended[QUARANTINED_FACTS] = undated
        replaced[FACTS] = _repartition_if_shuffled(
            _repair_foreign_keys(star, fallback_keys, now),
            star.table(CALENDAR).select(CALENDAR.key),
        )
    if appended:
        warehouse.commit(appended, replaced)
    require_no_orphans(warehouse.spark, warehouse.folder)

    repaired = warehouse.read(FACTS).join(
        broadcast_if_small(orphans.select(FACTS.key)), FACTS.key, "left_semi"
    )
    outcomes = {"repaired": repaired, "quarantined": undated}
    return union_all(
        facts.selectExpr(*FACTS.columns, f"'{name}' AS outcome")
        for name, facts in outcomes.items()
    )


def _repair_foreign_keys(
    star: StarSchema, fallback_keys: Mapping[DimensionRole, int], now: datetime
) -> DataFrame:
    """Return the facts with valid time keys, replacing each broken foreign key with its role's fallback key."""
    updates = {
        role.key: f"IF({is_broken(role)}, {key}L, {role.key})"
        for role, key in fallback_keys.items()
    }
    has_broken_key = " OR ".join(map(is_broken, fallback_keys))
    updates["actualizacion_fecha"] = (
        f"IF({has_broken_key}, {wall_time(now)}, actualizacion_fecha)"
    )
    dated = facts_with_key_checks(star).filter(
        f"NOT ({' OR '.join(map(is_broken, roles_of(CALENDAR)))})"
    )
    return dated.withColumns({name: F.expr(expr) for name, expr in updates.items()})


def compact_facts(warehouse: Warehouse) -> None:
    """Compact the fact table into a single part with a few large files per pickup date.

    This merges the small files left by frequent loads and partitions imported facts by date.
    """
    star = StarSchema(warehouse.spark, warehouse.folder)
    pickup_date = f"CAST(fecha_completa AS DATE) AS {FACTS.partition_by}"
    dated = star.label(
        star.facts.drop(FACTS.partition_by),
        {PICKUP_TIME: [pickup_date]},
        keep_unknown=True,
    )
    warehouse.replace(FACTS, dated.hint("rebalance", FACTS.partition_by))


def compact_tables(warehouse: Warehouse) -> None:
    """Compact every table that jobs append to into a single part, merging in its amendments."""
    compact_facts(warehouse)
    tables = filter(
        warehouse.exists,
        (STAGE, STAGED_FILES, REJECTS, DISTINCT_TRIPS, HOURLY_DEMAND, *DIMENSIONS),
    )
    warehouse.commit(replaced={table: warehouse.read(table) for table in tables})


def _repartition_if_shuffled(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rebalance by date after a shuffle join; otherwise every task would write a file to every date partition."""
    return (
        facts
        if is_broadcastable(lookup)
        else facts.hint("rebalance", FACTS.partition_by)
    )
