import pytest

from meterhouse.model import FACTS, QUARANTINED_FACTS, VENDORS, ZONES
from meterhouse.plans.maintenance import (
    compact_tables,
    deduplicate_facts,
    delete_members,
    rekey_members,
    repair_orphans,
)
from meterhouse.plans.marts import export_wide_trips, refresh_daily_summary
from meterhouse.plans.merging import merge_into
from meterhouse.quality.constraints import IntegrityError, require_no_orphans
from tests.support import (
    EARLIER,
    FIRST_DAY,
    NOW,
    fact,
    collect_map,
    collect_records,
    settings,
    zone,
)


def make_key_mapping(spark, pairs):
    return spark.sql(f"SELECT * FROM VALUES {pairs} AS moves(old_key, new_key)")


def test_delete_members_removes_only_unreferenced_members(make_warehouse):
    warehouse = make_warehouse(fact_trips=[fact(1, origin=1, destination=2)])
    result_df = delete_members(
        warehouse, ZONES, warehouse.read(ZONES).filter("location_id > 1")
    )
    delete_members(warehouse, VENDORS, warehouse.read(VENDORS))
    assert collect_map(result_df, "location_id", "deleted") == {2: False, 3: True}
    assert collect_map(warehouse.read(ZONES), "location_id", "ubicacion_id") == {
        1: 101,
        2: 102,
    }
    assert collect_map(warehouse.read(VENDORS), "vendor_id", "proveedor_id") == {1: 101}


def test_rekey_updates_both_foreign_keys_and_skips_orphans(spark, make_warehouse):
    warehouse = make_warehouse(
        fact_trips=[fact(1, origin=1, destination=2), fact(2, origin=3, destination=9)]
    )
    rekeyed, unchanged = collect_records(warehouse.read(FACTS), "viaje_id")

    rekey_members(
        warehouse,
        ZONES,
        make_key_mapping(spark, "(101, 102), (102, 101), (109, 500)"),
        NOW,
    )

    assert collect_map(warehouse.read(ZONES), "location_id", "ubicacion_id") == {
        1: 102,
        2: 101,
        3: 103,
    }
    assert collect_map(warehouse.read(ZONES), "location_id", "actualizacion_fecha") == {
        1: NOW,
        2: NOW,
        3: EARLIER,
    }
    rekeyed.update(ubicacion_recogida_id=102, ubicacion_destino_id=101, rekeyed_at=NOW)
    assert collect_records(warehouse.read(FACTS), "viaje_id") == [rekeyed, unchanged]


@pytest.mark.parametrize(
    "pairs", ["(101, 7), (102, 7)", "(101, 103)", "(101, 7), (101, 8)", "(101, NULL)"]
)
def test_rekey_rejects_invalid_key_mapping(spark, make_warehouse, pairs):
    warehouse = make_warehouse()
    with pytest.raises(ValueError, match="one key"):
        rekey_members(warehouse, ZONES, make_key_mapping(spark, pairs), NOW)
    assert collect_map(warehouse.read(ZONES), "location_id", "ubicacion_id") == {
        1: 101,
        2: 102,
        3: 103,
    }


def test_deduplication_keeps_first_record_and_distinguishes_null_from_zero(
    make_warehouse,
):
    null_toll = {"peaje_usd": None, "propina_usd": 0}
    null_tip = {"peaje_usd": 0, "propina_usd": None}
    rows = [
        fact(1),
        fact(2, creacion_fecha=NOW),
        fact(3, **null_toll),
        fact(4, **null_toll),
        fact(5, **null_tip),
    ]
    warehouse = make_warehouse(fact_trips=rows)
    before = collect_records(warehouse.read(FACTS), "viaje_id")

    assert collect_map(deduplicate_facts(warehouse), "viaje_id", "kept_viaje_id") == {
        2: 1,
        4: 3,
    }
    assert collect_records(warehouse.read(FACTS), "viaje_id") == before[::2]
    assert deduplicate_facts(warehouse).isEmpty()


def test_rewrite_with_shuffle_avoids_small_files(make_warehouse, as_if_huge):
    warehouse = make_warehouse(
        fact_trips=[fact(n, duracion_minutos=n // 2) for n in range(200)]
    )
    with settings(
        warehouse.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicate_facts(warehouse)
    assert warehouse.read(FACTS).count() == 100
    assert len(warehouse.read(FACTS).inputFiles()) == 1


def test_orphans_fail_referential_integrity_check(spark, make_warehouse):
    with pytest.raises(IntegrityError, match="1 facts"):
        require_no_orphans(
            spark, make_warehouse(fact_trips=[fact(1), fact(2, tarifa_id=5)]).folder
        )


def test_orphans_are_repaired_or_quarantined_idempotently(make_warehouse):
    """Zone key 104 is a dangling foreign key and also the surrogate key the unknown zone will be assigned."""
    facts = [
        fact(1),
        fact(2, origin=4, pago_id=9),
        fact(3, tiempo_destino_id=-1, pago_id=9),
    ]
    warehouse = make_warehouse(fact_trips=facts)
    valid, repairable, _ = collect_records(warehouse.read(FACTS), "viaje_id")

    assert collect_map(repair_orphans(warehouse, NOW), "viaje_id", "outcome") == {
        2: "repaired",
        3: "quarantined",
    }
    assert repair_orphans(warehouse, EARLIER).isEmpty()

    repaired = {**repairable, "pago_id": 105, "actualizacion_fecha": NOW}
    assert collect_records(warehouse.read(FACTS), "viaje_id") == [valid, repaired]
    assert collect_map(warehouse.read(QUARANTINED_FACTS), "viaje_id", "pago_id") == {
        3: 9
    }
    assert collect_map(warehouse.read(ZONES), "zona", "ubicacion_id")["Zona 0"] == 104


def test_export_overwrites_previous_output(make_warehouse):
    warehouse = make_warehouse(fact_trips=[fact(1), fact(2, tiempo_recogida_id=-1)])
    export_wide_trips(warehouse)
    assert collect_map(export_wide_trips(warehouse), "viaje_id", "pickup_date") == {
        1: FIRST_DAY,
        2: None,
    }
