import os
import re
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from meterhouse.model import (
    DISTINCT_TRIPS,
    FACTS,
    FILE_QUALITY,
    HOURLY_DEMAND,
    REJECTS,
    STAGE,
    VENDOR_TOTALS,
    ZONES,
)
from meterhouse.plans.end_to_end import build_warehouse, load_month
from meterhouse.rehearsals.setting import replay_table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.loads import (
    keep_distinct_trips,
    load_arriving_files,
    load_arriving_rows,
    stage_arriving_files,
    unseen_trips,
)
from meterhouse.streaming.runner import BATCH_BYTES_SETTING
from meterhouse.streaming.summaries import (
    track_file_quality,
    track_hourly_demand,
    track_vendor_totals,
)
from tests.support import (
    FIRST_DAY,
    parse_time,
    csv_line,
    fact,
    collect_map,
    get_physical_plan,
    settings,
    trip,
    write_csv,
    write_parquet,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that raises after committing to the given table, before the stream can checkpoint the batch."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.folder)
        self._fatal_table = table

    def commit(self, **changes):
        super().commit(**changes)
        if self._fatal_table in (
            *changes.get("appended", ()),
            *changes.get("replaced", ()),
        ):
            raise RuntimeError("made-up crash")


def crash_and_restart(run_stream, warehouse, source_dir, after):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(CrashingWarehouse(warehouse, after), str(source_dir))
    run_stream(warehouse, str(source_dir))


def three_trips():
    return [
        csv_line(pulocationid=50),
        csv_line(vendorid=9),
        csv_line(dolocationid=None),
    ]


def test_file_with_old_modification_time_is_staged(make_warehouse, tmp_path):
    warehouse = make_warehouse(stage_trips=[trip(7, archivo_origen="imported.csv")])
    for name in ("new.csv", "imported.csv"):
        write_csv(tmp_path / name, [csv_line()])
    stage_arriving_files(warehouse, str(tmp_path))
    write_csv(tmp_path / "archive.csv", [csv_line()])
    os.utime(tmp_path / "archive.csv", (0, 86_400))

    stage_arriving_files(warehouse, str(tmp_path))

    source_files = collect_map(warehouse.read(STAGE), "stage_id", "archivo_origen")
    assert source_files == {7: "imported.csv", 8: "new.csv", 9: "archive.csv"}


def test_files_are_staged_exactly_once_after_checkpoint_loss(
    spark, make_warehouse, tmp_path
):
    original = make_warehouse()
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "a.csv", [csv_line()])
    stage_arriving_files(original, str(landing_dir))
    shutil.copytree(
        original.folder.removeprefix("file:"),
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_streams"),
    )
    write_csv(landing_dir / "b [1] 100%.csv", [csv_line()])

    copy = Warehouse(spark, tmp_path / "copy")
    for _ in range(2):
        stage_arriving_files(copy, str(landing_dir))

    assert collect_map(copy.read(STAGE), "stage_id", "archivo_origen") == {
        1: "a.csv",
        2: "b [1] 100%.csv",
    }


def test_multipart_file_is_fully_staged_despite_batch_size_limit(
    spark, make_warehouse, tmp_path
):
    warehouse = make_warehouse()
    write_csv(tmp_path / "file_name=big.csv" / "part-0", [csv_line(vendorid=1)])
    write_csv(
        tmp_path / "file_name=big.csv" / "part-1",
        [csv_line(vendorid=3)],
        header=csv_line(vendorid=2),
    )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        stage_arriving_files(warehouse, str(tmp_path))
    assert collect_map(warehouse.read(STAGE), "fila_origen", "vendorid") == {
        2: 1,
        3: 2,
        4: 3,
    }


def test_redelivered_rows_are_ignored(make_warehouse, tmp_path):
    warehouse = make_warehouse()
    first_batch = [trip(5, pulocationid=60), trip(6, vendorid=9)]
    write_parquet(tmp_path / "1.parquet", STAGE, first_batch)
    load_arriving_rows(warehouse, str(tmp_path))
    write_parquet(
        tmp_path / "2.parquet",
        STAGE,
        [*first_batch, trip(1, pulocationid=50), trip(1, pulocationid=50)],
    )

    load_arriving_rows(warehouse, str(tmp_path))

    assert collect_map(
        warehouse.read(ZONES).filter("location_id > 3"), "location_id", "ubicacion_id"
    ) == {60: 104, 50: 105}
    assert collect_map(warehouse.read(FACTS), "stage_id", "ubicacion_recogida_id") == {
        5: 104,
        1: 105,
    }
    assert len(collect_map(warehouse.read(FACTS), "viaje_id", "stage_id")) == 2
    assert collect_map(warehouse.read(REJECTS), "stage_id", "reason") == {6: "vendor"}


def test_trips_with_same_id_from_different_source_files_are_loaded(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse()
    write_parquet(
        tmp_path / "1.parquet",
        STAGE,
        [trip(1, archivo_origen=name) for name in ("jan", "feb", "feb")],
    )
    load_arriving_rows(warehouse, str(tmp_path))
    assert collect_map(warehouse.read(FACTS), "viaje_id", "archivo_origen") == {
        1: "feb",
        2: "jan",
    }


def test_late_trip_updates_hourly_demand_exactly_once_across_restart(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse()
    dst_gap_hour = parse_time("2019-03-10 02:00")
    write_parquet(
        tmp_path / "1.parquet",
        STAGE,
        [trip(1), trip(2, tpep_pickup_datetime=parse_time("2019-03-10 02:30"))],
    )
    track_hourly_demand(warehouse, str(tmp_path))
    write_parquet(tmp_path / "2.parquet", STAGE, [trip(3), trip(4, pulocationid=None)])

    crash_and_restart(track_hourly_demand, warehouse, tmp_path, after=HOURLY_DEMAND)

    assert collect_map(warehouse.read(HOURLY_DEMAND), "hour_start", "trips") == {
        parse_time("10:00"): 2,
        dst_gap_hour: 1,
    }
    all_versions_df = warehouse.spark.read.parquet(
        f"{warehouse.folder}/{HOURLY_DEMAND.name}"
    )
    assert all_versions_df.filter("day(hour_start) = 10").count() == 1


def test_vendor_totals_recover_after_crash(make_warehouse, tmp_path):
    warehouse = make_warehouse()
    write_parquet(
        tmp_path / "1.parquet",
        FACTS,
        [fact(1, monto_total_usd="1.00"), fact(2, proveedor_id=9)],
    )
    track_vendor_totals(warehouse, str(tmp_path))
    write_parquet(tmp_path / "2.parquet", FACTS, [fact(3, monto_total_usd="1.01")])

    crash_and_restart(track_vendor_totals, warehouse, tmp_path, after=VENDOR_TOTALS)

    (totals,) = warehouse.read(VENDOR_TOTALS).collect()
    assert tuple(totals) == (1, "Fleet 1", 2, Decimal("2.01"), Decimal("1.01"))


def test_file_quality_recovers_after_crash(make_warehouse, tmp_path):
    warehouse = make_warehouse()
    rows = [
        trip(1, vendorid=None, total_amount=-1),
        trip(2, archivo_origen=None, trip_distance=0),
    ]
    write_parquet(tmp_path / "1.parquet", STAGE, rows)
    crash_and_restart(track_file_quality, warehouse, tmp_path, after=FILE_QUALITY)
    assert collect_map(
        warehouse.read(FILE_QUALITY), "archivo_origen", "faulty_rows"
    ) == {"march.csv": 1, None: 0}


def test_trips_are_deduplicated_across_batches_and_restarts(make_warehouse, tmp_path):
    warehouse = make_warehouse()
    null_fields = {"tpep_pickup_datetime": None, "store_and_fwd_flag": None}
    write_parquet(
        tmp_path / "1.parquet", STAGE, [trip(1), trip(2), trip(3, **null_fields)]
    )
    keep_distinct_trips(warehouse, str(tmp_path))
    write_parquet(
        tmp_path / "2.parquet",
        STAGE,
        [trip(4), trip(5, **null_fields), trip(6, store_and_fwd_flag="n")],
    )

    crash_and_restart(keep_distinct_trips, warehouse, tmp_path, after=DISTINCT_TRIPS)

    assert collect_map(
        warehouse.read(DISTINCT_TRIPS), "store_and_fwd_flag", "vendorid"
    ) == {"N": 1, "n": 1, None: 1}


def test_small_batch_prunes_partitions_and_does_not_shuffle_stored_trips(
    make_warehouse,
):
    warehouse = make_warehouse(
        stage_trips=[
            trip(1),
            trip(2, tpep_pickup_datetime=parse_time("2019-03-10 08:00")),
        ]
    )
    warehouse.append(DISTINCT_TRIPS, unseen_trips(warehouse, warehouse.read(STAGE)))

    new_df = unseen_trips(warehouse, warehouse.read(STAGE).filter("stage_id = 1"))

    assert new_df.isEmpty()
    target_plan = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi(.*?distinct_trips[^\n]*)",
        get_physical_plan(new_df),
        re.DOTALL,
    )[1]
    assert "Exchange" not in target_plan
    epoch_day = (FIRST_DAY - date(1970, 1, 1)).days
    assert re.search(
        rf"PartitionFilters: \[[^]]*pickup_date[^]]*= {epoch_day}\)", target_plan
    )


def test_replay_emits_each_row_exactly_once_without_sorting(
    spark, make_warehouse, monkeypatch
):
    warehouse = make_warehouse(
        fact_trips=[fact(viaje_id) for viaje_id in (*range(30), 7)]
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )

    cumulative_ids = [
        sorted(
            row.viaje_id
            for row in spark.read.parquet(
                source_dir, recursiveFileLookup=True
            ).collect()
        )
        for source_dir in replay_table(spark, warehouse.folder, FACTS, count=3)
    ]

    assert 0 < len(cumulative_ids[0]) < len(cumulative_ids[1]) < len(cumulative_ids[2])
    assert cumulative_ids[2] == sorted([*range(30), 7])
