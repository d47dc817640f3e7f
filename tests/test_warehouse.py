from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from meterhouse.model import FACTS, RATES, VENDORS, ZONES
from meterhouse.session import parallel_map
from meterhouse.sources.files import HadoopFileSystem
from meterhouse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from meterhouse.sources.warehouse import (
    ConcurrentWriteError,
    Warehouse,
    conform_to_schema,
)
from tests.support import collect_map, collect_records


def vendor(spark, key):
    return spark.sql(
        f"SELECT {key} AS proveedor_id, {key} AS vendor_id, 'New' AS proveedor_nombre"
    )


def vendor_keys(vendors_df):
    return sorted(collect_map(vendors_df, "proveedor_id", "vendor_id"))


def test_read_snapshot_is_isolated_from_later_writes(spark, make_warehouse):
    warehouse = make_warehouse()
    warehouse.append(VENDORS, vendor(spark, 200))
    snapshot_df = warehouse.read(VENDORS)

    warehouse.replace(VENDORS, snapshot_df.filter("proveedor_id > 101"))
    warehouse.append(VENDORS, vendor(spark, 300), label="third")

    assert vendor_keys(snapshot_df) == [101, 102, 200]
    assert vendor_keys(warehouse.read(VENDORS)) == [102, 200, 300]
    assert vendor_keys(warehouse.read_commit(VENDORS, "third")) == [300]
    assert warehouse.highest_key(VENDORS) == 300
    assert len(warehouse.superseded(VENDORS)) == 1


def test_compaction_retains_only_latest_stream_commit_marker(spark, make_warehouse):
    warehouse = make_warehouse()
    for batch_id in (9, 10):
        warehouse.append(VENDORS, vendor(spark, batch_id), label=f"stream-{batch_id}")
    assert warehouse.spent_markers([VENDORS]) == []
    warehouse.replace(VENDORS, warehouse.read(VENDORS))
    assert [
        marker.rpartition(".")[2] for marker in warehouse.spent_markers([VENDORS])
    ] == ["stream-9"]


def test_failed_commit_leaves_all_tables_unchanged(spark, make_warehouse):
    warehouse = make_warehouse()
    failing_df = spark.range(1).selectExpr(
        "raise_error('made-up failure') AS tarifa_id"
    )

    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.commit(replaced={VENDORS: vendor(spark, 200), RATES: failing_df})
    warehouse.append(VENDORS, vendor(spark, 300))

    assert vendor_keys(warehouse.read(VENDORS)) == [101, 102, 300]
    assert warehouse.read(RATES).count() == 1


def test_concurrent_write_conflict_raises(spark, make_warehouse, monkeypatch):
    concurrent_writer = make_warehouse()
    warehouse = Warehouse(spark, concurrent_writer.folder)
    original_write = warehouse._write

    def write_with_conflict(*args):
        original_write(*args)
        concurrent_writer.append(VENDORS, vendor(spark, 200))

    monkeypatch.setattr(warehouse, "_write", write_with_conflict)
    with pytest.raises(ConcurrentWriteError, match="dim_proveedor"):
        warehouse.append(VENDORS, vendor(spark, 200))
    assert vendor_keys(warehouse.read(VENDORS)) == [101, 102, 200]


def test_branch_and_source_writes_are_isolated(spark, make_warehouse, tmp_path):
    source = make_warehouse()
    source.append(VENDORS, vendor(spark, 200))
    branch = source.branch(str(tmp_path / "with space, and comma"), [VENDORS])

    source.append(VENDORS, vendor(spark, 300))
    branch.append(VENDORS, vendor(spark, 400))

    assert vendor_keys(source.read(VENDORS)) == [101, 102, 200, 300]
    assert vendor_keys(Warehouse(spark, branch.folder).read(VENDORS)) == [
        101,
        102,
        200,
        400,
    ]
    with pytest.raises(FileNotFoundError, match="dim_ubicacion"):
        branch.read(ZONES)


def test_conform_to_schema_defaults_missing_columns_and_preserves_nulls(spark):
    (row,) = collect_records(
        conform_to_schema(
            spark.sql("SELECT 1 AS viaje_id, NULL AS propina_usd, 'x' AS stray"), FACTS
        )
    )
    assert list(row) == list(FACTS.stored_columns)
    assert (row["peaje_usd"], row["propina_usd"], row["store_and_fwd_flag"]) == (
        Decimal(0),
        None,
        None,
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_dir = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dirs = parallel_map(
            spark, partial(scratch_folder, spark), ["test", "test"]
        )
        assert all(map(HadoopFileSystem(spark).exists, scoped_dirs))
    assert list(map(HadoopFileSystem(spark).exists, [unscoped_dir, *scoped_dirs])) == [
        True,
        False,
        False,
    ]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
