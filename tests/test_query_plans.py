"""Test the query plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import Row

from meterhouse.analytics.revenue import vendor_summary
from meterhouse.catalog import reports
from meterhouse.model import FACTS, REJECTS, STAGE
from meterhouse.operators.policy import LENIENT, STRICT
from meterhouse.operators.trips import validate_trips
from meterhouse.sources.amendments import LoadState
from meterhouse.sources.warehouse import conform_to_schema
from meterhouse.star import StarSchema
from tests.support import (
    FIRST_DAY,
    LAST_DAY,
    NOW,
    parse_time,
    collect_map,
    get_physical_plan,
    trip,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


def max_method_size(generated_code):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)), default=0
    )


@pytest.mark.parametrize("name", reports("quality", "analytics"))
def test_reports_use_only_compiled_code_and_equi_joins(spark, sample_folder, name):
    report_df = reports()[name](spark, sample_folder)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", get_physical_plan(report_df)
    )
    assert (
        max_method_size(get_physical_plan(report_df, "codegen"))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_report_prunes_unused_fact_columns(spark, sample_folder):
    assert (
        "struct<proveedor_id:bigint,monto_total_usd:decimal(8,2)>"
        in get_physical_plan(vendor_summary(spark, sample_folder))
    )


@pytest.mark.parametrize(
    "policy", [STRICT, LENIENT.between(FIRST_DAY, LAST_DAY)], ids=["strict", "lenient"]
)
def test_trip_validation_uses_single_scan_without_shuffle(spark, sample_folder, policy):
    star = StarSchema(spark, sample_folder)
    validated_df = validate_trips(
        star.staging.where(policy.eligible), star.dimensions, policy
    )
    plan = get_physical_plan(validated_df)
    assert plan.count("BroadcastHashJoin") == 7 and "hashpartitioning" not in plan
    assert plan.count("stage_trips.parquet") == 1 and "EqualTo(procesado,0)" in plan
    for table, predicate in (
        (FACTS, "reason IS NULL"),
        (REJECTS, "reason IS NOT NULL"),
    ):
        assert (
            max_method_size(
                get_physical_plan(
                    conform_to_schema(validated_df.where(predicate), table), "codegen"
                )
            )
            < MAX_COMPILED_METHOD_BYTES
        )


def test_contiguous_micro_batches_merge_into_one_id_range(make_warehouse):
    make_entry = Row("entry_no", "first_id", "last_id", "condition", "processed_at")
    state = LoadState(
        make_entry(n, 10 * n + 1, 10 * n + 10, "true", NOW) for n in range(1000)
    )
    assert state.searched("true") == "(stage_id >= 1L AND stage_id <= 10000L)"
    staged_df = make_warehouse(stage_trips=[trip(9995), trip(10_001)]).read(STAGE)
    assert collect_map(state.apply(staged_df), "stage_id", "fecha_procesamiento") == {
        9995: NOW,
        10_001: None,
    }
