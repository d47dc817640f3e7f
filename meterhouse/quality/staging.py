"""Staging table profiling: data quality, backlog, drift, duplicates and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import all_not_null, case_when, flag, named, union_all
from meterhouse.functions.money import cents
from meterhouse.model import STAGE, TRIP_FIELDS, TRIP_NATURAL_KEY
from meterhouse.operators.duplicates import find_duplicates
from meterhouse.operators.joins import join_groups
from meterhouse.operators.numbering import first_rows, number_rows
from meterhouse.operators.policy import HAS_TIMES, HAS_VENDOR, HAS_ZONES, IS_PENDING
from meterhouse.sources.scratch import materialize, rebalance, row_count_upper_bound
from meterhouse.sources.warehouse import Warehouse

PREVIEW_ROWS = 10

QUALITY_CHECKS = {
    "null_vendor": "vendorid IS NULL",
    "null_pickup_time": "tpep_pickup_datetime IS NULL",
    "null_pickup_location": "pulocationid IS NULL",
    "invalid_distance": "coalesce(trip_distance < 0, true)",
    "invalid_amount": "coalesce(total_amount < 0, true)",
}

QUALITY_COUNTERS = {
    "total_registros": "count(*)",
    **{name: f"sum({flag(predicate)})" for name, predicate in QUALITY_CHECKS.items()},
}


def stage_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows and each type of null or negative value. Violation counts are null for an empty table."""
    return Warehouse(spark, folder).read(STAGE).select(*named(**QUALITY_COUNTERS))


def stage_preview(
    spark: SparkSession, folder: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` staged rows to inspect how the fields were parsed."""
    staged = Warehouse(spark, folder).read(STAGE).drop(*STAGE.tracking)
    return first_rows(staged, STAGE.key, num_rows).orderBy(STAGE.key).limit(num_rows)


def stage_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pending rows by source file and the first missing field that blocks loading."""
    blocking_conditions = {
        "no_time": f"NOT {HAS_TIMES}",
        "no_zone": f"NOT {HAS_ZONES}",
        "no_vendor": f"NOT {HAS_VENDOR}",
    }
    return (
        Warehouse(spark, folder)
        .read(STAGE)
        .filter(IS_PENDING)
        .groupBy(
            "archivo_origen", *named(state=case_when(blocking_conditions, "ready"))
        )
        .agg(
            *named(
                trips="count(*)",
                first_stage_id="min(stage_id)",
                oldest_load="min(fecha_carga)",
            )
        )
    )


def stage_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency per source file and trip field.

    Numeric and timestamp fields are unpivoted into one integer column so a single scan profiles every field.
    """
    int_conversions = {
        "decimal(10,2)": cents("{}"),
        "timestamp_ntz": "unix_timestamp({})",
        "string": "NULL",
    }
    int_exprs = ", ".join(
        int_conversions.get(dtype, "{}").format(name)
        for name, dtype in TRIP_FIELDS.items()
    )
    field_names = ", ".join(f"'{name}'" for name in TRIP_FIELDS)
    text_expr = f"IF(field = {list(TRIP_FIELDS).index('store_and_fwd_flag')}, store_and_fwd_flag, NULL)"
    is_not_null = "(number IS NOT NULL OR text IS NOT NULL)"
    return (
        Warehouse(spark, folder)
        .read(STAGE)
        .selectExpr(
            "archivo_origen",
            "store_and_fwd_flag",
            f"posexplode(array({int_exprs})) AS (field, number)",
        )
        .groupBy("archivo_origen", "field", "number", *named(text=text_expr))
        .count()
        .groupBy("archivo_origen", *named(column_name=f"array({field_names})[field]"))
        .agg(
            *named(
                row_count="sum(count)",
                null_count=f"sum(IF({is_not_null}, 0, count))",
                distinct_count=f"count_if({is_not_null})",
                top_count=f"max(IF({is_not_null}, count, 0))",
            )
        )
    )


def stage_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows that duplicate an earlier row on all 18 trip fields, flagging same-file duplicates."""
    duplicates = find_duplicates(
        Warehouse(spark, folder).read(STAGE),
        "stage_id",
        list(TRIP_FIELDS),
        ["archivo_origen"],
    )
    same_file = "archivo_origen <=> original_archivo_origen AS same_file"
    return duplicates.selectExpr(
        "stage_id", "original_id AS original_stage_id", "copies", same_file
    )


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund (a trip with a negative total) to the charge it reverses, if any.

    Within each trip natural key and absolute amount, the k-th refund matches the k-th charge in ID order.
    Only charges with a candidate refund are ranked, and pairing on rank keeps matches one-to-one.
    """
    match_keys = [*TRIP_NATURAL_KEY, "amount"]
    staged = Warehouse(spark, folder).read(STAGE)
    refunds = staged.filter("total_amount < 0")
    matchable_trips = staged.filter(
        f"total_amount <> 0 AND {all_not_null(TRIP_NATURAL_KEY)}"
    ).selectExpr(
        "stage_id",
        *TRIP_NATURAL_KEY,
        "total_amount",
        "abs(total_amount) AS amount",
        "total_amount < 0 AS is_refund",
    )
    refund_keys = matchable_trips.filter("is_refund").select(*match_keys).distinct()
    candidates = materialize(
        rebalance(join_groups(matchable_trips, refund_keys, match_keys, "stage_id"))
    )
    pairs = (
        number_rows(
            candidates,
            "place",
            ["stage_id"],
            within=[*match_keys, "is_refund"],
            count=row_count_upper_bound(candidates),
        )
        .groupBy(*match_keys, "place")
        .agg(
            *named(
                refund_stage_id="min(stage_id) FILTER (WHERE is_refund)",
                charge_stage_id="min(stage_id) FILTER (WHERE NOT is_refund)",
                total_amount="min(total_amount)",
            )
        )
        .filter("refund_stage_id IS NOT NULL")
        .select("refund_stage_id", "charge_stage_id", "total_amount")
    )
    null_key_refunds = refunds.filter(f"NOT {all_not_null(TRIP_NATURAL_KEY)}")
    return union_all(
        [
            pairs,
            null_key_refunds.selectExpr("stage_id AS refund_stage_id", "total_amount"),
        ]
    )
