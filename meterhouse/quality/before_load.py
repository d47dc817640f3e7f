"""Pre-load checks that predict the outcome of pending trips without loading them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import MINUTES_PER_DAY, minute_number, minute_start
from meterhouse.functions.columns import named, inline_records, union_all
from meterhouse.functions.money import money_sum
from meterhouse.model import CALENDAR, MEASURE_NAMES, ROLES, STAGE, ZONES, roles_of
from meterhouse.operators.calendar import missing_runs
from meterhouse.operators.policy import IS_PENDING, LENIENT, STRICT, LoadPolicy
from meterhouse.operators.trips import (
    clamp_measures,
    validate_trips,
    outcome,
    with_measures,
)
from meterhouse.star import StarSchema


def with_load_outcome(
    star: StarSchema, staged: DataFrame, policy: LoadPolicy, name: str
) -> DataFrame:
    """Add the predicted load outcome as column ``name``, accounting for members the policy would insert first."""
    dimensions = star.dimensions
    if policy.adds_zones:
        del dimensions[ZONES]
    for seed in policy.default_members:
        default_members = seed.frame(staged.sparkSession).selectExpr(
            "*", f"0L AS {seed.table.key}"
        )
        dimensions[seed.table] = union_all([dimensions[seed.table], default_members])
    return validate_trips(staged, dimensions, policy).selectExpr(
        *staged.columns, f"{outcome(policy)} AS {name}"
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate staged rows and amounts by source file and outcome: processed, pending, loadable or rejected."""
    star = StarSchema(spark, folder)
    return (
        with_load_outcome(star, star.staging, STRICT, "if_loaded")
        .groupBy(
            "archivo_origen", *named(outcome="IF(procesado = 1, 'earlier', if_loaded)")
        )
        .agg(*named(trips="count(*)", amount=money_sum("total_amount")))
    )


def compare_policies(
    spark: SparkSession, folder: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Aggregate pending trips and amounts by outcome under a strict load and a lenient load of the given window."""
    star = StarSchema(spark, folder)
    strict_outcomes = with_load_outcome(
        star, star.staging.filter(IS_PENDING), STRICT, "strict_outcome"
    )
    return (
        with_load_outcome(
            star, strict_outcomes, LENIENT.between(start, end), "lenient_outcome"
        )
        .groupBy("strict_outcome", "lenient_outcome")
        .agg(
            *named(
                trips="count(*)",
                amount=money_sum("total_amount"),
                congestion=money_sum("congestion_surcharge"),
            )
        )
    )


def unknown_members_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report pending trip counts and amounts for codes and zones with no dimension match, including nulls."""
    star = StarSchema(spark, folder)
    roles = [role for role in ROLES if role.dimension is not CALENDAR]
    known_codes = union_all(
        star.table(role.dimension).selectExpr(
            f"'{role.field}' AS field_name", f"{role.dimension.natural_key} AS code"
        )
        for role in roles
    )
    unpivot_codes = inline_records(
        {"field_name": f"'{role.field}'", "code": role.field} for role in roles
    )
    return (
        star.staging.filter(IS_PENDING)
        .selectExpr("stage_id", "total_amount", unpivot_codes)
        .groupBy("field_name", "code")
        .agg(
            *named(
                trips="count(*)",
                amount=money_sum("total_amount"),
                first_stage_id="min(stage_id)",
            )
        )
        .join(known_codes, ["field_name", "code"], "left_anti")
    )


def clamp_out_of_range_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible trips with out-of-range measures, clamped to the fact table's limits."""
    trips = with_measures(
        StarSchema(spark, folder).staging.filter(STRICT.eligible), STRICT
    )
    return (
        clamp_measures(trips)
        .filter("clamped > 0")
        .select("stage_id", *MEASURE_NAMES, "clamped")
    )


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing minutes within the calendar and count the staged pickups and drop-offs in each.

    Trips are pre-aggregated by minute, and the range join is restricted to gaps on the same day.
    """
    star = StarSchema(spark, folder)
    minute_exprs = ", ".join(minute_number(role.field) for role in roles_of(CALENDAR))
    counts_by_minute = (
        star.table(STAGE)
        .selectExpr(f"posexplode(array({minute_exprs})) AS (is_dropoff, minute_no)")
        .groupBy("minute_no")
        .agg(
            *named(
                pickups="count_if(is_dropoff = 0)", dropoffs="count_if(is_dropoff = 1)"
            )
        )
    )
    gap_days = f"sequence(floor(first_minute / {MINUTES_PER_DAY}), floor(last_minute / {MINUTES_PER_DAY}))"
    join_condition = f"day_no = floor(minute_no / {MINUTES_PER_DAY}) AND minute_no BETWEEN first_minute AND last_minute"
    return (
        missing_runs(star.table(CALENDAR))
        .selectExpr("*", f"explode({gap_days}) AS day_no")
        .join(counts_by_minute, F.expr(join_condition), "left")
        .groupBy(
            *named(
                gap_start=minute_start("first_minute"),
                gap_end=minute_start("last_minute"),
                minutes="last_minute - first_minute + 1",
            )
        )
        .agg(
            *named(
                pickups="coalesce(sum(pickups), 0)",
                dropoffs="coalesce(sum(dropoffs), 0)",
            )
        )
    )
