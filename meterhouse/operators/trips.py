"""Transform staged trips into facts: look up surrogate keys, derive measures and assign rejection reasons."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import period_number
from meterhouse.functions.columns import case_when, flag, named
from meterhouse.functions.money import or_zero
from meterhouse.model import CALENDAR, MEASURES, ROLES, Measure, Table, roles_of
from meterhouse.operators.joins import is_broadcastable, salted_join
from meterhouse.operators.policy import LoadPolicy

OUT_OF_RANGE = "out_of_range"


def with_surrogate_keys(
    trips: DataFrame, dimensions: Mapping[Table, DataFrame], policy: LoadPolicy
) -> DataFrame:
    """Add the surrogate key for each role of the given dimensions, or null if no member matches.

    Each dimension is first deduplicated to its lowest surrogate key per join key, so lookups never fan out.
    """
    for table, members in dimensions.items():
        can_broadcast = is_broadcastable(members.select(table.key, table.natural_key))
        join_key, min_key = named(
            member=_join_key_sql(table, table.natural_key, policy),
            member_key=f"min({table.key})",
        )
        # A dimension small enough to broadcast is also small enough to be grouped without a shuffle.
        key_lookup = (
            (members.coalesce(1) if can_broadcast else members)
            .groupBy(join_key)
            .agg(min_key)
        )
        for role in roles_of(table):
            role_lookup = key_lookup.withColumnRenamed("member_key", role.key)
            keyed = trips.selectExpr(
                "*",
                f"{_join_key_sql(table, policy.value_of(role.field), policy)} AS member",
            )
            if can_broadcast:
                trips = keyed.join(
                    role_lookup.hint("broadcast"), "member", "left"
                ).drop("member")
            else:
                trips = salted_join(
                    keyed, role_lookup, ["member"], "stage_id", "left"
                ).drop("member")
    return trips


def with_measures(trips: DataFrame, policy: LoadPolicy) -> DataFrame:
    """Add the ten measures, not yet cast to the fact schema. Nulls become 1 for passengers, else 0, except duration."""
    source_exprs = policy.measure_sources
    filled_exprs = {
        **{name: or_zero(expr) for name, expr in source_exprs.items()},
        "duracion_minutos": source_exprs["duracion_minutos"],
        "pasajeros_cantidad": f"coalesce({source_exprs['pasajeros_cantidad']}, 1)",
    }
    return trips.select("*", *named(**filled_exprs))


def clamp_measures(measures_df: DataFrame) -> DataFrame:
    """Clamp each measure to its valid range, and record the number of adjusted measures in ``clamped``."""
    clamped_cols = {
        measure.name: F.expr(
            f"CAST(least(greatest({measure.name}, {measure.low}), {measure.high}) AS {measure.kind})"
        )
        for measure in MEASURES
    }
    clamped_count = " + ".join(flag(_out_of_range_sql(measure)) for measure in MEASURES)
    return measures_df.withColumns({**clamped_cols, "clamped": F.expr(clamped_count)})


def validate_trips(
    trips: DataFrame, dimensions: Mapping[Table, DataFrame], policy: LoadPolicy
) -> DataFrame:
    """Add surrogate keys, measures and ``reason``: the first failed check, or null for a valid trip.

    Key lookups for the given dimensions are checked first, in fact column order, followed by the
    measure ranges.
    """
    measures_df = with_measures(trips, policy)
    if policy.clamps:
        measures_df = clamp_measures(measures_df)
    # Run the range check before the joins so it is evaluated once. After them, a filter on the reason would repeat it.
    checked = measures_df.selectExpr(
        "*", f"{' OR '.join(map(_out_of_range_sql, MEASURES))} AS {OUT_OF_RANGE}"
    )
    lookup_failures = {
        role.name: f"{role.key} IS NULL"
        for role in ROLES
        if role.dimension in dimensions
    }
    reason = case_when({**lookup_failures, OUT_OF_RANGE: OUT_OF_RANGE})
    return with_surrogate_keys(checked, dimensions, policy).selectExpr(
        f"* EXCEPT ({OUT_OF_RANGE})", f"{reason} AS reason"
    )


def outcome(policy: LoadPolicy) -> str:
    """Return SQL for a validated row's load status under the policy: 'loaded', 'rejected' or 'pending'."""
    return case_when(
        {
            "loaded": f"{policy.eligible} AND reason IS NULL",
            "rejected": policy.eligible,
        },
        "pending",
    )


def _join_key_sql(table: Table, expr: str, policy: LoadPolicy) -> str:
    return period_number(expr, policy.grain_minutes) if table is CALENDAR else expr


def _out_of_range_sql(measure: Measure) -> str:
    """Compare with the first out-of-range values. They are integers, which Spark compares faster than decimals."""
    return f"({measure.name} <= {math.ceil(measure.low) - 1} OR {measure.name} >= {math.floor(measure.high) + 1})"
