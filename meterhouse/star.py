"""Query the star schema by joining facts to their dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import Period
from meterhouse.functions.money import money_sum
from meterhouse.model import (
    CALENDAR,
    DIMENSIONS,
    DROPOFF_ZONE,
    FACTS,
    PICKUP_TIME,
    PICKUP_ZONE,
    STAGE,
    DimensionRole,
    Table,
)
from meterhouse.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse

Labels = Mapping[DimensionRole, Sequence[str]]

PICKUP_DATE = "CAST(fecha_completa AS DATE) AS pickup_date"

# The two measures most reports use, aggregated from facts or rolled up from pre-aggregated rows.
TRIPS_AND_REVENUE = {"trips": "count(*)", "revenue": money_sum("monto_total_usd")}
SUMMED_TRIPS_AND_REVENUE = {"trips": "sum(trips)", "revenue": money_sum("revenue")}

# A route is a (pickup, dropoff) zone pair. These are its foreign keys in the fact table and its report labels.
ROUTE_KEYS = (PICKUP_ZONE.key, DROPOFF_ZONE.key)
ROUTE_IDS = ("pickup_location_id", "dropoff_location_id")
ROUTE_LABELS = {
    PICKUP_ZONE: ["location_id AS pickup_location_id"],
    DROPOFF_ZONE: ["location_id AS dropoff_location_id"],
}


class StarSchema:
    """A read-only view of a warehouse that opens each table once and reuses its DataFrame.

    If ``period`` is set, facts are filtered to known pickup times within it and other date partitions are pruned.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period | None = None
    ) -> None:
        self._warehouse = Warehouse(spark, folder)
        self._period = period
        self._tables: dict[Table, DataFrame] = {}

    def table(self, table: Table) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._warehouse.read(table)
        return self._tables[table]

    @property
    def facts(self) -> DataFrame:
        return self.trips({})

    @property
    def staging(self) -> DataFrame:
        return self.table(STAGE)

    @property
    def dimensions(self) -> dict[Table, DataFrame]:
        return {table: self.table(table) for table in DIMENSIONS}

    def label(
        self, df: DataFrame, labels: Labels, keep_unknown: bool = False
    ) -> DataFrame:
        """Join facts or per-key aggregates to their dimensions, adding the expressions listed for each role.

        Unmatched rows are dropped, or kept with null attributes if ``keep_unknown`` is set.
        """
        join_type = "left" if keep_unknown else "inner"
        is_fact_grain = FACTS.key in df.columns
        for role, expressions in labels.items():
            dimension_df = self._members(role, expressions)
            if is_fact_grain:
                df = lookup_join(df, dimension_df, [role.key], FACTS.key, join_type)
            else:
                df = df.join(broadcast_if_small(dimension_df), role.key, join_type)
        return df

    def trips(self, labels: Labels, keep_unknown: bool = False) -> DataFrame:
        """Return the facts enriched with the requested dimension attributes."""
        facts_df, labels = self.table(FACTS), dict(labels)
        if self._period:
            # Imported facts have no date partition, so the calendar join applies the exact period filter.
            facts_df = facts_df.filter(
                f"{FACTS.partition_by} IS NULL OR {self._period.touches(FACTS.partition_by)}"
            )
            facts_df = self.label(facts_df, {PICKUP_TIME: labels.pop(PICKUP_TIME, [])})
        return self.label(facts_df, labels, keep_unknown)

    def _members(self, role: DimensionRole, expressions: Sequence[str]) -> DataFrame:
        """Select the join key and attributes of a role's dimension, filtering pickup times to the period if set.

        The filtered calendar may be small enough to broadcast even when the full calendar is not.
        """
        columns = [f"{role.dimension.key} AS {role.key}", *expressions]
        if role is not PICKUP_TIME or not self._period:
            return self.table(role.dimension).selectExpr(*columns)
        calendar_df = (
            self.table(CALENDAR)
            .filter(self._period.holds(CALENDAR.natural_key))
            .selectExpr(*columns)
        )
        return (
            calendar_df if is_broadcastable(calendar_df) else materialize(calendar_df)
        )
