"""Merge-on-read change records that let small updates and deletes avoid rewriting a large table.

Overwriting or compacting the table merges them into its data files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import named
from meterhouse.model import Table
from meterhouse.operators.joins import broadcast_if_small


class LoadState:
    """The processing status of staged rows, expressed as predicates built from the load log.

    The log has one entry per load, recording its ID range, filter condition and processing timestamp.
    An entry without a timestamp is a reset, which marks all rows up to its last ID as unprocessed.
    """

    def __init__(self, entries: Iterable[Row]) -> None:
        entries = sorted(entries, key=lambda entry: entry.entry_no)
        self._resets = [entry for entry in entries if entry.processed_at is None]
        self._loads = [entry for entry in entries if entry.processed_at is not None]

    def apply(self, staged_df: DataFrame) -> DataFrame:
        """Update ``procesado`` and ``fecha_procesamiento`` to reflect the logged resets and loads."""
        for reset in self._resets:
            staged_df = _with_state(
                staged_df, f"stage_id <= {reset.last_id}L", 0, "NULL"
            )
        if not self._loads:
            return staged_df
        conditions = sorted({load.condition for load in self._loads})
        is_processed = " OR ".join(
            f"({self.searched(condition)} AND {condition})" for condition in conditions
        )
        when_clauses = (
            f"WHEN {_id_range_condition(load.first_id, load.last_id)} AND {load.condition} THEN {wall_time(load.processed_at)}"
            for load in self._loads
        )
        return _with_state(
            staged_df, is_processed, 1, f"CASE {' '.join(when_clauses)} END"
        )

    def searched(self, condition: str) -> str:
        """Return a SQL predicate for the ID ranges already scanned by loads with this condition.

        Overlapping and adjacent ranges are merged, so a stream's micro-batches form a single range.
        """
        ranges: list[list[int]] = []
        for first, last in sorted(
            (load.first_id, load.last_id)
            for load in self._loads
            if load.condition == condition
        ):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        return f"({' OR '.join(_id_range_condition(first, last) for first, last in ranges) or 'false'})"


def _id_range_condition(first_id: int, last_id: int) -> str:
    return f"stage_id >= {first_id}L AND stage_id <= {last_id}L"


def _with_state(
    staged_df: DataFrame, condition: str, processed_flag: int, timestamp_expr: str
) -> DataFrame:
    return staged_df.withColumns(
        {
            "procesado": F.expr(f"IF({condition}, {processed_flag}, procesado)"),
            "fecha_procesamiento": F.expr(
                f"IF({condition}, {timestamp_expr}, fecha_procesamiento)"
            ),
        }
    )


def without_withdrawn(
    df: DataFrame, table: Table, withdrawals_df: DataFrame
) -> DataFrame:
    """Filter out rows from withdrawn source files, up to the table's maximum key at the time of withdrawal."""
    is_withdrawn = F.expr(f"archivo_origen = file_name AND {table.key} <= last_key")
    return df.join(broadcast_if_small(withdrawals_df), is_withdrawn, "left_anti")


def latest_revisions(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate on the table's ``revised_by`` columns, keeping the row with the highest ``revision``."""
    value_columns = ", ".join(
        name for name in table.columns if name not in table.revised_by
    )
    latest_df = df.groupBy(*table.revised_by).agg(
        *named(newest=f"max_by(struct({value_columns}), revision)")
    )
    return latest_df.select(*table.revised_by, "newest.*")
