"""Warehouse storage: a folder of Parquet tables with immutable data files and atomic commits.

    <folder>/<table>.parquet                    an externally imported table
    <folder>/<table>/part=<n>-add-<commit>/     rows appended by one write
    <folder>/<table>/part=<n>-full-<commit>/    a full overwrite that supersedes all earlier parts
    <folder>/_commits/<commit>[.<label>]        commit marker, written last; makes its parts visible

A job that fails mid-write therefore leaves every table unchanged, and a DataFrame keeps reading
its original snapshot even while its table is overwritten. Each table has one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cached_property, partial
from itertools import groupby
from types import MappingProxyType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import current_run_time, wall_time
from meterhouse.functions.columns import literal, named, union_all
from meterhouse.model import (
    CLOCK_COLUMNS,
    FACTS,
    LOAD_LOG,
    STAGE,
    WITHDRAWALS,
    Table,
    to_ddl,
)
from meterhouse.session import run_concurrently
from meterhouse.sources.amendments import LoadState, latest_revisions, without_withdrawn
from meterhouse.sources.files import HadoopFileSystem

TableData = Mapping[Table, DataFrame]

_NO_TABLE_DATA: TableData = MappingProxyType({})
_COMMITS_DIR = "_commits"
_ORIGIN_FILE = "_origin.json"
_RESET_MARKER = "started-over"
_PART_PATTERN = re.compile(r"part=(?P<number>\d+)-(?P<kind>add|full)-(?P<commit>\w+)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_AMENDMENTS = {STAGE: (LOAD_LOG, WITHDRAWALS[STAGE]), FACTS: (WITHDRAWALS[FACTS],)}


class ConcurrentWriteError(Exception):
    """Raised when another job commits to a table during a write. Detection is best-effort; no lock is held."""


def conform_to_schema(
    rows: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Select and cast columns to match the table's schema exactly.

    Missing columns get their declared default, or null. Load and audit timestamps default to ``now``,
    falling back to the current run time. Explicit nulls are preserved.
    """
    input_columns = set(map(str.lower, rows.columns))
    defaults = {
        **dict.fromkeys(CLOCK_COLUMNS, wall_time(now or current_run_time())),
        **table.defaults,
    }
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in table.stored_columns.items()
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).filter("false"), table)


class Warehouse:
    """Reads and writes the tables stored under one root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.folder = self._files.absolute(str(folder))

    def exists(self, table: Table) -> bool:
        return bool(self._parts(table))

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read the table's current snapshot. A missing table raises ``FileNotFoundError`` unless ``missing_ok``."""
        df = self._standing(
            table, self._parts(table) if missing_ok else self._existing_parts(table)
        )
        if table.revised_by:
            return latest_revisions(df, table)
        return self.load_state().apply(df) if table is STAGE else df

    def load_state(self) -> LoadState:
        """Read the load log, which has one row per load since staging was last overwritten, reset or compacted."""
        return LoadState(self.read(LOAD_LOG).collect() if self.exists(LOAD_LOG) else [])

    def log_load(
        self, first_id: int, last_id: int, condition: str, now: datetime
    ) -> None:
        """Log a load, marking staged rows in the ID range that match ``condition`` as processed at ``now``."""
        entry = {
            "entry_no": self.highest_key(LOAD_LOG) + 1,
            "first_id": first_id,
            "last_id": last_id,
        }
        values = {
            name: literal(value)
            for name, value in {**entry, "condition": condition}.items()
        }
        self.append(
            LOAD_LOG,
            self.spark.sql("SELECT 1").select(
                *named(**values, processed_at=wall_time(now))
            ),
        )

    def log_reset(self) -> None:
        """Log a reset, marking all currently staged rows as unprocessed."""
        self.replace(
            LOAD_LOG,
            self.read(STAGE).selectExpr(
                "1 AS entry_no", "coalesce(max(stage_id), 0) AS last_id"
            ),
        )

    def stored_types(self, table: Table) -> dict[str, str]:
        """Return the column types in the table's Parquet files, regardless of the declared schema."""
        return dict(self.spark.read.parquet(self._existing_parts(table)[0]).dtypes)

    def highest_key(self, table: Table, column: str | None = None) -> int:
        """Return the maximum of the primary key or ``column``, or 0 if the table is empty.

        Values increase with each append, so the scan stops at the newest part that has one.
        """
        for part in reversed(self._parts(table)):
            max_key = (
                self._open(table, [part])
                .selectExpr(f"max({column or table.key})")
                .first()[0]
            )
            if max_key is not None:
                return max_key
        return 0

    def edition(self, table: Table) -> str:
        """Return a version ID that changes on overwrites and deletes, but not on appends."""
        withdrawal_parts = (
            self._parts(WITHDRAWALS[table]) if table in WITHDRAWALS else []
        )
        return "+".join(
            map(
                posixpath.basename,
                [self._existing_parts(table)[0], *withdrawal_parts[-1:]],
            )
        )

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows atomically. Later runs can check for this write with ``has_commit(label)``."""
        self.commit(appended={table: rows}, label=label)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.commit(replaced={table: rows})

    def commit(
        self,
        appended: TableData = _NO_TABLE_DATA,
        replaced: TableData = _NO_TABLE_DATA,
        label: str | None = None,
    ) -> None:
        """Append to some tables and overwrite others in a single atomic commit."""
        tables_to_clear = (
            amendment for table in replaced for amendment in _AMENDMENTS.get(table, ())
        )
        replaced = {
            **replaced,
            **{
                table: empty_table(self.spark, table)
                for table in filter(self.exists, tables_to_clear)
            },
        }
        commit_id = uuid4().hex
        parts_before = {table: self._parts(table) for table in (*appended, *replaced)}
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, df, "add", commit_id)
                for table, df in appended.items()
            ),
            *(
                partial(self._write, table, df, "full", commit_id)
                for table, df in replaced.items()
            ),
        )
        if conflicts := [
            table.name
            for table in parts_before
            if self._parts(table) != parts_before[table]
        ]:
            raise ConcurrentWriteError(
                f"another job changed {', '.join(conflicts)} meanwhile; run this one again"
            )
        self._files.create(self._marker(commit_id, label))

    def start_over(self, tables: Iterable[Table]) -> None:
        """Truncate the tables atomically and start a new ``generation``."""
        self.commit(
            replaced={table: empty_table(self.spark, table) for table in tables},
            label=_RESET_MARKER,
        )

    @property
    def generation(self) -> int:
        """The number of times the warehouse has been reset. A streaming checkpoint is valid for one generation."""
        return list(self._commits().values()).count(_RESET_MARKER)

    def has_commit(self, label: str) -> bool:
        return label in self._commits().values()

    def read_commit(self, table: Table, label: str) -> DataFrame:
        """Read the rows appended under ``label`` as originally written, excluding any withdrawn since."""
        commit_ids = tuple(
            commit_id
            for commit_id, commit_label in self._commits().items()
            if commit_label == label
        )
        return self._standing(
            table, [part for part in self._parts(table) if part.endswith(commit_ids)]
        )

    def superseded(self, table: Table) -> list[str]:
        """List the folders of overwritten or uncommitted parts, which are safe to delete while no job is running."""
        table_dir = f"{self.folder}/{table.name}"
        all_parts = [
            f"{table_dir}/{name}"
            for name in self._files.names(table_dir)
            if _PART_PATTERN.fullmatch(name)
        ]
        return sorted(set(all_parts) - set(self._parts(table)))

    def spent_markers(self, tables: Iterable[Table]) -> list[str]:
        """List commit markers that no current part of ``tables`` references. Deleting them keeps listings short.

        Reset markers are retained because they determine the generation. Each stream's latest marker
        is also retained, since that micro-batch may be replayed.
        """
        active_ids = {
            part.rpartition("-")[2] for table in tables for part in self._parts(table)
        }
        commits, latest_batch_ids = self._commits(), {}
        for stream, _, batch_id in (
            label.rpartition("-") for label in commits.values()
        ):
            if batch_id.isdigit():
                latest_batch_ids[stream] = max(
                    int(batch_id), latest_batch_ids.get(stream, 0)
                )
        retained_labels = {
            _RESET_MARKER,
            *(f"{stream}-{batch_id}" for stream, batch_id in latest_batch_ids.items()),
        }
        stale_ids = (
            commit_id
            for commit_id, label in commits.items()
            if commit_id not in active_ids and label not in retained_labels
        )
        return [self._marker(commit_id, commits[commit_id]) for commit_id in stale_ids]

    def branch(self, folder: str, tables: Iterable[Table]) -> Warehouse:
        """Create a new warehouse as a zero-copy clone of the current snapshot of ``tables``.

        Later changes to either warehouse are not visible in the other.
        """
        tables = list(tables)
        if STAGE in tables:
            tables.append(LOAD_LOG)
        self._files.create(
            f"{folder}/{_ORIGIN_FILE}",
            json.dumps({table.name: self._parts(table) for table in tables}),
        )
        return Warehouse(self.spark, folder)

    @cached_property
    def _origin(self) -> dict[str, list[str]]:
        """The part paths inherited from the parent warehouse, keyed by table name."""
        path = f"{self.folder}/{_ORIGIN_FILE}"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _marker(self, commit_id: str, label: str | None) -> str:
        return f"{self.folder}/{_COMMITS_DIR}/{commit_id}" + (
            f".{label}" if label else ""
        )

    def _commits(self) -> dict[str, str]:
        markers = (
            name.partition(".")
            for name in self._files.names(f"{self.folder}/{_COMMITS_DIR}")
        )
        return {commit_id: label for commit_id, _, label in markers}

    def _parts(self, table: Table) -> list[str]:
        """Return the part paths in the table's current snapshot, oldest first."""
        imported_path = f"{self.folder}/{table.name}.parquet"
        parts = self._origin.get(table.name) or (
            [imported_path] if self._files.exists(imported_path) else []
        )
        writes = self._writes(table)
        commits = self._commits() if writes else {}
        for write in writes:
            if write["commit"] in commits:
                path = f"{self.folder}/{table.name}/{write.string}"
                parts = [path] if write["kind"] == "full" else [*parts, path]
        return parts

    def _existing_parts(self, table: Table) -> list[str]:
        parts = self._parts(table)
        if not parts:
            raise FileNotFoundError(f"no table {table.name} in {self.folder}")
        return parts

    def _writes(self, table: Table) -> list[re.Match[str]]:
        names = self._files.names(f"{self.folder}/{table.name}")
        return [match for match in map(_PART_PATTERN.fullmatch, names) if match]

    def _open(self, table: Table, parts: list[str]) -> DataFrame:
        dfs = []
        for base_path, path_group in groupby(parts, posixpath.dirname):
            paths = list(path_group)
            if paths[0].endswith(".parquet"):
                imported_df = self.spark.read.schema(to_ddl(table.columns)).parquet(
                    *paths
                )
                null_tracking_exprs = (
                    f"CAST(NULL AS {data_type}) AS {name}"
                    for name, data_type in table.tracking.items()
                )
                dfs.append(imported_df.selectExpr("*", *null_tracking_exprs))
            else:
                reader = self.spark.read.schema(to_ddl(table.stored_columns)).option(
                    "basePath", base_path
                )
                dfs.append(reader.parquet(*paths).drop("part"))
        return union_all(dfs) if dfs else empty_table(self.spark, table)

    def _standing(self, table: Table, parts: list[str]) -> DataFrame:
        df = self._open(table, parts)
        if table in WITHDRAWALS and self.exists(WITHDRAWALS[table]):
            return without_withdrawn(df, table, self.read(WITHDRAWALS[table]))
        return df

    def _write(
        self, table: Table, rows: DataFrame, write_mode: str, commit_id: str
    ) -> None:
        part_number = 1 + max(
            (int(write["number"]) for write in self._writes(table)), default=0
        )
        path = f"{self.folder}/{table.name}/part={part_number:08d}-{write_mode}-{commit_id}"
        rows = conform_to_schema(rows, table)
        if table.partition_by is None:
            rows.write.parquet(path)
            return
        rows.write.partitionBy(table.partition_by).parquet(path)
        if not any(
            name.startswith(table.partition_by) for name in self._files.names(path)
        ):
            # An empty partitioned write produces no data files, so add one for other tools to read the schema from.
            empty_df = rows.drop(table.partition_by).limit(0)
            empty_df.write.parquet(f"{path}/{table.partition_by}={_NULL_PARTITION}")
