"""Shared helpers for dry runs: scratch warehouses, batch replay and default dates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

from meterhouse.model import TRIP_LINES, Table
from meterhouse.sources.files import HadoopFileSystem
from meterhouse.sources.landing import write_files
from meterhouse.sources.scratch import scratch_folder
from meterhouse.sources.warehouse import Warehouse

# The default dates describe a warehouse with January 2019 in staging and the next two months in CSV files.
STAGED_FIRST_DAY = date(2019, 1, 1)
STAGED_LAST_DAY = date(2019, 1, 31)
STAGED_RUN_TIME = datetime(2019, 2, 5)
FILES_FIRST_DAY = date(2019, 2, 1)
FILES_LAST_DAY = date(2019, 3, 31)
FILES_RUN_TIME = datetime(2019, 4, 5)

DELIVERY_COUNT = 2


def create_scratch_branch(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Branch the warehouse at ``folder`` into scratch space, including only the given tables."""
    return Warehouse(spark, folder).branch(scratch_folder(spark, "warehouse"), tables)


def land_files(
    spark: SparkSession, folder: str, lines_table: Table = TRIP_LINES
) -> str:
    """Rebuild CSV files from the raw lines archived in ``folder`` and return the new landing folder."""
    landing_dir = f"{scratch_folder(spark, 'landing')}/files"
    write_files(Warehouse(spark, folder).read(lines_table), landing_dir)
    return landing_dir


class FileFeeder:
    """Simulates file arrival by moving whole ``<column>=<name>`` partitions into a watched ``inbox`` in batches."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._depot = source_dir
        self._entries = {
            unquote(entry.partition("=")[2]): entry
            for entry in self._files.names(source_dir)
            if "=" in entry
        }
        self.inbox = scratch_folder(spark, "inbox")

    @property
    def waiting(self) -> list[str]:
        return sorted(self._entries)

    def deliver(self, names: Iterable[str]) -> None:
        for name in names:
            entry = self._entries.pop(name)
            self._files.move(f"{self._depot}/{entry}", f"{self.inbox}/{entry}")

    def deliveries(self, count: int = DELIVERY_COUNT) -> Iterator[str]:
        """Deliver all pending partitions in ``count`` round-robin batches, yielding the inbox path after each."""
        names = self.waiting
        for batch_index in range(count):
            self.deliver(names[batch_index::count])
            yield self.inbox


def replay_table(
    spark: SparkSession, folder: str, table: Table, count: int = DELIVERY_COUNT
) -> Iterator[str]:
    """Replay all rows of a table in no particular order, yielding the inbox path after each batch.

    Batches are written separately because a single partitioned write would sort each task's rows in memory.
    """
    source_dir = f"{scratch_folder(spark, 'depot')}/rows"
    df = Warehouse(spark, folder).read(table)
    for batch_index in range(count):
        df.filter(
            f"pmod(xxhash64({table.key}), {count}) = {batch_index}"
        ).write.parquet(f"{source_dir}/delivery={batch_index}")
    return FileFeeder(spark, source_dir).deliveries(count)
