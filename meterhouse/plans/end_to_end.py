"""End-to-end pipelines that load a warehouse from a landing directory of CSV files."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.analytics.revenue import vendor_summary
from meterhouse.operators.policy import LENIENT, STRICT, LoadPolicy
from meterhouse.plans.dimensions import add_codes, extend_calendar, update_dimensions
from meterhouse.plans.facts import load_facts
from meterhouse.plans.setup import create_tables
from meterhouse.plans.staging import reload_staging
from meterhouse.quality.constraints import require_no_orphans
from meterhouse.session import run_concurrently
from meterhouse.sources.files import HadoopFileSystem
from meterhouse.sources.seeds import STANDARD_CODES
from meterhouse.sources.warehouse import Warehouse
from meterhouse.sources.zone_list import read_zone_list
from meterhouse.streaming.loads import load_arriving_files


def build_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    zone_file: str | None,
    first_day: date,
    last_day: date,
    now: datetime,
    policy: LoadPolicy = STRICT,
) -> None:
    """Run a full load: recreate the tables, stage the files, load dimensions and facts, and check foreign keys.

    Both input paths are checked first, so a mistyped path leaves an existing warehouse untouched.
    """
    if not HadoopFileSystem(warehouse.spark).exists(landing_dir):
        raise FileNotFoundError(f"no landing folder {landing_dir}")
    zone_list = read_zone_list(warehouse.spark, zone_file)
    create_tables(warehouse, "replace")
    reload_staging(warehouse, landing_dir, now)
    update_dimensions(warehouse, zone_list, first_day, last_day, now)
    load_facts(warehouse, policy, now)
    require_no_orphans(warehouse.spark, warehouse.folder)


def vendor_report_from_files(
    warehouse: Warehouse,
    landing_dir: str,
    zone_file: str | None,
    first_day: date,
    last_day: date,
    now: datetime,
) -> DataFrame:
    """Build the warehouse at hourly grain from pickups in the date range, and return the vendor summary."""
    policy = LENIENT.between(first_day, last_day + timedelta(days=1))
    build_warehouse(warehouse, landing_dir, zone_file, first_day, last_day, now, policy)
    return vendor_summary(warehouse.spark, warehouse.folder)


def load_month(
    warehouse: Warehouse,
    landing_dir: str,
    first_day: date,
    last_day: date,
    now: datetime,
) -> None:
    """Run the monthly incremental load: add the month to the calendar, then stage and load new files."""
    create_tables(warehouse, "keep")
    run_concurrently(
        warehouse.spark,
        partial(extend_calendar, warehouse, first_day, last_day, now),
        partial(add_codes, warehouse, STANDARD_CODES, now),
    )
    load_arriving_files(warehouse, landing_dir, now=now)
