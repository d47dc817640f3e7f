"""Validation of raw CSV lines before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.columns import named
from meterhouse.model import PICKUP_TIME, TRIP_FIELDS, TRIP_LINES
from meterhouse.sources import trip_csv
from meterhouse.sources.warehouse import Warehouse

_IS_DATA = f"(line_no > 1 AND NOT {trip_csv.IS_BLANK})"


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with an invalid value or a field count other than 18, including their raw text."""
    return (
        lines.filter(f"{_IS_DATA} AND NOT {trip_csv.IS_REGULAR}")
        # Wrap the split in a generator so it is evaluated once, not once per reference in the filter.
        .selectExpr("*", f"explode(array({trip_csv.VALUES})) AS texts")
        .filter(trip_csv.is_malformed("texts"))
        .selectExpr("*", f"{trip_csv.invalid_fields('texts')} AS invalid")
        .select(
            "file_name",
            "line_no",
            *named(
                field_count="size(texts)",
                invalid_fields="size(invalid)",
                first_invalid="get(invalid, 0)",
            ),
            "line_text",
        )
    )


def csv_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report header validity, line counts and the pickup time range for each CSV file archived in the warehouse."""
    return file_manifest(Warehouse(spark, folder).read(TRIP_LINES))


def file_manifest(lines: DataFrame) -> DataFrame:
    """Report header validity, line counts by type and the pickup time range for each file."""
    return (
        lines.select("*", *named(is_data=_IS_DATA, texts=trip_csv.VALUES))
        .select(
            "*",
            *named(
                pickup=f"IF(is_data, {trip_csv.typed_field(PICKUP_TIME.field, 'texts')}, NULL)"
            ),
        )
        .groupBy("file_name")
        .agg(
            *named(
                header_ok=f"any(line_no = 1 AND {trip_csv.IS_HEADER})",
                data_lines="count_if(is_data)",
                blank_lines="count_if(line_no > 1 AND NOT is_data)",
                short_lines=f"count_if(is_data AND size(texts) < {len(TRIP_FIELDS)})",
                long_lines=f"count_if(is_data AND size(texts) > {len(TRIP_FIELDS)})",
                first_pickup="min(pickup)",
                last_pickup="max(pickup)",
            )
        )
    )
