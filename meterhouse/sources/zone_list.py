"""Read and write the zone lookup CSV, which has a header and ID, borough, name and service zone fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model import ZONE_LIST, to_ddl
from meterhouse.sources.seeds import STARTER_ZONES
from meterhouse.sources.warehouse import empty_table

STARTER = "starter"

# An unquoted empty field is null, a quoted empty field is an empty string, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_zone_list(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the zone CSV at ``path``. Return an empty DataFrame for None, or the sample zones for ``STARTER``."""
    if path is None:
        return empty_table(spark, ZONE_LIST)
    if path == STARTER:
        return STARTER_ZONES.frame(spark)
    return (
        spark.read.schema(to_ddl(ZONE_LIST.columns))
        .options(**_CSV_OPTIONS, multiLine="true", nullValue="\\N")
        .csv(path)
    )


def write_zone_list(zones_df: DataFrame, path: str) -> None:
    """Write zones to a new folder in the CSV format that ``read_zone_list`` expects."""
    zones_df.select(*ZONE_LIST.columns).write.options(**_CSV_OPTIONS).csv(path)
