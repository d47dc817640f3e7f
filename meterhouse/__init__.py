"""A star-schema warehouse of taxi trips on Spark: CSV ingest, dimensions, fact loads, checks and reports."""

from meterhouse.operators.policy import LENIENT, STRICT, LoadPolicy
from meterhouse.sources.warehouse import Warehouse

__all__ = ["LENIENT", "STRICT", "LoadPolicy", "Warehouse"]
