"""Registry of reports, quality checks, models and dry runs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("quality", "analytics", "models", "rehearsals")


def reports(*packages: str) -> dict[str, Report]:
    """Discover the packages' public functions that require only ``spark`` and ``folder`` and return a DataFrame."""
    registry = {}
    for package in (
        importlib.import_module(f"meterhouse.{name}") for name in packages or PACKAGES
    ):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_report(function)
                ):
                    registry[name] = function
    return registry


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "folder"]
        and signature.return_annotation == "DataFrame"
    )
