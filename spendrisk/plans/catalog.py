"""Report discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendrisk.plans import (
    estimates,
    explanations,
    features,
    ingestion,
    monitoring,
    personas,
    portfolio,
    scoring,
    spending,
    streams,
    supervised,
    training,
)

_REPORT_MODULES = (
    ingestion,
    spending,
    features,
    training,
    scoring,
    explanations,
    portfolio,
    monitoring,
    estimates,
    personas,
    supervised,
    streams,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the report modules, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
