"""Registry of the library's queries and streams, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chartloom.streaming.base import Stream
from chartloom.streaming.current import PersonStream, PrevalenceStream
from chartloom.streaming.ingest import (
    LandingStream,
    OccurrenceStream,
    PatientMatchStream,
)
from chartloom.streaming.monitors import DeliveryMonitor, LandingMonitor

# Each package has a `queries` module whose public functions take a SparkSession and a data folder.
QUERY_PACKAGES = (
    "chartloom.models",
    "chartloom.plans",
    "chartloom.quality",
    "chartloom.vocabulary",
    "chartloom.epidemiology",
    "chartloom.identity",
    "chartloom.patterns",
    "chartloom.learning",
)

STREAM_REGISTRY: dict[str, type[Stream]] = {
    stream.name: stream
    for stream in (
        LandingStream,
        OccurrenceStream,
        PatientMatchStream,
        PersonStream,
        PrevalenceStream,
        LandingMonitor,
        DeliveryMonitor,
    )
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in `QUERY_PACKAGES` order."""
    modules = [
        importlib.import_module(f"{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
