"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import (
    audits,
    dashboard,
    layers,
    learning,
    live,
    marts,
    steps,
    storage,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (layers, warehouse, storage, audits, dashboard, marts, live, learning, steps)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
