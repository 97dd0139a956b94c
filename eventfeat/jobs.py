"""Registry of jobs available from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from eventfeat.plans import (
    clicks,
    deliveries,
    feature_tables,
    forecast,
    history,
    loans,
    orders,
)
from eventfeat.plans.profile import (
    distributions,
    estimates,
    labels,
    overview,
    quality,
    reconciliation,
    report,
)
from eventfeat.streaming import activity, alerts, csv_load

Job = Callable[..., DataFrame]

BATCH_MODULES = (feature_tables, forecast, loans, clicks, orders, history, deliveries)
PROFILE_MODULES = (
    report,
    overview,
    distributions,
    labels,
    reconciliation,
    quality,
    estimates,
)
STREAM_MODULES = (activity, alerts, csv_load)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the e-commerce tables, keyed by name."""
    return discover_jobs(*BATCH_MODULES, *PROFILE_MODULES, *STREAM_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
