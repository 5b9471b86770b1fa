"""Registry of jobs by name. A job is a job module's public function that takes a session and a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from commentlens.plans import (
    audits,
    collector,
    dashboard,
    discovery,
    enrichment,
    estimates,
    insights,
    maintenance,
    models,
    reclassify,
    requests,
    store,
    topics,
)
from commentlens.streaming import (
    handover,
    ingest,
    late,
    processor,
    rebuilding,
    rollups,
    views,
)

BATCH_MODULES = (
    collector,
    enrichment,
    topics,
    reclassify,
    store,
    dashboard,
    insights,
    discovery,
    audits,
    estimates,
)
STREAMING_MODULES = (processor, rebuilding, ingest, rollups, views, handover, late)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = collect_jobs(*BATCH_MODULES, *STREAMING_MODULES, requests, models, maintenance)
