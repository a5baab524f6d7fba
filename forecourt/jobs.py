"""Every named job, for running them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import (copies, history, ingest, lookups, mutations, notes, reports, staging, streams,
                             workload)

Job = Callable[..., DataFrame]

MODULES = (lookups, reports, mutations, history, staging, ingest, notes, copies, workload, streams)


def all_jobs() -> dict[str, Job]:
    """Job name -> function of (spark, data_dir, **params), from the plans modules."""
    jobs: dict[str, Job] = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            own = callable(fn) and getattr(fn, "__module__", "") == module.__name__
            if own and not name.startswith("_") and _takes_data_dir(fn):
                jobs[name] = fn
    return jobs


def _takes_data_dir(fn) -> bool:
    """A job takes (spark, data_dir) and gives every other parameter a default."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    if [p.name for p in params[:2]] != ["spark", "data_dir"]:
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    jobs = all_jobs()
    if name not in jobs:
        raise KeyError(f"unknown job {name}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, data_dir, **params)
