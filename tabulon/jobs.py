"""The batch jobs by name, for running from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (changes, compare, customers, estimates, feeds, forecast, history, ingest, models, names,
                    nightly, orders, pay, people, quality, standard, star, storage, workloads)

Job = Callable[[SparkSession, str], DataFrame]


def batch_jobs() -> dict[str, Job]:
    """Every job that reads the stored tables under one folder and needs nothing else."""
    modules = [people, pay, orders, customers, names, quality, standard, star, feeds, changes, nightly, compare,
               forecast, history, ingest, estimates, models, storage, workloads]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
