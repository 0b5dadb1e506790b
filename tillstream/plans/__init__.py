"""Predefined jobs that run on a directory of exported tables.

Every public function takes `(spark, data_dir)` and returns its result as a DataFrame. Jobs that
write tables or run streams do so in a new workspace on shared storage, and never modify the
data directory. `sql/` contains DuckDB reference queries that the tests use to verify the exact results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    audits,
    ingestion,
    insights,
    predictions,
    serving,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            streams,
            serving,
            upkeep,
            audits,
            insights,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }
