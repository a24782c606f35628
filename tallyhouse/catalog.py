"""Registry of named queries that can be run on a warehouse folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import queries as models
from tallyhouse.operators import queries as steps
from tallyhouse.plans import queries as jobs
from tallyhouse.reports import queries as reports
from tallyhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(jobs, reports, models, streams, steps)
