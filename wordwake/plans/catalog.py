"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordwake.plans import (
    association,
    counts,
    estimates,
    geography,
    graph,
    ingest,
    keywords,
    learning,
    matching,
    reports,
    streams,
    timeline,
)

_CORE_MODULES = (ingest, keywords, matching, counts, reports, streams)
_ANALYSIS_MODULES = (association, timeline, geography, graph, estimates, learning)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _CORE_MODULES + _ANALYSIS_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
