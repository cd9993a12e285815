"""Entry points for every job and analysis: `query(spark, data)` returns a DataFrame.

`data` is a folder of input tables or a `Warehouse`, and is never modified. A query that wraps a
write job runs the whole job in a new warehouse in the shared scratch folder. Use queries for dry
runs; to persist a job's output, run its plan or stream instead.

Each `<area>_sql` module implements the queries of `<area>` in DuckDB SQL, as an independent
reference that the tests compare results against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hireloom.queries import (
    applicants,
    bulk,
    campaigns,
    feeds,
    intake,
    postings,
    predictions,
    reports,
    streams,
    vacancies,
)

QUERY_MODULES = (
    intake,
    postings,
    feeds,
    bulk,
    campaigns,
    vacancies,
    applicants,
    reports,
    streams,
    predictions,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
