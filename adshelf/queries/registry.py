"""Finding the ready-made queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adshelf.queries import (
    estimates,
    evaluation,
    incremental,
    inputs,
    learning,
    rankings,
    reads,
    reports,
    stored_lists,
    streams,
)

AREAS = (
    rankings,
    reads,
    inputs,
    incremental,
    stored_lists,
    reports,
    evaluation,
    streams,
    estimates,
    learning,
)


class Query(NamedTuple):
    """A query, and the DuckDB statement with the same result if there is one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Every public function of the query modules, by its name."""
    return {
        name: Query(function, getattr(area, f"{name.upper()}_SQL", None))
        for area in AREAS
        for name, function in vars(area).items()
        if inspect.isfunction(function)
        and function.__module__ == area.__name__
        and not name.startswith("_")
    }
