"""Discovery of named queries and the reference SQL they are tested against."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skygauge.plans import (
    climate,
    deliveries,
    locations,
    models,
    quality,
    reports,
    sky,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    deliveries,
    reports,
    locations,
    sky,
    statistics,
    climate,
    quality,
    models,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by topic."""
    return {
        name: query
        for topic in TOPICS
        for name, query in vars(topic).items()
        if inspect.isfunction(query)
        and query.__module__ == topic.__name__
        and name[0] != "_"
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the query's brute-force DuckDB reference SQL, or return ``None`` if it has none.

    The SQL expects each input table to be registered as a view of the same name.
    """
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs shared by the reference SQL files to ``statement``."""
    shared_ctes = (resources.files(__package__) / "shared_tables.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
