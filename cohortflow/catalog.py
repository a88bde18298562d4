"""Discovery of runnable queries and lookup of their equivalent DuckDB SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from cohortflow.plans import (
    attribution,
    incremental,
    ingest,
    layers,
    modelling,
    profiles,
    quality,
    reports,
    study,
)
from cohortflow.streaming import events, mortgages

Query = Callable[..., DataFrame]

MODULES = (
    ingest,
    layers,
    reports,
    profiles,
    quality,
    attribution,
    study,
    modelling,
    incremental,
    events,
    mortgages,
)


def _is_query_function(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``MODULES`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if _is_query_function(member, module.__name__)
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a DuckDB statement with the shared common table expressions."""
    ctes_path = resources.files("cohortflow.plans") / "sql" / "shared_definitions.sql"
    return f"{ctes_path.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"


def get_equivalent_sql(query: Query) -> str | None:
    """Return DuckDB SQL that reproduces the query from the raw tables, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )
