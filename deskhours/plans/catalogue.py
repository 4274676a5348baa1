"""Registry of the named queries and their SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deskhours.plans import (
    access,
    arrivals,
    desk_time,
    live,
    log_upkeep,
    payroll,
    predictions,
    presence,
    reporting,
    timesheets,
)
from deskhours.settings import names

_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: names,
}
_QUERY_MODULES = (
    timesheets,
    reporting,
    log_upkeep,
    desk_time,
    arrivals,
    presence,
    payroll,
    access,
    predictions,
    live,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the ``<NAME>_SQL`` constant of each query that has one, keyed by query name."""
    definitions = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in get_queries().items()
    }
    return {name: sql for name, sql in definitions.items() if sql}


def parameters(query_name: str, raw_values: Mapping[str, str]) -> dict[str, Any]:
    """Parse values for a query's optional parameters, using the type of each default."""
    _, _, *optional = inspect.signature(get_queries()[query_name]).parameters.values()
    parsers = {
        parameter.name: _PARAMETER_PARSERS[type(parameter.default)]
        for parameter in optional
    }
    if unknown := sorted(raw_values.keys() - parsers.keys()):
        known = ", ".join(parsers) or "none"
        raise ValueError(
            f"{query_name} has no parameter {', '.join(unknown)}; it has: {known}"
        )
    return {key: parsers[key](value) for key, value in raw_values.items()}
