"""Query discovery and parsing of query arguments from strings."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lanemart.errors import ConfigurationError
from lanemart.queries import (
    commerce,
    facts,
    insights,
    jobs,
    marts,
    models,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# String parsers keyed by the parameter's type annotation.
_ARGUMENT_PARSERS = {
    str: str,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[datetime]: lambda text: list(map(datetime.fromisoformat, text.split(","))),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (facts, marts, insights, quality, commerce, models, jobs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def stores_tables(query: Query) -> bool:
    """Return whether ``query`` accepts a ``target`` output directory."""
    return "target" in inspect.signature(query).parameters


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for ``query``."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    arguments = {}
    parsers = {
        p.name: _ARGUMENT_PARSERS[p.annotation]
        for p in parameters
        if p.annotation in _ARGUMENT_PARSERS
    }
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            arguments[name] = parsers[name](raw_value)
        except (KeyError, ValueError) as error:
            supported_args = ", ".join(parsers) or "no arguments"
            raise ConfigurationError(
                f"cannot use {assignment}; the query takes {supported_args}"
            ) from error
    return arguments
