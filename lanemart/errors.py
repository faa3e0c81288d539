"""Exceptions that abort a job."""

from collections.abc import Sequence
from datetime import date


class LanemartError(Exception):
    """Base class for all lanemart errors."""


class ConfigurationError(LanemartError):
    """A required setting is missing or invalid."""


class MissingTableError(LanemartError):
    """A stored table does not exist, or its last write did not complete."""


class MalformedLinesError(LanemartError):
    """A strict load encountered an unparseable timestamp or quantity."""


class RowCountError(LanemartError):
    """The geography lookup would change the row count for some days."""

    def __init__(self, feed: str, days: Sequence[date | None]):
        super().__init__(
            f"{feed}: the row count would change on {', '.join(map(str, days))}"
        )
        self.days = tuple(days)


class DatabaseLoadError(LanemartError):
    """A database table does not contain the rows that were written to it."""


class ConvergenceError(LanemartError):
    """An algorithm reached its iteration limit before converging to the required tolerance."""


class StaleFeedError(LanemartError):
    """At least one order feed has no recent rows."""

    def __init__(self, feeds: Sequence[str]):
        super().__init__(f"no recent lines in: {', '.join(feeds)}")
        self.feeds = tuple(feeds)
