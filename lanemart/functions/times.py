"""Date and time helpers. Feed timestamps are timezone-naive, so the session time zone is unused."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    isnull,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    trunc,
    when,
    year,
)

# Exactly yyyy-MM-ddTHH:mm:ss, excluding year 0000. A cast alone would accept many other formats.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string as a timestamp; null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_valid_time(text: Column) -> Column:
    """Return true if `parse_time` can parse ``text``; never null."""
    return parse_time(text).isNotNull()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
        zero,
        zero,
    )


def month_start(date_column: str = "order_date") -> Column:
    """Truncate ``date_column`` to the first day of its month, aliased as ``month_start``."""
    return trunc(date_column, "month").alias("month_start")


def year_and_month(date_column: str = "order_date") -> tuple[Column, Column]:
    """Extract ``order_year`` and ``order_month`` from ``date_column``."""
    return year(date_column).alias("order_year"), month(date_column).alias(
        "order_month"
    )


def month_start_from_parts() -> Column:
    """Build ``month_start`` from a monthly table's ``order_year`` and ``order_month``."""
    return make_date("order_year", "order_month", lit(1)).alias("month_start")


def is_in_dates(
    days: Collection[date | None], date_column: str = "order_date"
) -> Column:
    """Return true if ``date_column`` is in ``days``, where None matches null.

    The list is sent to Spark as one SQL expression; ``isin`` would make a JVM call per date.
    """
    if None in days:
        return isnull(date_column) | is_in_dates(
            [day for day in days if day], date_column
        )
    if not days:
        return lit(False)
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"`{date_column}` IN ({literals})")


def covering_date_ranges(
    days: Collection[date], max_spans: int = 8
) -> list[tuple[date, date]]:
    """Return at most ``max_spans`` date ranges covering ``days``, split at the largest gaps."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return []
    gaps = {
        i: (sorted_days[i] - sorted_days[i - 1]).days
        for i in range(1, len(sorted_days))
    }
    gap_indices = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True)
    starts = [0, *sorted(gap_indices[: max_spans - 1])]
    ends = [*starts[1:], len(sorted_days)]
    return [
        (sorted_days[start], sorted_days[end - 1])
        for start, end in zip(starts, ends, strict=True)
    ]
