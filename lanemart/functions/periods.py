"""Month-to-date and week-to-date comparison periods for growth reports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    datediff,
    last_day,
    least,
    trunc,
)

_LABEL_FORMAT = "MMM dd, yyyy"


class Period(NamedTuple):
    """An inclusive date range."""

    first: Column
    last: Column

    def contains(self, date_column: str = "order_date") -> Column:
        """Return true if ``date_column`` falls within the period."""
        return col(date_column).between(self.first, self.last)

    def label(self, separator: str) -> Column:
        """Format the period for display, e.g. ``Mar 01, 2024 to Mar 31, 2024``."""
        return concat_ws(separator, *(date_format(day, _LABEL_FORMAT) for day in self))


def month_periods(as_of: Column, clamp: bool = False) -> dict[str, Period]:
    """Return the current and previous month-to-date periods, of equal length, for ``as_of``.

    After a short month, the previous period can overflow into the current month: for 31 March 2024
    it ends on 2 March. Set ``clamp`` to cap it at the end of its own month.
    """
    current_start = trunc(as_of, "month")
    previous_start = add_months(current_start, -1)
    previous_end = date_add(previous_start, datediff(as_of, current_start))
    if clamp:
        previous_end = least(previous_end, last_day(previous_start))
    return {
        "current_mtd": Period(current_start, as_of),
        "prev_mtd": Period(previous_start, previous_end),
    }


def week_periods(as_of: Column) -> dict[str, Period]:
    """Return the week-to-date period (Monday to ``as_of``) and the same days one week earlier."""
    week_start = trunc(as_of, "week")
    return {
        "current_wtd": Period(week_start, as_of),
        "prev_wtd": Period(date_sub(week_start, 7), date_sub(as_of, 7)),
    }


def growth_periods(as_of: Column, clamp: bool = False) -> dict[str, Period]:
    """Return all four periods used by the district growth report."""
    return month_periods(as_of, clamp) | week_periods(as_of)
