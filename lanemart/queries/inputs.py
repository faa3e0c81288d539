"""Shared query inputs: source feeds, business rules, the warehouse and date helpers."""

from datetime import date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanemart.feeds import B2C, Feed
from lanemart.operators.calendars import get_latest_day
from lanemart.operators.facts import build_fact, build_fact_without_geography
from lanemart.operators.geography import build_postal_lookup
from lanemart.operators.joins import Lookup
from lanemart.operators.marts import build_daily_mart, district_monthly
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import create_scratch_dir
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse

DateRange = tuple[date | None, date | None]


def first_of_month(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(max(day.year * 12 + day.month - 1 - months_back, 12), 12)
    return date(year, month + 1, 1)


def get_last_publication_time() -> datetime:
    """Return the last monthly publication time: the start of the month containing yesterday."""
    return datetime.combine(first_of_month(date.today() - timedelta(days=1)), time())


class Inputs:
    """Access to the feeds in ``data_dir`` and the datasets derived from them using ``rules``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.source = Source(spark, str(data_dir))
        self.rules = rules
        self._target = target

    @cached_property
    def postal(self) -> Lookup:
        """The lookup table of valid pincodes."""
        return build_postal_lookup(self.source.postal_sheet())

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``target``, or a temporary one scoped to the Spark application."""
        spark = self.source.spark
        return Warehouse(spark, self._target or create_scratch_dir(spark, "warehouse"))

    def lines(self, feed: Feed, date_range: DateRange = (None, None)) -> DataFrame:
        """Read the raw lines of ``feed``, filtering the scan to the inclusive ``date_range``."""
        return self.source.lines(feed).filter(feed.between(*date_range))

    def kept(self, feed: Feed, date_range: DateRange = (None, None)) -> DataFrame:
        """Return the valid lines, which have the fact table's dates but require no shuffle."""
        return filter_valid_lines(self.lines(feed, date_range), feed, self.rules)

    def fact(self, feed: Feed, date_range: DateRange = (None, None)) -> DataFrame:
        """Build the fact table for ``feed`` without writing it."""
        return build_fact(self.lines(feed, date_range), feed, self.postal, self.rules)

    def unlocated(self, feed: Feed, date_range: DateRange = (None, None)) -> DataFrame:
        """Build the fact table for ``feed`` without geography enrichment."""
        return build_fact_without_geography(
            self.lines(feed, date_range), feed, self.rules
        )

    def monthly(self, *feeds: Feed) -> DataFrame:
        """Build the monthly district mart for ``feeds`` without writing it."""
        return district_monthly(
            {feed: build_daily_mart(feed, self.fact(feed)) for feed in feeds}
        )

    def report_span(self, as_of: date | None, months_back: int) -> tuple[date, date]:
        """Return a report's date range, ending on ``as_of`` (default: the latest order date).

        Recent lines are searched first to avoid scanning the full history of an active feed.
        """
        recent_range = first_of_month(date.today(), 1), None
        as_of = (
            as_of
            or get_latest_day(self.kept(B2C, recent_range))
            or get_latest_day(self.kept(B2C))
        )
        as_of = as_of or date.today()
        return first_of_month(as_of, months_back), as_of
