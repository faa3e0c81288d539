"""Incrementally rebuild the days affected by late-arriving lines or an interrupted build."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lanemart import tables
from lanemart.feeds import ORDER_FEEDS, Feed
from lanemart.functions.times import is_in_dates
from lanemart.operators import marts
from lanemart.operators.calendars import create_days_df, list_days
from lanemart.operators.facts import build_fact
from lanemart.operators.frames import union_all
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.session import run_each
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_feeds(
    source: Source,
    postal: Lookup,
    warehouse: Warehouse,
    feeds: Collection[Feed] = ORDER_FEEDS,
    landed_since: datetime | None = None,
    days: Collection[date] = (),
    rules: Rules = DEFAULT_RULES,
) -> dict[Feed, list[date]]:
    """Overwrite ``days`` in the fact tables and district marts.

    If no days are given, `find_days_to_refresh` selects them. Returns the refreshed days per feed.
    """

    def refresh_feed(feed: Feed) -> list[date]:
        lines_df = source.lines(feed)
        pending_days = sorted(days) or find_days_to_refresh(
            lines_df, feed, warehouse, landed_since, rules
        )
        replace_fact_days(lines_df, feed, postal, warehouse, pending_days, rules)
        _replace_mart_days(feed, warehouse, pending_days)
        return pending_days

    days_by_feed = dict(
        zip(feeds, run_each(source.spark, refresh_feed, feeds), strict=True)
    )
    _replace_months(warehouse, days_by_feed)
    return days_by_feed


def find_days_to_refresh(
    lines_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    landed_since: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Return the days with valid lines that arrived at or after ``landed_since``.

    The scan is filtered by arrival time, so its cost scales with the amount of new data. On an
    initial load, or without ``landed_since``, the full feed is scanned for days not yet stored.
    After a failed run, pass the timestamp of the last successful run.
    """
    mart = tables.DAILY_MART_BY_FEED[feed]
    if landed_since is not None and warehouse.has(mart):
        return list_days(
            filter_valid_lines(
                lines_df.filter(feed.landed_since(landed_since)), feed, rules
            )
        )
    stored_days = warehouse.day_folders(tables.FACT_BY_FEED[feed])
    stored_days.intersection_update(list_days(warehouse.read_or_empty(mart)))
    return [
        day
        for day in list_days(filter_valid_lines(lines_df, feed, rules))
        if day not in stored_days
    ]


def refresh_days(
    lines_df: DataFrame,
    feed: Feed,
    postal: Lookup,
    warehouse: Warehouse,
    days: Collection[date],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite ``days`` in a feed's fact and daily mart, and their months in the monthly mart.

    Distinct counts and per-order maxima are not additive, so each day is recomputed from all of
    its lines, old and new. A day with no remaining lines is left empty.
    """
    replace_fact_days(lines_df, feed, postal, warehouse, days, rules)
    _replace_mart_days(feed, warehouse, days)
    _replace_months(warehouse, {feed: days})


def resume_facts(
    source: Source,
    postal: Lookup,
    warehouse: Warehouse,
    feeds: Collection[Feed] = ORDER_FEEDS,
    last_day: date = date.max,
    days_per_step: int = 31,
    rules: Rules = DEFAULT_RULES,
) -> dict[Feed, list[date]]:
    """Build each feed's fact table for the days up to ``last_day`` that no earlier run completed.

    A day is checkpointed only after its files are written. A partition without a checkpoint is
    treated as a partial write and overwritten. An interruption loses at most ``days_per_step``
    days of progress. Returns the days that were built.
    """
    completed_df = union_all(
        read_completed_days(warehouse, feed) for feed in ORDER_FEEDS
    )
    run_number = (completed_df.agg(F.max("built_in_run")).first()[0] or 0) + 1

    def resume_feed(feed: Feed) -> list[date]:
        lines_df = source.lines(feed).filter(feed.between(last=last_day))
        stored_days = {
            day
            for day in warehouse.day_folders(tables.FACT_BY_FEED[feed])
            if day <= last_day
        }
        completed_days = stored_days.intersection(
            list_days(read_completed_days(warehouse, feed))
        )
        pending_days = sorted(
            stored_days.union(list_days(filter_valid_lines(lines_df, feed, rules)))
            - completed_days
        )
        log.info(
            "%s: %d days are complete, %d to build",
            feed.name,
            len(completed_days),
            len(pending_days),
        )
        for days in _steps(pending_days, days_per_step):
            replace_fact_days(lines_df, feed, postal, warehouse, days, rules)
            checkpoint_df = create_days_df(source.spark, days).withColumn(
                "built_in_run", lit(run_number)
            )
            warehouse.append(tables.get_completed_days_table(feed), checkpoint_df)
        return pending_days

    return dict(zip(feeds, run_each(source.spark, resume_feed, feeds), strict=True))


def read_completed_days(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the days completed by `resume_facts`, each with the latest run that built it."""
    checkpoint_df = warehouse.read_or_empty(tables.get_completed_days_table(feed))
    return checkpoint_df.groupBy("order_date").agg(
        F.max("built_in_run").alias("built_in_run")
    )


def replace_fact_days(
    lines_df: DataFrame,
    feed: Feed,
    postal: Lookup,
    warehouse: Warehouse,
    days: Collection[date],
    rules: Rules,
) -> None:
    """Rebuild ``days`` in a feed's fact table from all of their source lines."""
    log.info("%s: replacing %d days", feed.name, len(days))
    fact_df = build_fact(
        lines_df.filter(feed.around(days)), feed, postal, rules, sliced=True
    )
    warehouse.replace_days(
        tables.FACT_BY_FEED[feed], fact_df.filter(is_in_dates(days)), days
    )


def _replace_mart_days(
    feed: Feed, warehouse: Warehouse, days: Collection[date]
) -> None:
    fact_df = warehouse.read_days(tables.FACT_BY_FEED[feed], days)
    mart = tables.DAILY_MART_BY_FEED[feed]
    input_df = marts.repartition_by_day_and_lane(fact_df) if mart.has_lanes else fact_df
    warehouse.replace_days(mart, marts.build_daily_mart(feed, input_df), days)


def _replace_months(
    warehouse: Warehouse, days_by_feed: Mapping[Feed, Collection[date]]
) -> None:
    """Recompute the monthly rollup of each feed's daily mart for the months of the given days."""
    daily_marts, partitions = {}, []
    for feed, days in days_by_feed.items():
        months = {day.replace(day=1) for day in days}
        mart = tables.DAILY_MART_BY_FEED[feed]
        days_to_read = [
            day for day in warehouse.day_folders(mart) if day.replace(day=1) in months
        ]
        daily_marts[feed] = warehouse.read_days(mart, days_to_read)
        _, sub_domain = marts.MONTHLY_TAGS[feed]
        partitions += [(sub_domain, month.year, month.month) for month in months]
    warehouse.replace_partitions(
        tables.DISTRICT_MONTHLY, marts.district_monthly(daily_marts), partitions
    )


def _steps(days: Sequence[date], batch_size: int) -> list[Sequence[date]]:
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]
