"""The main jobs: full refresh, incremental refresh and mart-only rebuild."""

import logging
from collections import ChainMap
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from lanemart import tables
from lanemart.feeds import ALL_FEEDS, B2B, B2C, CATALOG, ORDER_FEEDS, Feed
from lanemart.operators import concentration, dimensions, growth, marts
from lanemart.operators.calendars import get_latest_day
from lanemart.operators.census import LineCounts
from lanemart.operators.geography import build_sheet_lookup
from lanemart.plans.facts import load_facts
from lanemart.plans.incremental import find_days_to_refresh, replace_fact_days
from lanemart.plans.manifest import Run, last_load, record_run
from lanemart.plans.postal import (
    find_days_with_changed_pincodes,
    clear_changed_pincodes,
    load_postal,
)
from lanemart.plans.quality import check_freshness
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.session import run_each
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Tables = dict[tables.Table, DataFrame]
_ORDER_FACTS = tuple(tables.FACT_BY_FEED[feed] for feed in ORDER_FEEDS)
# Marts where each day depends only on the same day of one fact table: mart -> (fact, builder).
_DAILY_MART_BUILDERS = {
    tables.DISTRICT_DAILY: (tables.B2C_FACT, marts.district_daily),
    tables.CATEGORY_DAILY: (tables.B2C_FACT, marts.category_daily),
    tables.SUB_CATEGORY_DAILY: (tables.B2C_FACT, marts.sub_category_daily),
    tables.B2B_DISTRICT_DAILY: (tables.B2B_FACT, marts.delivery_daily),
    tables.VOUCHER_DISTRICT_DAILY: (tables.VOUCHER_FACT, marts.delivery_daily),
    tables.LOGISTICS_DISTRICT_DAILY: (
        tables.LOGISTICS_FACT,
        marts.logistics_district_daily,
    ),
    tables.LOGISTICS_CATEGORY_DAILY: (
        tables.LOGISTICS_FACT,
        marts.logistics_category_daily,
    ),
    tables.LOGISTICS_PROVIDERS: (tables.LOGISTICS_FACT, dimensions.logistics_providers),
}


class Profile(StrEnum):
    """A deployment profile, which determines the tables to publish."""

    PRODUCTION = "production"
    STAGING = "staging"

    @property
    def published(self) -> tuple[tables.Table, ...]:
        """The tables written by a full refresh under this profile."""
        return tables.PRODUCTION_TABLES + (
            tables.STAGING_ONLY_TABLES if self is Profile.STAGING else ()
        )


class IncrementalRefreshResult(NamedTuple):
    """All ``stored`` tables after the refresh, and the days ``rebuilt`` in each daily table."""

    stored: Tables
    rebuilt: dict[tables.Table, list[date]]


def full_refresh(
    source: Source,
    warehouse: Warehouse,
    profile: Profile,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> Tables:
    """Rebuild every table of ``profile`` from the raw feeds, and return the stored tables.

    A stale feed fails the run before anything is written. Any failed step fails the run, and only
    successful runs are recorded in the manifest.
    """
    warehouse = warehouse.counting()
    with _log_step_failure("check the sources"):
        line_counts = LineCounts.of(
            {feed: source.lines(feed) for feed in ORDER_FEEDS}, rules
        )
        check_freshness(source, run.at.date(), census=line_counts)
    stored = rebuild_all(source, warehouse, profile, rules, strict, line_counts)
    with _log_step_failure("record the run"):
        record_run(warehouse, run, stored)
    return stored


def rebuild_all(
    source: Source,
    warehouse: Warehouse,
    profile: Profile,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    line_counts: LineCounts | None = None,
) -> Tables:
    """Run the write steps of `full_refresh`. The caller checks the sources and records the run."""
    with _log_step_failure("load the postal table"):
        postal_df = load_postal(source.postal_sheet(), warehouse)
    with _log_step_failure("load the facts"):
        lookup = build_sheet_lookup(postal_df)
        facts = load_facts(
            source,
            lookup,
            warehouse,
            ALL_FEEDS,
            rules,
            strict,
            whole=True,
            census=line_counts,
        )
    stored = {tables.POSTAL: postal_df, **facts}
    stored |= _publish_marts(warehouse, stored, profile)
    clear_changed_pincodes(warehouse)
    return stored


def incremental_refresh(
    source: Source,
    warehouse: Warehouse,
    profile: Profile,
    run: Run,
    landed_since: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> IncrementalRefreshResult:
    """Update the tables from an earlier `full_refresh` with the data that has landed since.

    The result matches a new full refresh using the stored postal table. A feed's fact table and
    daily marts are rebuilt only for days that received new lines or contain a pincode whose
    location has changed; the remaining tables are derived from the marts. The catalog feed has no
    arrival timestamp, so the seller roster is fully reloaded.

    ``landed_since`` defaults to the time of the last successful run. Failed runs are not
    recorded, so the next run reprocesses their data.
    """
    warehouse = warehouse.counting()
    required_tables = {
        tables.POSTAL,
        *_ORDER_FACTS,
        *_DAILY_MART_BUILDERS,
    }.intersection(profile.published)
    for table in required_tables:
        warehouse.finish_interrupted_update(table)
        warehouse.require(table)
    postal = build_sheet_lookup(warehouse.read(tables.POSTAL))
    landed_since = landed_since or last_load(warehouse) or datetime.min
    with _log_step_failure("check the sources"):
        check_freshness(source, run.at.date())

    def refresh_feed(feed: Feed) -> dict[tables.Table, list[date]]:
        lines_df = source.lines(feed)
        fact = tables.FACT_BY_FEED[feed]
        days_with_new_lines = find_days_to_refresh(
            lines_df, feed, warehouse, landed_since, rules
        )
        days = sorted(
            {*days_with_new_lines, *find_days_with_changed_pincodes(warehouse, feed)}
        )
        replace_fact_days(lines_df, feed, postal, warehouse, days, rules)
        daily_marts = _build_daily_marts(
            {fact: warehouse.read_days(fact, days)}, profile
        )
        run_each(
            source.spark,
            lambda mart: warehouse.replace_days(mart, daily_marts[mart], days),
            daily_marts,
        )
        return dict.fromkeys([fact, *daily_marts], days)

    with _log_step_failure("refresh the facts and the daily marts"):
        rebuilt_days = dict(
            ChainMap(*run_each(source.spark, refresh_feed, ORDER_FEEDS))
        )
        stored = {table: warehouse.read(table) for table in required_tables}
        stored |= load_facts(source, postal, warehouse, [CATALOG], rules)
    with _log_step_failure("build the summaries"):
        stored |= warehouse.publish_all(_build_summaries(stored, profile))
    with _log_step_failure("record the run"):
        record_run(warehouse, run, stored)
        clear_changed_pincodes(warehouse)
    return IncrementalRefreshResult(stored, rebuilt_days)


def rebuild_marts(warehouse: Warehouse, profile: Profile, run: Run) -> Tables:
    """Rebuild the marts and dimensions of ``profile`` from the stored facts, and return them.

    A missing fact table fails the run before anything is written.
    """
    facts = {table: warehouse.read(table) for table in (tables.POSTAL, *_ORDER_FACTS)}
    stored = _publish_marts(warehouse, facts, profile)
    with _log_step_failure("record the run"):
        record_run(warehouse, run, stored)
    return stored


def _publish_marts(warehouse: Warehouse, facts: Tables, profile: Profile) -> Tables:
    with _log_step_failure("build the daily marts"):
        daily_marts = warehouse.publish_all(_build_daily_marts(facts, profile))
    with _log_step_failure("build the summaries"):
        return daily_marts | warehouse.publish_all(
            _build_summaries(facts | daily_marts, profile)
        )


def _build_daily_marts(facts: Tables, profile: Profile) -> Tables:
    repartitioned = {
        fact: marts.repartition_by_day_and_lane(df)
        for fact, df in facts.items()
        if fact.has_lanes
    }
    return {
        mart: build(repartitioned[fact] if mart.has_lanes else facts[fact])
        for mart, (fact, build) in _DAILY_MART_BUILDERS.items()
        if mart in profile.published and fact in facts
    }


def _build_summaries(stored: Tables, profile: Profile) -> Tables:
    """Build the summary and dimension tables, reading daily marts instead of facts if possible."""
    daily_marts = {
        feed: stored[table] for feed, table in tables.DAILY_MART_BY_FEED.items()
    }
    providers_df = stored[tables.LOGISTICS_PROVIDERS]
    summaries = {
        tables.DISTRICT_MONTHLY: marts.district_monthly(daily_marts),
        tables.DIM_DATES: dimensions.dim_dates(
            {feed: daily_marts[feed] for feed in (B2C, B2B)}
        ),
        tables.DIM_DISTRICTS: dimensions.dim_districts(stored[tables.POSTAL]),
        tables.MONTHLY_LOGISTICS_PROVIDERS: dimensions.monthly_roster(providers_df),
    }
    if tables.SELLER_ROSTER in stored:
        summaries[tables.MONTHLY_SELLERS] = dimensions.monthly_roster(
            stored[tables.SELLER_ROSTER]
        )
    if profile == Profile.STAGING:
        fact_df = stored[tables.B2C_FACT]
        as_of = get_latest_day(daily_marts[B2C])
        category_df = stored[tables.CATEGORY_DAILY]
        sub_category_df = stored[tables.SUB_CATEGORY_DAILY]
        summaries |= {
            tables.CATEGORY_PENETRATION: marts.category_penetration(
                category_df, sub_category_df
            ),
            tables.DIM_CATEGORIES: dimensions.dim_categories(sub_category_df),
            tables.DISTRICT_GROWTH: growth.district_growth(daily_marts[B2C], as_of),
            tables.SUB_CATEGORY_GROWTH: growth.sub_category_growth(
                sub_category_df, as_of
            ),
            tables.SELLER_CONCENTRATION: concentration.seller_concentration(
                fact_df, as_of
            ),
        }
    return summaries


@contextmanager
def _log_step_failure(name: str) -> Iterator[None]:
    log.info("starting to %s", name)
    try:
        yield
    except Exception as error:
        log.error("failed to %s: %s", name, error)
        raise
