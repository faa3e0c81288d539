"""Data quality monitoring jobs for the raw feeds."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanemart import tables
from lanemart.errors import StaleFeedError
from lanemart.feeds import B2C, ORDER_FEEDS
from lanemart.operators import quality
from lanemart.operators.census import LineCounts
from lanemart.operators.frames import union_labelled
from lanemart.operators.screening import KEPT, compute_outcome_shares, with_outcome
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_freshness(
    source: Source,
    run_date: date,
    required: bool = True,
    census: LineCounts | None = None,
) -> DataFrame:
    """Report whether each order feed has recent lines, and log the stale feeds.

    If freshness is ``required``, a stale feed raises `StaleFeedError`. If ``census`` supplies
    precomputed line counts, the feeds are not rescanned.
    """
    read_feed = census.line_counts if census else source.lines
    lines_by_feed = {feed: read_feed(feed) for feed in ORDER_FEEDS}
    report_df = materialize(quality.compute_source_freshness(lines_by_feed, run_date))
    stale_feeds = sorted(
        report_df.filter("NOT is_fresh").select("feed", "month_start").collect()
    )
    for feed, month in stale_feeds:
        log.error("%s is stale: it has no lines in %s", feed, f"{month:%Y-%m}")
    if stale_feeds and required:
        raise StaleFeedError([feed for feed, _ in stale_feeds])
    return report_df


def append_quality_report(
    source: Source, warehouse: Warehouse, run_date: date, lookback_days: int | None = 1
) -> DataFrame:
    """Append defect counts for the ``lookback_days`` before ``run_date`` to the stored report.

    Pass None to cover all earlier days. Previous run dates are preserved, and rerunning a date
    overwrites its rows. Returns the full stored report.
    """
    report_df = quality.build_quality_report(source.lines(B2C), run_date, lookback_days)
    warehouse.replace_days(tables.QUALITY_REPORT, report_df, [run_date])
    return warehouse.read(tables.QUALITY_REPORT)


def quarantine_exclusions(
    source: Source, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine each order feed's excluded lines, and summarize all lines by app and outcome."""
    lines_by_feed = {
        feed: with_outcome(source.lines(feed), feed, rules) for feed in ORDER_FEEDS
    }
    is_excluded = col("outcome") != KEPT
    warehouse.publish_all(
        {
            tables.get_quarantine_table(feed): df.filter(is_excluded)
            for feed, df in lines_by_feed.items()
        }
    )
    shares = {
        feed.name: compute_outcome_shares(df, feed)
        for feed, df in lines_by_feed.items()
    }
    return union_labelled("feed", shares)
