"""Load each feed's fact table directly from its raw lines."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanemart import tables
from lanemart.errors import MalformedLinesError, RowCountError
from lanemart.feeds import ORDER_FEEDS, Feed
from lanemart.operators.calendars import list_days
from lanemart.operators.census import LineCounts
from lanemart.operators.facts import extract_fact_rows, transform
from lanemart.operators.geography import (
    has_duplicate_pincodes,
    find_row_count_mismatch_days,
)
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_dated_lines, find_malformed_values
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.session import run_each, run_concurrently
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_facts(
    source: Source,
    postal: Lookup,
    warehouse: Warehouse,
    feeds: Collection[Feed] = ORDER_FEEDS,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    whole: bool = False,
    census: LineCounts | None = None,
) -> dict[tables.Table, DataFrame]:
    """Write the fact tables for ``feeds`` and return them.

    Only the day partitions present in the source are overwritten, unless ``whole`` requests a full
    table overwrite. The seller roster is always fully overwritten.

    Unparseable timestamps and quantities are recorded in each feed's ``malformed_lines`` table
    and treated as missing. With ``strict``, they fail the job before any fact table is modified.

    If ``census`` supplies line counts computed from the source under the same rules, each feed is
    read only to build its fact table.
    """
    may_fan_out = has_duplicate_pincodes(postal)
    get_lines_to_validate = census.malformed_lines if census else source.lines
    day_sizes = census.day_sizes if census else {}

    def report_malformed(feed: Feed) -> int:
        table = tables.malformed_lines(feed)
        observation = Observation()
        malformed_df = find_malformed_values(get_lines_to_validate(feed), feed)
        warehouse.replace(
            table, malformed_df.observe(observation, F.count("*").alias("rows"))
        )
        if count := observation.get["rows"]:
            log.warning(
                "%s: %d malformed values, see %s",
                feed.name,
                count,
                warehouse.path(table),
            )
        return count

    def load_fact(feed: Feed) -> DataFrame:
        table = tables.FACT_BY_FEED[feed]
        lines_df = source.lines(feed).filter(feed.between(rules.first_day_of(feed)))
        extracted_df = extract_fact_rows(
            lines_df, feed, rules, sliced=day_sizes.get(feed, True)
        )
        fact_df = transform(extracted_df, feed, postal)
        if may_fan_out and (
            mismatch_days := find_row_count_mismatch_days(extracted_df, fact_df)
        ):
            raise RowCountError(feed.name, mismatch_days)
        if whole or not table.partition_by or not warehouse.day_folders(table):
            return warehouse.publish(table, fact_df)
        warehouse.replace_days(
            table, fact_df, list_days(filter_dated_lines(lines_df, feed))
        )
        return warehouse.read(table)

    report_all = partial(
        run_each, source.spark, report_malformed, [f for f in feeds if f in ORDER_FEEDS]
    )
    load_all = partial(run_each, source.spark, load_fact, feeds)
    if not strict:
        _, fact_dfs = run_concurrently(source.spark, report_all, load_all)
    elif malformed_count := sum(report_all()):
        raise MalformedLinesError(
            f"{malformed_count} malformed values, listed in {warehouse.root}"
        )
    else:
        fact_dfs = load_all()
    return {
        tables.FACT_BY_FEED[feed]: df for feed, df in zip(feeds, fact_dfs, strict=True)
    }
