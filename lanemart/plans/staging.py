"""Separate extract and transform jobs that exchange data through a staging layer."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lanemart import tables
from lanemart.errors import RowCountError
from lanemart.feeds import ALL_FEEDS, ORDER_FEEDS, Feed
from lanemart.functions.times import is_in_dates
from lanemart.operators.audit import storage_inventory
from lanemart.operators.calendars import list_days
from lanemart.operators.facts import extract_fact_rows, transform
from lanemart.operators.frames import sum_by_keys, conform_to_schema, union_labelled
from lanemart.operators.geography import (
    has_duplicate_pincodes,
    find_row_count_mismatch_days,
)
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_dated_lines, count_lines_per_day
from lanemart.plans.per_feed import run_for_each_feed
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.schema import schema, string_fields
from lanemart.scratch import materialize
from lanemart.session import run_each
from lanemart.sources.source import Source
from lanemart.sources.staged_files import scan_staged
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def extract_to_staging(
    source: Source,
    warehouse: Warehouse,
    feeds: Collection[Feed] = ALL_FEEDS,
    first_day: date | None = None,
    last_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stage the extracted rows for a date range, which by default begins at the rules' start day.

    Only the day partitions present in a feed are overwritten. Returns each day's ``source_lines``
    count and the ``staged_rows`` count read back from its files.
    """
    if first_day:
        rules = replace(rules, start_day=first_day, catalog_start_day=first_day)

    def stage_feed(feed: Feed) -> DataFrame:
        table = tables.staged_layer(feed)
        lines_df = source.lines(feed).filter(
            feed.between(rules.first_day_of(feed), last_day)
        )
        source_counts = materialize(count_lines_per_day(lines_df, feed))
        days = list_days(source_counts)
        extracted_df = extract_fact_rows(lines_df, feed, rules).withColumn(
            "day", col("order_date")
        )
        warehouse.replace_days(table, extracted_df, days)
        staged_df = warehouse.read_days(table, days).select(
            col("day").alias("order_date")
        )
        return sum_by_keys(
            ["order_date"],
            source_counts.withColumnRenamed("line_count", "source_lines"),
            staged_df.withColumn("staged_rows", lit(1)),
        )

    return run_for_each_feed(warehouse.spark, stage_feed, feeds)


def transform_staged(
    warehouse: Warehouse, postal: Lookup, feeds: Collection[Feed] = ORDER_FEEDS
) -> DataFrame:
    """Transform each feed's staged files into its fact table, overwriting the days they cover.

    Unreadable and empty files are skipped and logged. A day whose row count would change is not
    written, and fails the job after the feed's other days are written. Returns each day's staged
    ``rows_in`` count alongside metrics read back from the fact table. Rows with an invalid date
    are stored and reported under a null date.
    """
    may_fan_out = has_duplicate_pincodes(postal)

    def transform_feed(feed: Feed) -> DataFrame:
        typed_schema = tables.get_extracted_schema(feed)
        table = tables.FACT_BY_FEED[feed]
        folder = warehouse.path(tables.staged_layer(feed))
        string_schema = schema(string_fields(*typed_schema.names))
        staged = scan_staged(warehouse.spark, folder, string_schema, "order_date")
        for path, reason in staged.reasons():
            log.warning("%s: skipped the %s file %s", feed.name, reason, path)

        typed_df = conform_to_schema(staged.rows, typed_schema)
        fact_df = transform(typed_df, feed, postal)
        if may_fan_out and (
            mismatch_days := find_row_count_mismatch_days(typed_df, fact_df)
        ):
            warehouse.replace_partitions(
                table, fact_df.filter(~is_in_dates(mismatch_days).eqNullSafe(True))
            )
            raise RowCountError(feed.name, mismatch_days)
        warehouse.replace_partitions(table, fact_df)

        day = col("order_date").try_cast("date").alias("day")
        input_counts = staged.counts.groupBy(day).agg(F.sum("count").alias("rows_in"))
        days = [row.day for row in input_counts.collect()]
        stored_df = (
            warehouse.read_days(table, days)
            if table.is_by_day
            else warehouse.read(table)
        )
        same_day = col("day").eqNullSafe(col("order_date"))
        report_df = input_counts.join(
            _compute_output_metrics(stored_df, feed), same_day, "left"
        ).drop("order_date")
        report_df = materialize(report_df.withColumnRenamed("day", "order_date"))
        if mismatches := report_df.filter(
            "rows_in IS DISTINCT FROM rows_out"
        ).collect():
            raise RowCountError(feed.name, [row.order_date for row in mismatches])
        return report_df

    return run_for_each_feed(warehouse.spark, transform_feed, feeds)


def archive_raw_lines(
    source: Source, warehouse: Warehouse, feeds: Collection[Feed] = ORDER_FEEDS
) -> None:
    """Archive every dated line unchanged in its feed's raw layer, partitioned by day."""

    def archive_feed(feed: Feed) -> None:
        warehouse.replace(
            tables.raw_layer(feed), filter_dated_lines(source.lines(feed), feed)
        )

    run_each(warehouse.spark, archive_feed, feeds)


def build_partition_inventory(
    warehouse: Warehouse, feeds: Collection[Feed] = ORDER_FEEDS
) -> DataFrame:
    """Report the days, rows and data files stored in each feed's raw and processed layers."""

    def build_feed_inventory(feed: Feed) -> DataFrame:
        layers = {"raw": tables.raw_layer(feed), "processed": tables.FACT_BY_FEED[feed]}
        return union_labelled(
            "layer",
            {name: storage_inventory(warehouse.read(t)) for name, t in layers.items()},
        )

    return run_for_each_feed(warehouse.spark, build_feed_inventory, feeds)


def _compute_output_metrics(fact_df: DataFrame, feed: Feed) -> DataFrame:
    metrics = [
        count(f"{side}_district").alias(f"{side}_located") for side in feed.pincodes
    ]
    if "total_items" in fact_df.columns:
        metrics.append(F.sum("total_items").alias("total_items"))
    return fact_df.groupBy("order_date").agg(count("*").alias("rows_out"), *metrics)
