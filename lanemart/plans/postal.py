"""Maintain the postal table: load the sheet, upsert corrections and backfill the fact tables."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from lanemart import tables
from lanemart.feeds import B2B, B2C, LOGISTICS, Feed
from lanemart.operators import postal
from lanemart.operators.calendars import list_days
from lanemart.operators.frames import sum_by_keys, empty_df
from lanemart.operators.geography import (
    build_correction_lookup,
    repair_geography,
    count_rows_by_location,
)
from lanemart.plans.per_feed import run_for_each_feed
from lanemart.schema import LOCATION_COLUMNS
from lanemart.scratch import materialize
from lanemart.session import run_concurrently
from lanemart.sources.postal_sheet import read_postal_sheet, write_postal_csv
from lanemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARQUET_EXPORT = "exports/postal.parquet"
CSV_EXPORT = "exports/postal.csv"


def load_postal(sheet: DataFrame | str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the postal table from a sheet, given as a DataFrame or a CSV or Parquet path.

    Rejected rows are quarantined with a rejection reason. Accepted rows are also exported as LZ4
    Parquet and as CSV. Pincodes whose location changes are recorded for the next incremental
    refresh. Returns the stored table.
    """
    if isinstance(sheet, str):
        sheet = read_postal_sheet(warehouse.spark, sheet)
    accepted_df = postal.accepted_postal(sheet)
    if warehouse.has(tables.POSTAL):
        _record_changed_pincodes(warehouse, accepted_df)
    outputs = {
        tables.POSTAL: accepted_df,
        tables.POSTAL_REJECTS: postal.get_rejected_postal_rows(sheet),
    }
    stored_df = warehouse.publish_all(outputs)[tables.POSTAL]
    parquet_writer = stored_df.write.mode("overwrite").option("compression", "lz4_raw")
    run_concurrently(
        warehouse.spark,
        lambda: parquet_writer.parquet(f"{warehouse.root}/{PARQUET_EXPORT}"),
        lambda: write_postal_csv(stored_df, f"{warehouse.root}/{CSV_EXPORT}"),
    )
    return stored_df


def merge_postal(sheet_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a sheet of corrections into the stored postal table.

    Rejected corrections are quarantined with a rejection reason, and new and changed pincodes are
    recorded for the next incremental refresh. Returns the merged table, with each pincode's
    ``change_type``.
    """
    warehouse.finish_interrupted_update(tables.POSTAL)
    corrections_df = postal.accepted_corrections(sheet_df)
    merged_df = materialize(
        postal.merge_corrections(warehouse.read(tables.POSTAL), corrections_df)
    )
    warehouse.replace(
        tables.CORRECTION_REJECTS, postal.get_rejected_corrections(sheet_df)
    )
    _record_changed_pincodes(warehouse, merged_df)
    warehouse.replace(tables.POSTAL, merged_df)
    return merged_df


def find_days_with_changed_pincodes(warehouse: Warehouse, feed: Feed) -> list[date]:
    """Return the fact table's days that use a changed pincode, skipping the scan if none changed."""
    changed_df = warehouse.read_or_empty(tables.CHANGED_PINCODES)
    if changed_df.isEmpty():
        return []
    pincodes = explode(array(*feed.pincodes.values())).alias("pincode")
    day_pincodes_df = (
        warehouse.read(tables.FACT_BY_FEED[feed])
        .select("order_date", pincodes)
        .distinct()
    )
    return list_days(day_pincodes_df.join(changed_df, "pincode", "left_semi"))


def clear_changed_pincodes(warehouse: Warehouse) -> None:
    """Clear the pincode change log, marking all stored tables as in sync with the postal table."""
    if warehouse.has(tables.CHANGED_PINCODES):
        empty_changes_df = empty_df(warehouse.spark, tables.CHANGED_PINCODES.schema)
        warehouse.replace(tables.CHANGED_PINCODES, empty_changes_df)


def _record_changed_pincodes(warehouse: Warehouse, new_df: DataFrame) -> None:
    """Record changed pincodes before overwriting the postal table, so a failure can't lose them."""
    old_df = warehouse.read(tables.POSTAL)
    new_df = new_df.select(*tables.POSTAL.columns)
    symmetric_diff_df = (
        old_df.union(new_df).groupBy(*old_df.columns).count().filter("count = 1")
    )
    warehouse.append(tables.CHANGED_PINCODES, symmetric_diff_df)


def backfill_geography(
    sheet_df: DataFrame,
    warehouse: Warehouse,
    first_day: date,
    last_day: date = date.max,
    feeds: Collection[Feed] = (B2C, B2B, LOGISTICS),
) -> DataFrame:
    """Backfill the fact tables' geography from a sheet of corrections over the given date range.

    Only days with at least one changed row are rewritten. Returns the stored ``fact_rows`` and
    ``changed_rows`` counts per feed, side, day and location.
    """
    corrections = build_correction_lookup(sheet_df)
    in_range = col("order_date").between(first_day.isoformat(), last_day.isoformat())

    def backfill_feed(feed: Feed) -> DataFrame:
        table = tables.FACT_BY_FEED[feed]
        warehouse.finish_interrupted_update(table)
        repaired_df = repair_geography(
            warehouse.read(table).filter(in_range), feed, corrections
        )
        changes_df = materialize(
            count_rows_by_location(repaired_df, feed, only_changed=True)
        )
        days = list_days(changes_df)
        log.info("%s: repairing the geography of %d days", table.name, len(days))
        if days:
            warehouse.update(
                table, lambda df: repair_geography(df, feed, corrections), days
            )
        return sum_by_keys(
            ["side", "order_date", *LOCATION_COLUMNS],
            count_rows_by_location(warehouse.read(table), feed).withColumnRenamed(
                "count", "fact_rows"
            ),
            changes_df.withColumnRenamed("count", "changed_rows"),
        )

    return run_for_each_feed(warehouse.spark, backfill_feed, feeds)
