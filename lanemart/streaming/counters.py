"""Streaming jobs that maintain aggregate counts and seller rosters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from lanemart import tables
from lanemart.feeds import B2C, CATALOG
from lanemart.functions.times import hour_start, month_start, parse_time, year_and_month
from lanemart.operators.calendars import list_days
from lanemart.operators.facts import catalog_listings, transform
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.joins import Lookup
from lanemart.operators.quality import count_defects
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.schema import SELLER_GEO, YEAR_MONTH
from lanemart.session import shuffle_partitions
from lanemart.sources.warehouse import Warehouse
from lanemart.streaming.merging import aggregate_idempotently, upsert
from lanemart.streaming.runner import Landing

LATENESS_THRESHOLD = timedelta(hours=24)
# Every state partition is checkpointed in every micro-batch, and the counters need only a few.
_COUNTER_STATE_PARTITIONS = 8
_HOURLY_KEY = ("window_start", "seller_np")


def start_quality_report(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that maintains defect counts per order date and seller app.

    There is only one row per date and app, so all counts fit in Spark's state store. Each
    micro-batch upserts the rows that changed.
    """
    table = tables.LIVE_QUALITY_REPORT

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.merge(table, batch_df, upsert(["ord_date", "seller_np"]))

    defect_counts_df = count_defects(landing.lines(B2C)).select(
        "*", month_start("ord_date")
    )
    with shuffle_partitions(landing.spark, _COUNTER_STATE_PARTITIONS):
        return landing.start(defect_counts_df, warehouse, table, apply_batch)


def start_monthly_sellers(
    landing: Landing, warehouse: Warehouse, postal: Lookup, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that maintains the monthly seller roster with first and last listing dates."""
    table = tables.LIVE_MONTHLY_SELLERS

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = transform(batch_df, CATALOG, postal).select(
            "provider_key",
            *SELLER_GEO,
            *year_and_month(),
            month_start(),
            col("order_date").alias("first_listed"),
            col("order_date").alias("last_listed"),
        )
        warehouse.merge(table, updates_df, _merge_listing_ranges)

    listings_df = catalog_listings(landing.lines(CATALOG), rules)
    return landing.start(listings_df, warehouse, table, apply_batch)


def _merge_listing_ranges(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge listing date ranges. Min and max are idempotent, so replays need no extra state."""
    return (
        stored.unionByName(sightings)
        .groupBy("provider_key", *SELLER_GEO, *YEAR_MONTH, "month_start")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max("last_listed").alias("last_listed"),
        )
    )


def start_hourly_orders(
    landing: Landing, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that maintains exact order and line counts per order hour and seller app.

    Lines that arrive more than a day after their order, or at an unknown time, are counted
    separately. An order is counted in the first micro-batch with its ID for that hour and app.
    """
    table = tables.HOURLY_ORDERS
    is_on_time = col("timely")
    agg_exprs = [
        F.sum(name).alias(name) for name in ("order_count", "line_count", "late_lines")
    ]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_counts_df = batch_df.groupBy(*_HOURLY_KEY).agg(
            count_if(is_on_time).alias("line_count"),
            count_if(~is_on_time).alias("late_lines"),
        )
        new_orders_df = _register_new_orders(
            batch_df.filter(is_on_time), warehouse, batch_id
        )
        order_counts_df = new_orders_df.select(
            *_HOURLY_KEY, lit(1).alias("order_count")
        )
        increments_df = sum_by_keys(_HOURLY_KEY, line_counts_df, order_counts_df)
        warehouse.merge(
            table,
            increments_df.select("*", month_start("window_start")),
            aggregate_idempotently([*_HOURLY_KEY, "month_start"], agg_exprs, batch_id),
        )

    ordered_at = parse_time(col("created_at"))
    lines_df = filter_valid_lines(landing.lines(B2C), B2C, rules).select(
        hour_start(ordered_at).alias("window_start"),
        "seller_np",
        "network_order_id",
        "order_date",
        (col("landed_at") <= ordered_at + lit(LATENESS_THRESHOLD))
        .eqNullSafe(True)
        .alias("timely"),
    )
    return landing.start(lines_df, warehouse, table, apply_batch)


def _register_new_orders(
    lines_df: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Record order IDs by hour and seller app, and return those first seen in this micro-batch."""
    table = tables.HOURLY_ORDER_IDS
    key_cols = [*_HOURLY_KEY, "network_order_id"]
    orders_df = lines_df.select(*key_cols, "order_date").dropna().distinct()
    warehouse.append_new(
        table, orders_df.withColumn("batch_id", lit(batch_id)), key_cols
    )
    return warehouse.read_days(table, list_days(lines_df)).filter(
        col("batch_id") == batch_id
    )
