"""Streaming jobs that track each order's current status and shipment bookings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from lanemart import tables
from lanemart.feeds import B2C, LOGISTICS
from lanemart.functions.labels import retail_status
from lanemart.functions.times import is_in_dates, parse_time
from lanemart.operators import fulfilment
from lanemart.operators.calendars import list_days
from lanemart.operators.frames import union_all
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import temporary_copy
from lanemart.session import default_settings
from lanemart.sources.warehouse import Warehouse
from lanemart.streaming.merging import upsert
from lanemart.streaming.runner import Landing

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_order_status(
    landing: Landing, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that tracks each order's latest status by ``landed_at``, not processing order.

    Lines can be arbitrarily late, so order summaries stay in Spark's on-disk state store
    indefinitely. An order remains in the partition it was first written to. That is always one of
    its own order dates, so a micro-batch reads and rewrites only the partitions for its orders' dates.
    """
    table = tables.ORDER_STATUS
    order_id_col = "network_order_id"

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        days = list_days(batch_df.select(explode("days").alias("order_date")))
        existing_dates_df = warehouse.read_days(table, days).select(
            order_id_col, "order_date"
        )
        partition_date = coalesce("order_date", array_min("days"))
        orders_df = (
            batch_df.join(existing_dates_df, order_id_col, "left")
            .withColumn("order_date", partition_date)
            .drop("days")
        )
        with temporary_copy(warehouse.spark, orders_df) as updates_df:
            warehouse.merge(table, updates_df, upsert([order_id_col]))

    status = retail_status(col("order_status")).alias("status")
    latest_line = F.max(struct("landed_at", status))
    summaries_df = (
        filter_valid_lines(landing.lines(B2C), B2C, rules)
        .dropna(subset=order_id_col)
        .groupBy(order_id_col)
        .agg(
            latest_line["status"].alias("current_status"),
            latest_line["landed_at"].alias("last_landed_at"),
            F.min(parse_time(col("created_at"))).alias("ordered_at"),
            count("*").alias("line_count"),
            collect_set("order_date").alias("days"),
        )
    )
    warehouse.finish_interrupted_update(table)
    with default_settings(landing.spark, _ROCKSDB_STATE_SETTINGS):
        return landing.start(summaries_df, warehouse, table, apply_batch)


def start_order_shipments(
    landing: Landing, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that left-joins each order to its bookings in the following 24 hours.

    Events from both streams are deduplicated and stored by date, and each micro-batch recomputes
    the join for the affected dates. An order with no booking therefore appears immediately and is
    updated when its booking arrives.
    """

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.append_new(
            tables.ORDER_EVENTS, batch_df.distinct(), tables.ORDER_EVENTS.columns
        )
        days = list_days(
            batch_df.select(
                explode(fulfilment.candidate_order_dates()).alias("order_date")
            )
        )
        next_days = [day + timedelta(days=1) for day in days if day < date.max]
        candidate_events_df = warehouse.read_days(tables.ORDER_EVENTS, days + next_days)
        order_shipments_df = fulfilment.pair_orders_with_bookings(
            candidate_events_df
        ).filter(is_in_dates(days))
        warehouse.replace_partitions(tables.ORDER_SHIPMENTS, order_shipments_df)

    events_df = union_all(
        [
            fulfilment.order_events(landing.lines(B2C), rules),
            fulfilment.booking_events(landing.lines(LOGISTICS), rules),
        ]
    )
    return landing.start(events_df, warehouse, tables.ORDER_SHIPMENTS, apply_batch)
