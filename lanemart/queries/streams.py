"""Streaming queries, each replaying the full history in arrival order.

A stream is stopped and restarted at each arrival timestamp in ``stops``, which defaults to the
last monthly publication time.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanemart import tables
from lanemart.feeds import B2C, CATALOG, LOGISTICS, Feed
from lanemart.queries.inputs import Inputs, get_last_publication_time
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import create_scratch_dir
from lanemart.streaming import counters, facts, orders
from lanemart.streaming.replay import replay
from lanemart.streaming.runner import Landing


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally refresh the B2C fact table and daily district mart, and return the mart."""
    inputs = Inputs(spark, data_dir, rules=rules)
    start_query = partial(facts.start_refresh, postal=inputs.postal, rules=rules)
    _replay(inputs, stops, start_query, B2C)
    return inputs.warehouse.read(tables.DISTRICT_DAILY)


def stream_logistics_fact(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream data into the logistics fact table, deduplicating across micro-batches."""
    inputs = Inputs(spark, data_dir, rules=rules)
    start_query = partial(facts.start_logistics_fact, postal=inputs.postal, rules=rules)
    _replay(inputs, stops, start_query, LOGISTICS)
    return inputs.warehouse.read(tables.LOGISTICS_FACT)


def stream_quality_report(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ()
) -> DataFrame:
    """Incrementally update defect counts per order date and seller app."""
    inputs = Inputs(spark, data_dir)
    _replay(inputs, stops, counters.start_quality_report, B2C)
    return inputs.warehouse.read(tables.LIVE_QUALITY_REPORT).drop("month_start")


def stream_monthly_sellers(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the monthly seller roster as catalogue snapshots arrive."""
    inputs = Inputs(spark, data_dir, rules=rules)
    start_query = partial(
        counters.start_monthly_sellers, postal=inputs.postal, rules=rules
    )
    _replay(inputs, stops, start_query, CATALOG)
    return inputs.warehouse.read(tables.LIVE_MONTHLY_SELLERS).drop("month_start")


def stream_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain hourly order counts per seller app, counting late-arriving lines separately."""
    inputs = Inputs(spark, data_dir, rules=rules)
    _replay(inputs, stops, partial(counters.start_hourly_orders, rules=rules), B2C)
    return inputs.warehouse.read(tables.HOURLY_ORDERS).drop("batch_id", "month_start")


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Track the latest status of each order, handling out-of-order events."""
    inputs = Inputs(spark, data_dir, rules=rules)
    _replay(inputs, stops, partial(orders.start_order_status, rules=rules), B2C)
    return inputs.warehouse.read(tables.ORDER_STATUS).drop("order_date")


def stream_order_shipments(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join orders to shipments booked within 24 hours, retaining unmatched orders."""
    inputs = Inputs(spark, data_dir, rules=rules)
    _replay(
        inputs,
        stops,
        partial(orders.start_order_shipments, rules=rules),
        B2C,
        LOGISTICS,
    )
    return inputs.warehouse.read(tables.ORDER_SHIPMENTS).drop("order_date")


def _replay(
    inputs: Inputs,
    stops: Sequence[datetime],
    start_query: Callable[..., StreamingQuery],
    *feeds: Feed
) -> None:
    spark = inputs.source.spark
    stops = stops or [get_last_publication_time()]
    landing_zone = Landing(spark, create_scratch_dir(spark, "landing"))
    replay(
        inputs.source,
        feeds,
        landing_zone,
        partial(start_query, warehouse=inputs.warehouse),
        stops,
    )
