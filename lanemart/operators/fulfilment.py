"""Order fulfilment reports: shipment matching, carrier performance and cancellations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    struct,
    when,
)

from lanemart.feeds import B2C, LOGISTICS
from lanemart.functions.labels import CANCELLED, DELIVERED, MISSING, is_cancelled
from lanemart.functions.logic import first_matching_label
from lanemart.functions.numbers import ratio
from lanemart.functions.pincodes import NO_PINCODE
from lanemart.functions.text import has_text, null_if_empty, trimmed
from lanemart.functions.times import month_start, parse_time, seconds_between
from lanemart.operators.frames import sum_by_keys, union_all
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.operators.statistics import exact_median
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.schema import SHIPMENT_KEY
from lanemart.scratch import materialize

BOOKING_WINDOW = timedelta(hours=24)


def order_shipment_match(b2c_fact: DataFrame, logistics_fact: DataFrame) -> DataFrame:
    """Report match status, days to ship and pincode agreement per order id in either fact.

    The facts are unioned and aggregated instead of joined row by row, which avoids a many-to-many
    row explosion for orders with many rows on both sides.
    """
    order_id_col = "network_order_id"
    order_rows = b2c_fact.select(order_id_col, "delivery_pincode", "order_date")
    shipment_rows = logistics_fact.select(
        col("network_retail_order_id").alias(order_id_col),
        "delivery_pincode",
        col("order_date").alias("shipment_date"),
        struct(*SHIPMENT_KEY).alias("shipment"),
        (col("logistics_status") == DELIVERED).alias("is_delivered"),
    ).filter(has_text(col(order_id_col)))

    min_dates = [F.min(name).alias(name) for name in ("order_date", "shipment_date")]
    is_matched = col("order_date").isNotNull() & col("shipment_date").isNotNull()
    pincode_matches = is_matched & (col("delivery_pincode") != NO_PINCODE)
    orders = (
        union_all([order_rows.filter(has_text(col(order_id_col))), shipment_rows])
        .groupBy(order_id_col, "delivery_pincode")
        .agg(*min_dates)
        .groupBy(order_id_col)
        .agg(*min_dates, (count_if(pincode_matches) > 0).alias("pincode_agrees"))
    )
    shipments = shipment_rows.groupBy(order_id_col).agg(
        count_distinct("shipment").alias("shipment_count"),
        bool_or("is_delivered").alias("is_delivered"),
    )
    status_conditions = {
        "matched": is_matched,
        "no_shipment": col("shipment_date").isNull(),
    }
    return (
        orders.join(shipments, order_id_col, "left")
        .fillna({"shipment_count": 0, "is_delivered": False})
        .select(
            order_id_col,
            first_matching_label(status_conditions, otherwise="no_order").alias(
                "match_status"
            ),
            "order_date",
            "shipment_date",
            datediff("shipment_date", "order_date").alias("days_to_ship"),
            "shipment_count",
            "is_delivered",
            when(is_matched, col("pincode_agrees")).alias("pincode_agrees"),
        )
    )


def carrier_scorecard(logistics_fact: DataFrame) -> DataFrame:
    """Report monthly outcomes and coverage per carrier. Delivered takes priority over cancelled."""
    status = col("logistics_status")
    delivered = col("delivered")
    cancelled = col("cancelled")
    shipments = logistics_fact.groupBy(*SHIPMENT_KEY).agg(
        bool_or(status == DELIVERED).alias("delivered"),
        bool_or(status == CANCELLED).alias("cancelled"),
        bool_or(col("f_agent_assigned_at_date").isNotNull()).alias("has_agent"),
    )
    outcomes = shipments.groupBy(month_start(), "bpp_id").agg(
        count("*").alias("shipments"),
        count_if(delivered).alias("delivered"),
        count_if(cancelled & ~delivered).alias("cancelled"),
        count_if(~cancelled & ~delivered).alias("in_process"),
        count_if("has_agent").alias("agent_assigned"),
    )
    coverage = logistics_fact.groupBy(month_start(), "bpp_id").agg(
        count_distinct("delivery_state_code", "delivery_district").alias(
            "districts_served"
        )
    )
    return sum_by_keys(["month_start", "bpp_id"], outcomes, coverage).select(
        *outcomes.columns,
        ratio(delivered, delivered + cancelled).alias("delivery_rate"),
        "districts_served",
    )


def cancellation_report(
    b2c_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report monthly cancellation rates and median time to cancel per seller app and reason.

    An order is cancelled if any of its lines is. Negative delays are excluded from the median.
    """
    cancelled = is_cancelled(col("order_status"))
    reason_code = null_if_empty(trimmed(col("cancellation_code")))
    delay = seconds_between(
        parse_time(col("created_at")), parse_time(col("cancelled_at"))
    )
    reason = coalesce(F.min(when(cancelled, reason_code)), lit(MISSING))
    orders = (
        filter_valid_lines(b2c_lines, B2C, rules)
        .dropna(subset="network_order_id")
        .groupBy("order_date", "network_order_id")
        .agg(
            F.max("seller_np").alias("seller_np"),
            when(bool_or(cancelled), reason).alias("reason"),
            F.min(when(cancelled & (delay >= 0), delay.cast("long"))).alias("delay"),
        )
    )
    keys = ["month_start", "seller_np", "reason"]
    delay_counts = materialize(
        orders.groupBy(month_start(), "seller_np", "reason", "delay").count()
    )

    app_window = Window.partitionBy("month_start", "seller_np")
    rates = (
        delay_counts.groupBy(*keys)
        .agg(F.sum("count").alias("cancelled_orders"))
        .withColumn("app_orders", F.sum("cancelled_orders").over(app_window))
        .withColumn("cancel_rate", ratio("cancelled_orders", "app_orders"))
        .dropna(subset="reason")
    )
    medians = exact_median(delay_counts, keys, "delay")
    return rates.join(
        medians.withColumnRenamed("median", "median_delay_seconds"), keys, "left"
    )


def order_events(b2c_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one order-placed event per valid B2C line that has an order id."""
    valid_lines = filter_valid_lines(b2c_lines, B2C, rules).filter(
        has_text(col("network_order_id"))
    )
    return valid_lines.select(
        "network_order_id",
        lit(False).alias("is_booking"),
        parse_time(col("created_at")).alias("happened_at"),
        "order_date",
    )


def booking_events(
    logistics_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one shipment-booked event per valid logistics line that has a retail order id."""
    retail_order_id = col("network_retail_order_id")
    return (
        filter_valid_lines(logistics_lines, LOGISTICS, rules)
        .filter(has_text(retail_order_id))
        .select(
            retail_order_id.alias("network_order_id"),
            lit(True).alias("is_booking"),
            col("order_created_at").alias("happened_at"),
            col("order_id").alias("shipment_id"),
            "bpp_id",
            "order_date",
        )
    )


def pair_orders_with_bookings(events: DataFrame) -> DataFrame:
    """Left join each distinct order event to its bookings within the next 24 hours.

    A booking can only match orders from the same or previous day, so the date is part of the join
    key. This limits a skewed order id to nearby bookings and spreads it across many tasks.
    """
    event_keys = ["network_order_id", "ordered_at"]
    orders = events.filter("NOT is_booking").select(
        "network_order_id", "order_date", col("happened_at").alias("ordered_at")
    )
    bookings = events.filter("is_booking").select(
        "network_order_id",
        explode(candidate_order_dates()).alias("order_date"),
        col("happened_at").alias("booked_at"),
        "shipment_id",
        "bpp_id",
    )
    wait_seconds = seconds_between(col("ordered_at"), col("booked_at"))
    pairs = (
        Lookup.measured(orders)
        .attach_to(bookings, ["network_order_id", "order_date"], "inner")
        .filter(wait_seconds.between(0, int(BOOKING_WINDOW.total_seconds())))
        .withColumn("wait_seconds", floor(wait_seconds).cast("long"))
    )
    return union_all(
        [
            pairs,
            orders.join(pairs.select(*event_keys).distinct(), event_keys, "left_anti"),
        ]
    )


def candidate_order_dates() -> Column:
    """Return the order dates an event can match: its own, plus the previous day for a booking."""
    event_date = col("order_date")
    return when(
        col("is_booking"), array(event_date, date_sub(event_date, 1))
    ).otherwise(array(event_date))
