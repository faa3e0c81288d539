"""Approximate aggregations that merge bounded-size sketches instead of shuffling raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    trunc,
    when,
)

from lanemart.feeds import B2C
from lanemart.functions.keys import retail_provider_key
from lanemart.functions.times import month_start, seconds_between
from lanemart.operators.facts import clean_shipment_lines
from lanemart.operators.geography import add_location_struct
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.schema import SHIPMENT_KEY

# HyperLogLog with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_PRECISION = 14
# The quantile rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
_WAIT_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A frequent-items sketch of this size has a count error below 0.03% of all lines.
_MAX_TRACKED_ITEMS = 10_000
# Partial sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def build_seller_sketches(roster: DataFrame) -> DataFrame:
    """Count listings and build an HLL sketch of distinct sellers per day and state."""
    return roster.groupBy("order_date", "seller_state_code").agg(
        count("*").alias("listing_count"),
        _build_hll_sketch(col("provider_key")).alias("sellers"),
    )


def merge_seller_sketches(sketches: DataFrame, *period_cols: str) -> DataFrame:
    """Sum listings and estimate distinct sellers from daily sketches, by state and ``period_cols``."""
    return sketches.groupBy(*period_cols, "seller_state_code").agg(
        F.sum("listing_count").alias("listing_count"),
        hll_sketch_estimate(hll_union_agg("sellers")).alias("approx_sellers"),
    )


def approx_active_sellers(sketches: DataFrame) -> DataFrame:
    """Apply `merge_seller_sketches` at weekly, monthly and all-time grain."""
    period_starts = {
        "week": trunc("order_date", "week"),
        "month": trunc("order_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(period_type).alias("period_type"), start.alias("period_start"))
        for period_type, start in period_starts.items()
    )
    period_sketches = sketches.select("*", inline(array(*periods)))
    return merge_seller_sketches(period_sketches, "period_type", "period_start")


def approx_pincode_reach(b2c_fact: DataFrame, postal: Lookup) -> DataFrame:
    """Estimate cumulative distinct sellers and known delivery pincodes per category and day."""
    matched_pincode = when(col("place").isNotNull(), col("delivery_pincode"))
    daily = (
        add_location_struct(b2c_fact, postal, "delivery_pincode", "place")
        .groupBy(col("consolidated_categories").alias("category"), "order_date")
        .agg(
            count("*").alias("fact_rows"),
            _build_hll_sketch(matched_pincode).alias("pincodes"),
            _build_hll_sketch(col("provider_key")).alias("sellers"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy("order_date")
    return daily.select(
        "category",
        "order_date",
        F.sum("fact_rows").over(cumulative_window).alias("fact_rows_to_date"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}"
            )
            for name in ("pincodes", "sellers")
        ),
    )


def approx_agent_wait(
    logistics_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate booking-to-assignment wait percentiles per month, carrier and shipment type."""
    booked_col = "order_created_at"
    assigned_col = "f_agent_assigned_at_date"
    assignments = (
        clean_shipment_lines(logistics_lines, rules)
        .filter(col(assigned_col) >= col(booked_col))
        .select(*SHIPMENT_KEY, "shipment_type", booked_col, assigned_col)
        .distinct()
    )
    wait_seconds = seconds_between(col(booked_col), col(assigned_col)).cast("double")
    quantiles = percentile_approx(
        wait_seconds, list(_WAIT_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return assignments.groupBy(month_start(), "bpp_id", "shipment_type").agg(
        count("*").alias("assignments"),
        *(quantiles[i].alias(name) for i, name in enumerate(_WAIT_QUANTILES)),
    )


def approx_top_items(
    b2c_lines: DataFrame, min_share: float = 0.0015, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the items whose estimated share of all order lines is at least ``min_share``.

    With the default, every item above 0.18% is included and every item below 0.12% is excluded.
    """
    item_key = to_json(array(retail_provider_key(), "item_id"))
    max_tracked = lit(_MAX_TRACKED_ITEMS)
    sketches = (
        filter_valid_lines(b2c_lines, B2C, rules)
        .dropna(subset=["provider_id", "item_id"])
        .withColumn("merge_group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", item_key, max_tracked).alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = sketches.groupBy(lit(True).alias("whole_network")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    key_parts = from_json("item", "array<string>")
    return (
        merged.select(inline(estimates), "total_lines")
        .filter(col("count") >= col("total_lines") * min_share)
        .select(
            key_parts[0].alias("provider_key"),
            key_parts[1].alias("item_id"),
            col("count").alias("approx_lines"),
            "total_lines",
        )
    )


def _build_hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _HLL_PRECISION)
