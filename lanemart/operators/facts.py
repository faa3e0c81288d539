"""Build fact tables from raw lines, in three steps that can also run as separate jobs.

1. `extract_fact_rows` filters a feed and reduces its lines to the fact's grain.
2. `clean_fact_rows` trims the aggregated pincodes and resolves the category.
3. `transform` cleans the rows, joins geography and selects the fact's published columns.

Run together as `build_fact`, they need one scan and one shuffle. A fact that will be written is
built ``sliced``: its lines are counted by day first, so the write can reuse the same shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, concat_ws, sort_array, when

from lanemart.feeds import B2B, B2C, CATALOG, LOGISTICS, VOUCHER, Feed
from lanemart.functions import labels
from lanemart.functions.keys import catalog_provider_key, retail_provider_key
from lanemart.functions.logic import total
from lanemart.functions.numbers import whole_quantity
from lanemart.functions.pincodes import numeric_pincode, unmasked_pincode
from lanemart.functions.text import trimmed
from lanemart.functions.times import parse_time
from lanemart.operators.geography import add_geography
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.operators.slices import (
    DaySize,
    group_by_keys,
    repartition_by_day_slices,
    get_slice_columns,
)
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.tables import FACT_BY_FEED, get_extracted_schema

# max() on a string column forces a sort-based aggregation. Feeds are roughly ordered by time, so
# a grouping key that starts with the date sorts fastest.
_ORDER_KEYS = ("order_date", "network_order_id")

# Whether to repartition the valid lines into day slices, or their daily sizes if already counted.
Slicing = bool | Sequence[DaySize]


def build_fact(
    lines: DataFrame,
    feed: Feed,
    postal: Lookup,
    rules: Rules = DEFAULT_RULES,
    sliced: bool = False,
) -> DataFrame:
    """Build the fact for ``feed`` from raw ``lines``. The catalogue's fact is the seller roster."""
    return transform(extract_fact_rows(lines, feed, rules, sliced), feed, postal)


def build_fact_without_geography(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build fact rows without the geography join, for reports that do not need it."""
    return clean_fact_rows(extract_fact_rows(lines, feed, rules), feed)


def extract_fact_rows(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES, sliced: Slicing = False
) -> DataFrame:
    """Return the feed's valid lines at the grain of its fact table."""
    if feed is CATALOG:
        return catalog_listings(lines, rules)
    extract_fn = {
        B2C: b2c_orders,
        B2B: b2b_orders,
        VOUCHER: voucher_orders,
        LOGISTICS: logistics_shipments,
    }[feed]
    return extract_fn(lines, rules, sliced)


def clean_fact_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the cleaning steps that must run after an order's lines are aggregated."""
    column_updates = {}
    if feed in (B2C, B2B, VOUCHER):
        column_updates = {name: trimmed(col(name)) for name in feed.pincodes.values()}
    if feed is B2C:
        column_updates["consolidated_categories"] = labels.resolve_category(
            col("consolidated_categories"), col("multi_category_flag")
        )
    return df.withColumns(column_updates)


def transform(df: DataFrame, feed: Feed, postal: Lookup) -> DataFrame:
    """Transform extracted rows into fact rows, one output row per input row."""
    # Only a broadcast join preserves the slice partitioning.
    slice_columns = get_slice_columns(df) if postal.is_small else []
    return add_geography(clean_fact_rows(df, feed), feed, postal).select(
        *FACT_BY_FEED[feed].columns, *slice_columns
    )


def b2c_orders(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, sliced: Slicing = False
) -> DataFrame:
    """Aggregate B2C lines to one row per day, order and sub-category."""
    orders = _group_by_order(
        clean_retail_lines(lines, B2C, rules), B2C, sliced, "sub_category"
    )
    return orders.agg(*_order_measures(B2C), *_category_measures())


def b2b_orders(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, sliced: Slicing = False
) -> DataFrame:
    """Aggregate B2B lines to one row per day and order."""
    orders = _group_by_order(clean_retail_lines(lines, B2B, rules), B2B, sliced)
    return orders.agg(*_order_measures(B2B))


def voucher_orders(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, sliced: Slicing = False
) -> DataFrame:
    """Aggregate gift-voucher lines to one row per day and order."""
    orders = _group_by_order(clean_retail_lines(lines, VOUCHER, rules), VOUCHER, sliced)
    return orders.agg(*_order_measures(VOUCHER)).drop("seller_np")


def clean_retail_lines(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to valid retail lines, clean their values and add ``provider_key``.

    Masked pincodes become null. The others are not trimmed until the order is aggregated.
    """
    domain_code, domain_name = {
        B2C: (rules.b2c_domain_code, "Retail"),
        B2B: (rules.b2b_domain_code, "B2B"),
        VOUCHER: (rules.voucher_domain_code, "Retail_Voucher"),
    }[feed]
    return filter_valid_lines(lines, feed, rules).withColumns(
        {
            "qty": whole_quantity(col("qty")),
            "domain": labels.domain_label(col("domain"), domain_code, domain_name),
            "provider_key": retail_provider_key(),
            "order_status": labels.retail_status(col("order_status")),
        }
        | {
            pincode_col: unmasked_pincode(col(pincode_col))
            for pincode_col in feed.pincodes.values()
        }
    )


def clean_shipment_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to valid logistics lines and clean their values. Duplicates are not removed."""
    carrier = col("bpp_id")
    reported_type = col("shipment_type")
    category = col("network_retail_order_category")
    return filter_valid_lines(lines, LOGISTICS, rules).withColumns(
        {
            "f_agent_assigned_at_date": parse_time(col("f_agent_assigned_at_date")),
            "logistics_status": labels.logistics_status(col("latest_order_status")),
            "shipment_type": labels.shipment_type(
                carrier, reported_type, rules.point_to_point_carriers
            ),
            "pick_up_pincode": numeric_pincode(col("pick_up_pincode")),
            "delivery_pincode": numeric_pincode(col("delivery_pincode")),
            "network_retail_order_category": labels.default_category(category),
        }
    )


def logistics_shipments(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, sliced: Slicing = False
) -> DataFrame:
    """Clean and deduplicate logistics lines."""
    columns = get_extracted_schema(LOGISTICS).fieldNames()
    cleaned_lines = clean_shipment_lines(lines, rules).select(*columns)
    return _repartition_if_sliced(cleaned_lines, LOGISTICS, sliced).distinct()


def catalog_listings(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return catalogue rows since the start date, with their provider key. Duplicates are kept."""
    return filter_valid_lines(lines, CATALOG, rules).select(
        catalog_provider_key().alias("provider_key"),
        "order_date",
        "category",
        "sub_category",
        "pincode",
    )


def order_keys(feed: Feed) -> list[str]:
    """Return the key columns used to partition a large day of an order feed into slices."""
    return ["order_id", "transaction_id"] if feed is LOGISTICS else ["network_order_id"]


def _repartition_if_sliced(df: DataFrame, feed: Feed, sliced: Slicing) -> DataFrame:
    if not sliced:
        return df
    return repartition_by_day_slices(
        df, order_keys(feed), days=None if sliced is True else sliced
    )


def _group_by_order(
    df: DataFrame, feed: Feed, sliced: Slicing, *extra_keys: str
) -> GroupedData:
    return group_by_keys(
        _repartition_if_sliced(df, feed, sliced), *_ORDER_KEYS, *extra_keys
    )


def _order_measures(feed: Feed) -> list[Column]:
    """Return aggregates for an order's total items and the maximum of each other column.

    Columns are aggregated independently, so a row may mix values from conflicting lines. This
    keeps the result deterministic regardless of input order.
    """
    max_columns = (
        "seller_np",
        "domain",
        "provider_key",
        "order_status",
        *feed.pincodes.values(),
    )
    total_items = total("qty").cast("double").alias("total_items")
    return [total_items, *(F.max(name).alias(name) for name in max_columns)]


def _category_measures() -> list[Column]:
    """Return aggregates for the category label and multi-category flag per order and sub-category.

    Comparing the minimum and maximum category avoids collecting a list of values.
    Rows with a null order id or sub-category group unrelated lines, so they get no label.
    """
    has_keys = col("network_order_id").isNotNull() & col("sub_category").isNotNull()
    is_multi_category = has_keys & ~F.min("category").eqNullSafe(F.max("category"))
    missing_label = when(bool_or(col("category").isNull()), labels.MISSING)
    label = concat_ws(",", sort_array(array(F.min("category"), missing_label)))
    return [
        when(has_keys & ~is_multi_category, label).alias("consolidated_categories"),
        is_multi_category.cast("int").alias("multi_category_flag"),
    ]
