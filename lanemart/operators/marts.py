"""Daily and monthly data marts for the dashboard.

``total_orders_delivered`` counts every order, regardless of status. The lane marts count *units*:
the part of an order with the same origin, destination and day. Lines with a null order id are
grouped into one unit, which counts towards the local-trade metrics but not as an order. The marts
differ in their order key and in how they count pincodes.

Lane marts need no extra shuffle if the fact is partitioned with `repartition_by_day_and_lane`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    row_number,
)

from lanemart.feeds import B2B, B2C, LOGISTICS, VOUCHER, Feed
from lanemart.functions.labels import MISSING
from lanemart.functions.logic import sum_where
from lanemart.functions.numbers import percent
from lanemart.functions.times import month_start_from_parts, year_and_month
from lanemart.operators.frames import union_all
from lanemart.operators.slices import (
    group_by_keys,
    repartition_by_day_slices,
    get_slice_columns,
    ensure_partitioned_by,
)
from lanemart.schema import BOTH_GEO, DELIVERY_GEO, LANE_KEY, SELLER_GEO, SHIPMENT_KEY

ORDERS = "total_orders_delivered"
ALL_SUB_CATEGORIES = "ALL"
# The domain_name and sub_domain under which each feed appears in the monthly mart.
MONTHLY_TAGS = {
    B2C: ("Retail", "B2C"),
    B2B: ("Retail", "B2B"),
    VOUCHER: ("Retail", "Voucher"),
    LOGISTICS: ("Logistics", "Logistics_Detail"),
}
# The B2C fact columns required by its marts.
CONSUMER_MART_INPUT = (
    "order_date",
    "network_order_id",
    "consolidated_categories",
    "sub_category",
    "delivery_pincode",
    "total_items",
    *BOTH_GEO,
)
_LOCAL_COUNTS = ("intrastate_orders", "intradistrict_orders")


def repartition_by_day_and_lane(fact: DataFrame) -> DataFrame:
    """Repartition a fact by day and lane, for lane marts that are written partitioned by day."""
    return repartition_by_day_slices(fact, LANE_KEY)


def district_daily(b2c_fact: DataFrame) -> DataFrame:
    """Aggregate B2C orders, items and local-trade shares by day and lane.

    ``pincode_count`` is the sum of each unit's distinct delivery pincode count.
    """
    # The fact has one row per order and sub-category, so large orders cannot cause skew.
    # Partitioning by order once covers both stages of the distinct count.
    order_key = ("order_date", "network_order_id")
    units = group_by_keys(
        ensure_partitioned_by(b2c_fact, *order_key), *order_key, *BOTH_GEO
    ).agg(count_distinct("delivery_pincode").alias("pincodes"), _sum("total_items"))
    by_location = _aggregate_by_location(
        units, [], "network_order_id", _sum("pincodes")
    )
    return _with_local_shares(
        _aggregate_by_lane(by_location, [], F.sum("pincodes")), without_orders=0.0
    )


def category_daily(b2c_fact: DataFrame) -> DataFrame:
    """Aggregate B2C orders, items and local-trade shares by day, category and lane.

    ``pincode_count`` counts distinct pincodes, using only the maximum pincode of each unit.
    """
    df = b2c_fact.withColumnRenamed("consolidated_categories", "category")
    units = group_by_keys(
        df, "network_order_id", "order_date", "category", *BOTH_GEO
    ).agg(F.max("delivery_pincode").alias("pincode"), _sum("total_items"))
    return _with_local_shares(_category_lanes(units, "network_order_id"))


def sub_category_daily(b2c_fact: DataFrame) -> DataFrame:
    """Aggregate B2C orders, items and local-trade shares by day, category, sub-category and lane.

    The fact has one row per day, order and sub-category, so here each fact row is a unit.
    """
    units = b2c_fact.withColumns(
        {"category": col("consolidated_categories"), "units": lit(1)}
    )
    lanes = lane_totals(
        units,
        ["category", "sub_category"],
        count("network_order_id").alias(ORDERS),
        count_distinct("delivery_pincode").alias("pincode_count"),
        _sum("total_items"),
    )
    return _with_local_shares(lanes, without_orders=0.0)


def delivery_daily(fact: DataFrame) -> DataFrame:
    """Aggregate orders and items by day and delivery district for the B2B or voucher fact."""
    return fact.groupBy("order_date", *DELIVERY_GEO).agg(
        count("network_order_id").alias(ORDERS), _sum("total_items")
    )


def logistics_district_daily(logistics_fact: DataFrame) -> DataFrame:
    """Aggregate shipments and local-trade shares by day and pickup-to-delivery lane.

    ``pincode_count`` is the sum of each unit's distinct delivery pincode count.
    """
    # A shipment can have any number of lines, so deduplicate before shuffling it to one task.
    shipment_key = (*get_slice_columns(logistics_fact), *SHIPMENT_KEY)
    stops = logistics_fact.select(
        *shipment_key, *BOTH_GEO, "delivery_pincode"
    ).distinct()
    # The unit aggregation and the distinct shipment count reuse the same partitioning.
    shipment_window = Window.partitionBy(*shipment_key, *LANE_KEY).orderBy(
        "delivery_state", "seller_state"
    )
    units = (
        ensure_partitioned_by(stops, *shipment_key, *LANE_KEY)
        .groupBy(*shipment_key, *BOTH_GEO)
        .agg(count("*").alias("pincode_count"), lit(1).alias("units"))
        .withColumn("is_first", row_number().over(shipment_window) == 1)
    )
    shipment_count = count_if("is_first").alias(ORDERS)
    return _with_local_shares(
        lane_totals(units, [], shipment_count, _sum("pincode_count"))
    )


def logistics_category_daily(logistics_fact: DataFrame) -> DataFrame:
    """Aggregate shipped retail orders, distinct items and local shares by day, category and lane."""
    df = logistics_fact.withColumnRenamed("network_retail_order_category", "category")
    units = group_by_keys(
        df, "network_retail_order_id", "order_date", "category", *BOTH_GEO
    ).agg(
        F.max("delivery_pincode").alias("pincode"),
        count_distinct("item_id").cast("double").alias("total_items"),
    )
    lanes = _category_lanes(units, "network_retail_order_id")
    return _with_local_shares(lanes, base=greatest(ORDERS, lit(1)))


def build_daily_mart(feed: Feed, fact: DataFrame) -> DataFrame:
    """Build the daily district mart for ``feed`` from its fact table."""
    lane_builders = {B2C: district_daily, LOGISTICS: logistics_district_daily}
    return lane_builders.get(feed, delivery_daily)(fact)


def district_monthly(daily_marts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds' daily district marts and roll them up by month.

    Feeds without a seller location get `MISSING` in those columns and zero local orders.
    """
    seller_defaults = dict.fromkeys(SELLER_GEO, lit(MISSING)) | dict.fromkeys(
        _LOCAL_COUNTS, lit(0)
    )

    def add_feed_columns(feed: Feed, mart: DataFrame) -> DataFrame:
        domain_name, sub_domain = MONTHLY_TAGS[feed]
        tags = {"domain_name": lit(domain_name), "sub_domain": lit(sub_domain)}
        return mart.withColumns(
            tags if "seller" in feed.pincodes else tags | seller_defaults
        )

    daily = union_all(
        add_feed_columns(feed, mart) for feed, mart in daily_marts.items()
    )
    by_month = daily.groupBy("domain_name", "sub_domain", *year_and_month(), *BOTH_GEO)
    return by_month.agg(*map(_sum, (ORDERS, *_LOCAL_COUNTS)))


def domain_totals(monthly_mart: DataFrame) -> DataFrame:
    """Sum transactions by domain and month for the summary page."""
    month_text = month_start_from_parts().cast("string").alias("month_text")
    return monthly_mart.groupBy("domain_name", month_text).agg(
        F.sum(ORDERS).alias("transactions")
    )


def category_penetration(
    category_mart: DataFrame, sub_category_mart: DataFrame
) -> DataFrame:
    """Sum orders by day, delivery district and sub-category, with an ``ALL`` row per category.

    The subtotal comes from the category mart, so an order spanning sub-categories counts once.
    """
    keys = ("order_date", "category", "sub_category", *DELIVERY_GEO)
    subtotals = category_mart.withColumn("sub_category", lit(ALL_SUB_CATEGORIES))
    sources = {"own": sub_category_mart, "subtotal": subtotals}
    combined = union_all(
        mart.select(*keys, col(ORDERS).alias(name)) for name, mart in sources.items()
    )
    totals = combined.groupBy(*keys).agg(*map(_sum, sources))
    # A real sub-category named ALL keeps its own row unless its count equals the subtotal.
    order_counts = array_distinct(array_compact(array(*sources)))
    return totals.select(*keys, explode(order_counts).alias(ORDERS))


def lane_totals(
    df: DataFrame, dimensions: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by day, ``dimensions`` and lane, splitting ``units`` by locality.

    Locations are compared by name only, so same-named districts in different states count as one
    district. A null location is excluded from both the intra- and inter-region counts.
    """
    same_state = col("delivery_state") == col("seller_state")
    same_district = col("delivery_district") == col("seller_district")
    return group_by_keys(df, "order_date", *dimensions, *LANE_KEY).agg(
        F.max("delivery_state").alias("delivery_state"),
        F.max("seller_state").alias("seller_state"),
        *measures,
        sum_where(same_state, "units").alias("intrastate_orders"),
        sum_where(~same_state, "units").alias("interstate_orders"),
        sum_where(same_district, "units").alias("intradistrict_orders"),
        sum_where(~same_district, "units").alias("interdistrict_orders"),
    )


def _category_lanes(units: DataFrame, order_id_col: str) -> DataFrame:
    """Aggregate by category and lane, grouping by pincode first to avoid a count-distinct shuffle."""
    by_location = _aggregate_by_location(units, ["category", "pincode"], order_id_col)
    return _aggregate_by_lane(by_location, ["category"], count("pincode"))


def _aggregate_by_location(
    units: DataFrame, keys: Sequence[str], order_id_col: str, *extra_measures: Column
) -> DataFrame:
    """Pre-aggregate units by day, ``keys`` and exact seller and delivery location.

    All measures are numeric, so this step can use hash aggregation. Only its reduced output goes
    through the sort aggregation needed to select a state name.
    """
    return group_by_keys(units, "order_date", *keys, *BOTH_GEO).agg(
        count("*").alias("units"),
        count(order_id_col).alias(ORDERS),
        _sum("total_items"),
        *extra_measures,
    )


def _aggregate_by_lane(
    by_location: DataFrame, dimensions: Sequence[str], pincode_count: Column
) -> DataFrame:
    """Roll location totals up to lanes, merging different spellings of a state name."""
    measures = _sum(ORDERS), pincode_count.alias("pincode_count"), _sum("total_items")
    return lane_totals(by_location, dimensions, *measures)


def _with_local_shares(
    lanes: DataFrame, base: Column | None = None, without_orders: float | None = None
) -> DataFrame:
    """Add intrastate and intradistrict percentages of ``base`` (default: the order count)."""
    base = col(ORDERS) if base is None else base
    return lanes.withColumns(
        {
            f"{name}_percentage": coalesce(
                percent(col(name), base), lit(without_orders)
            )
            for name in _LOCAL_COUNTS
        }
    )


def _sum(column: str) -> Column:
    return F.sum(column).alias(column)
