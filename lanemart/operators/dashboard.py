"""Precomputed views for the dashboard: drill-downs, flows, trend lines and supply gaps.

Windows over locations and days run on pre-aggregated rows, so their size is bounded by the
postal table and the calendar, regardless of a location's order volume.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    greatest,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    stack,
    struct,
    unix_date,
    when,
)

from lanemart.feeds import B2C, LOGISTICS
from lanemart.functions.labels import is_classified
from lanemart.functions.logic import any_of, first_matching_label
from lanemart.functions.numbers import ratio
from lanemart.functions.times import month_start
from lanemart.operators.calendars import cross_join_calendar
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.marts import MONTHLY_TAGS, ORDERS
from lanemart.schema import LANE_KEY, YEAR_MONTH
from lanemart.scratch import materialize

_ROLLUP_KEYS = (
    "month_start",
    "geo_level",
    "delivery_state_code",
    "delivery_district",
    "all_categories",
    "category",
)
_FINEST_GRAIN = ("delivery_state_code", "delivery_district", "category")
_GEO_LEVEL_KEYS = {
    "nation": (),
    "state": _FINEST_GRAIN[:1],
    "district": _FINEST_GRAIN[:2],
}
# The six rollup levels, as (geo_level, all_categories) pairs.
_ROLLUP_LEVELS = tuple(product(_GEO_LEVEL_KEYS, (True, False)))


def dashboard_rollup(b2c_fact: DataFrame) -> DataFrame:
    """Compute exact monthly metrics at nation, state and district level, by category and overall.

    Distinct counts are not additive, so the rows of each order, seller or pincode are sorted and
    the first in each rollup group is flagged. Flags are additive, so only their totals per district
    and category are exploded to the six levels, and no task holds a hash table of orders.
    """
    grain = ("month_start", *_FINEST_GRAIN)
    fact = b2c_fact.withColumns(
        {"month_start": month_start(), "category": col("consolidated_categories")}
    )

    def count_distinct_by_level(name: str, df: DataFrame, *keys: str) -> DataFrame:
        # Leading with a hash lets the sorts skip most string comparisons.
        hashed = df.dropna(subset=keys).withColumn("hash", F.hash("month_start", *keys))
        window = Window.partitionBy("hash", "month_start", *keys)
        flags = {
            f"first_{n}": _is_first_in_cell(window, *level)
            for n, level in enumerate(_ROLLUP_LEVELS)
        }
        flagged = hashed.withColumns(flags)
        totals = flagged.groupBy(*grain).agg(
            *(count_if(flag).alias(flag) for flag in flags)
        )
        return totals.select("month_start", _explode_rollup_levels(name, list(flags)))

    # An order has few fact rows, but a seller or pincode can have many, so deduplicate those first.
    sellers = fact.select(*grain, "provider_key").distinct()
    pincodes = fact.select(*grain, "delivery_pincode").distinct()
    items = fact.groupBy(*grain).agg(F.sum("total_items").alias("items"))
    return sum_by_keys(
        _ROLLUP_KEYS,
        count_distinct_by_level("order_count", fact, "order_date", "network_order_id"),
        items.select(
            "month_start",
            _explode_rollup_levels("total_items", ["items"] * len(_ROLLUP_LEVELS)),
        ),
        count_distinct_by_level("seller_count", sellers, "provider_key"),
        count_distinct_by_level("pincode_count", pincodes, "delivery_pincode"),
    )


def _is_first_in_cell(
    window: WindowSpec, geo_level: str, all_categories: bool
) -> Column:
    """Flag one row per window partition in each rollup group. The six levels share two sorts."""
    category_keys = () if all_categories else ("category",)
    ordered_window = window.orderBy(*category_keys, *_GEO_LEVEL_KEYS["district"])
    group_keys = (*category_keys, *_GEO_LEVEL_KEYS[geo_level])
    key_changes = (
        ~lag(name).over(ordered_window).eqNullSafe(col(name)) for name in group_keys
    )
    return any_of([row_number().over(ordered_window) == 1, *key_changes])


def _explode_rollup_levels(name: str, metric_cols: Sequence[str]) -> Column:
    """Explode a row to the six rollup levels, with each level's ``metric_cols`` entry as ``name``."""

    def build_level_struct(geo_level: str, all_categories: bool, metric: str) -> Column:
        group_keys = (
            *_GEO_LEVEL_KEYS[geo_level],
            *(() if all_categories else ("category",)),
        )
        return struct(
            lit(geo_level).alias("geo_level"),
            lit(all_categories).alias("all_categories"),
            *(
                (col(key) if key in group_keys else lit(None)).alias(key)
                for key in _FINEST_GRAIN
            ),
            col(metric).alias(name),
        )

    structs = (
        build_level_struct(*level, metric)
        for level, metric in zip(_ROLLUP_LEVELS, metric_cols, strict=True)
    )
    return inline(array(*structs))


def state_flow_matrix(monthly: DataFrame) -> DataFrame:
    """Compute monthly state-to-state flows, their shares, and orders net of the reverse flow."""
    origin = "seller_state_code"
    destination = "delivery_state_code"
    month_keys = ("sub_domain", *YEAR_MONTH)
    two_sided_domains = [MONTHLY_TAGS[feed][1] for feed in (B2C, LOGISTICS)]
    orders = col("order_count")
    flows = (
        monthly.filter(col("sub_domain").isin(two_sided_domains))
        .dropna(subset=[origin, destination])
        .groupBy(*month_keys, origin, destination)
        .agg(F.sum(ORDERS).alias("order_count"))
        .filter(orders > 0)
    )

    def sum_orders_by(*keys: Column | str) -> Column:
        return F.sum(orders).over(Window.partitionBy(*month_keys, *keys))

    reverse_orders = (
        sum_orders_by(least(origin, destination), greatest(origin, destination))
        - orders
    )
    is_intrastate = col(origin) == col(destination)
    return flows.withColumns(
        {
            "outbound_share": ratio(orders, sum_orders_by(origin)),
            "inbound_share": ratio(orders, sum_orders_by(destination)),
            "net_orders": when(is_intrastate, 0).otherwise(orders - reverse_orders),
        }
    )


def top_supply_districts(district_mart: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` seller districts by order count for each delivery district and month."""
    buyer_keys = ("month_start", "delivery_state_code", "delivery_district")
    supplier_keys = ("seller_state_code", "seller_district")
    lane_orders = (
        district_mart.dropna(subset=LANE_KEY)
        .groupBy(month_start(), *LANE_KEY)
        .agg(F.sum(ORDERS).alias("order_count"))
        .filter("order_count > 0")
    )
    buyer_window = Window.partitionBy(*buyer_keys)
    rank = row_number().over(buyer_window.orderBy(desc("order_count"), *supplier_keys))
    return lane_orders.select(
        *buyer_keys,
        rank.alias("supplier_rank"),
        *supplier_keys,
        "order_count",
        ratio("order_count", F.sum("order_count").over(buyer_window)).alias(
            "order_share"
        ),
    ).filter(col("supplier_rank") <= top_n)


def active_sellers_masked(roster: DataFrame, masking_threshold: int = 3) -> DataFrame:
    """Count monthly listed sellers per state, district and category.

    Counts below ``masking_threshold`` are suppressed because they could identify a seller.
    """
    state_keys = ["month_start", "seller_state_code", "category"]
    district_keys = [*state_keys, "seller_district"]
    sellers = roster.withColumn("month_start", month_start()).select(
        *district_keys, "provider_key"
    )
    geo_level = first_matching_label(
        {"state": grouping("seller_district") == 1}, "district"
    )
    counts = (
        sellers.distinct()
        .groupingSets([state_keys, district_keys], *district_keys)
        .agg(
            geo_level.alias("geo_level"),
            count_distinct("provider_key").alias("sellers"),
        )
    )
    is_masked = col("sellers") < masking_threshold
    return counts.select(
        "month_start",
        "geo_level",
        "seller_state_code",
        "seller_district",
        "category",
        when(~is_masked, col("sellers")).alias("active_sellers"),
        is_masked.alias("is_masked"),
    )


def rolling_demand(b2c_fact: DataFrame) -> DataFrame:
    """Compute rolling 1/7/28-day orders and 28-day distinct sellers per delivery state and day.

    Each sale opens an interval that ends after 28 days or at the seller's next sale, if earlier.
    An interval emits +1 at its start and -1 at its end, so a running sum gives the exact sliding
    distinct count without holding a set of sellers in memory.
    """
    state, day = "delivery_state_code", "order_date"
    daily = materialize(
        b2c_fact.groupBy(state, day).agg(
            count_distinct("network_order_id").alias("orders")
        )
    )
    geocoded = daily.dropna(subset=state)
    date_spine = cross_join_calendar(geocoded.select(state).distinct(), daily, day)

    sales = b2c_fact.select(state, "provider_key", day).dropna().distinct()
    next_sale = lead(day).over(Window.partitionBy(state, "provider_key").orderBy(day))
    intervals = sales.withColumn("ends", least(next_sale, date_add(day, 28)))
    deltas = intervals.select(
        state, stack(lit(2), day, lit(1), "ends", lit(-1)).alias(day, "seller_step")
    )

    timeline = sum_by_keys(
        [state, day], geocoded, deltas, date_spine.withColumn("shown", lit(1))
    )
    window = Window.partitionBy(state).orderBy(unix_date(day))
    rolling_orders = {
        f"orders_{days}d": F.sum("orders").over(window.rangeBetween(1 - days, 0))
        for days in (1, 7, 28)
    }
    metrics = rolling_orders | {"sellers_28d": F.sum("seller_step").over(window)}
    return (
        timeline.withColumns(metrics).filter("shown = 1").select(state, day, *metrics)
    )


def supply_demand_gap(b2c_fact: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare monthly orders with locally listed sellers, per district and sub-category."""
    keys = ["month_start", "state_code", "district", "sub_category"]

    def aggregate_side(df: DataFrame, side: str, measure: Column) -> DataFrame:
        geo_cols = {name: col(f"{side}_{name}") for name in ("state_code", "district")}
        geocoded = df.withColumns({"month_start": month_start(), **geo_cols}).dropna(
            subset=keys
        )
        return (
            geocoded.filter(is_classified(col("sub_category")))
            .groupBy(*keys)
            .agg(measure)
        )

    # The fact has one row per order, day and sub-category, so a non-distinct count is exact.
    demand = aggregate_side(
        b2c_fact, "delivery", count("network_order_id").alias("order_count")
    )
    supply = aggregate_side(
        roster, "seller", count_distinct("provider_key").alias("listed_sellers")
    )
    combined = sum_by_keys(keys, demand, supply)
    return combined.withColumn(
        "orders_per_seller", ratio("order_count", "listed_sellers")
    )
