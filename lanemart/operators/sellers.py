"""Seller lifecycle: activation, retention, location history and listings as of each order date.

Windows run over one row per seller and day or month, so their size is bounded by the date range,
even when the data is skewed towards one large retail chain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    last,
    lead,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from lanemart.functions.keys import retail_provider_key
from lanemart.functions.logic import first_matching_label, zero_if_null
from lanemart.functions.numbers import ratio
from lanemart.operators.calendars import cross_join_calendar
from lanemart.operators.frames import sum_by_keys, union_all
from lanemart.scratch import materialize

_LOCATION_COLUMNS = ("seller_state_code", "seller_district")


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Drop raw listings without a date or seller and add the provider key used to join to orders."""
    valid_listings = listings.dropna(
        subset=["listing_date", "seller_app", "provider_id"]
    )
    return valid_listings.withColumn(
        "provider_key", retail_provider_key(app="seller_app")
    )


def compute_seller_activation(b2c_fact: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each seller's activation status and days from first listing to first order."""
    listing_stats = (
        prepare_listings(listings)
        .groupBy("provider_key")
        .agg(
            F.min("listing_date").alias("first_listed"),
            F.max("listing_date").alias("last_listed"),
        )
    )
    order_stats = (
        b2c_fact.dropna(subset="provider_key")
        .groupBy("provider_key")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            count_distinct("order_date", "network_order_id").alias("order_count"),
        )
    )
    status_conditions = {
        "never_sold": isnull("first_order"),
        "unlisted": isnull("first_listed"),
    }
    return listing_stats.join(order_stats, "provider_key", "full").select(
        "provider_key",
        first_matching_label(status_conditions, otherwise="selling").alias(
            "seller_status"
        ),
        "first_listed",
        "last_listed",
        "first_order",
        "last_order",
        zero_if_null("order_count").alias("order_count"),
        datediff("first_order", "first_listed").alias("days_to_first_order"),
    )


def compute_seller_retention(b2c_fact: DataFrame) -> DataFrame:
    """Compute monthly retention for seller cohorts defined by the month of their first order."""
    cohort_col = "cohort_month"
    month_col = "activity_month"
    activity = materialize(
        b2c_fact.select("provider_key", trunc("order_date", "month").alias(month_col))
        .dropna()
        .distinct()
        .withColumn(
            cohort_col, F.min(month_col).over(Window.partitionBy("provider_key"))
        )
        .groupBy(cohort_col, month_col)
        .agg(count("*").alias("active_sellers"))
    )
    month_spine = cross_join_calendar(
        activity.select(cohort_col).distinct(), activity, month_col
    ).filter(col(month_col) >= col(cohort_col))
    # Every seller is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_sellers").over(Window.partitionBy(cohort_col))
    return sum_by_keys([cohort_col, month_col], activity, month_spine).select(
        cohort_col,
        month_col,
        months_between(month_col, cohort_col).cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_sellers",
        ratio("active_sellers", cohort_size).alias("retention"),
    )


def build_location_history(
    roster: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a seller's listing days in one district.

    If ``history`` is given, newer roster days extend or close its open intervals. Days up to a
    seller's ``last_seen`` are already in the history and are skipped, so the merge is idempotent.
    """
    intervals = _get_daily_locations(roster)
    seller_window = Window.partitionBy("provider_key")
    if history is not None:
        existing = history.withColumn("known_until", col("last_seen"))
        high_watermark = F.max("known_until").over(seller_window)
        is_new = coalesce(col("valid_from") > high_watermark, lit(True))
        intervals = (
            union_all([existing, intervals])
            .withColumn("counts", col("known_until").isNotNull() | is_new)
            .filter("counts")
        )

    ordered_window = seller_window.orderBy("valid_from")
    location = struct(*_LOCATION_COLUMNS)
    return (
        intervals.withColumn(
            "moved", ~location.eqNullSafe(lag(location).over(ordered_window))
        )
        .withColumn("run", count_if("moved").over(ordered_window))
        .groupBy("provider_key", "run", *_LOCATION_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("listing_days").alias("listing_days"),
        )
        .withColumn("valid_to", lead("valid_from").over(ordered_window))
        .select(
            "provider_key",
            "valid_from",
            "valid_to",
            "last_seen",
            *_LOCATION_COLUMNS,
            "listing_days",
        )
    )


def _get_daily_locations(roster: DataFrame) -> DataFrame:
    """Return each seller's most frequently listed location per day as a one-day interval."""
    location_counts = (
        roster.dropna(subset=_LOCATION_COLUMNS)
        .groupBy("provider_key", "order_date", *_LOCATION_COLUMNS)
        .count()
    )
    most_frequent = F.min(struct((-col("count")).alias("rarity"), *_LOCATION_COLUMNS))
    return (
        location_counts.groupBy("provider_key", col("order_date").alias("valid_from"))
        .agg(*(most_frequent[name].alias(name) for name in _LOCATION_COLUMNS))
        .withColumns({"last_seen": col("valid_from"), "listing_days": lit(1)})
    )


def join_listings_as_of_order(b2c_fact: DataFrame, listings: DataFrame) -> DataFrame:
    """Join daily sales per seller and sub-category to the latest listing on or before that day.

    This as-of join unions sales and listings into one timeline and forward-fills the last listing.
    """
    join_keys = ("provider_key", "sub_category")
    sales = b2c_fact.select(
        *join_keys,
        "order_date",
        col("network_order_id").isNotNull().cast("long").alias("orders"),
    )
    listing_events = prepare_listings(listings).select(
        *join_keys, col("listing_date").alias("order_date"), "listing_date", "category"
    )
    timeline = (
        union_all([sales, listing_events])
        .dropna(subset=join_keys)
        .groupBy("order_date", *join_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("listing_date").alias("listed_on"),
            F.max("category").alias("category"),
        )
    )
    listing = when(col("listed_on").isNotNull(), struct("listed_on", "category"))
    as_of_window = Window.partitionBy(*join_keys).orderBy("order_date")
    return (
        timeline.withColumn(
            "latest", last(listing, ignorenulls=True).over(as_of_window)
        )
        .dropna(subset="order_count")
        .select(
            *join_keys,
            "order_date",
            "order_count",
            col("latest.listed_on").alias("last_listed"),
            datediff("order_date", "latest.listed_on").alias("age_days"),
            col("latest.category").alias("listed_category"),
        )
    )
