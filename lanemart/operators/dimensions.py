"""Dimension tables for the dashboard filters, and the rosters used for seller counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanemart.feeds import Feed
from lanemart.functions.keys import logistics_provider_key
from lanemart.functions.times import year_and_month
from lanemart.operators.frames import union_labelled
from lanemart.schema import SELLER_GEO


def dim_dates(orders: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the distinct days in each feed's fact or daily mart. Gaps are not filled."""
    days = {
        feed.name: df.select("order_date").distinct() for feed, df in orders.items()
    }
    return union_labelled("feed", days)


def dim_districts(postal: DataFrame) -> DataFrame:
    """Return all state and district pairs in the postal table, including those without orders."""
    columns = col("state").alias("delivery_state"), col("district").alias(
        "delivery_district"
    )
    return postal.select(*columns).distinct()


def dim_categories(orders: DataFrame) -> DataFrame:
    """Return all category and sub-category pairs in the B2C fact or its sub-category mart."""
    renamed = orders.withColumnRenamed("consolidated_categories", "category")
    return renamed.select("category", "sub_category").distinct()


def sellers_from_orders(b2c_fact: DataFrame) -> DataFrame:
    """Return the sellers with orders, by day, category and location."""
    category = col("consolidated_categories").alias("category")
    sales = b2c_fact.select(
        "provider_key", "order_date", category, "sub_category", *SELLER_GEO
    )
    return sales.distinct()


def logistics_providers(logistics_fact: DataFrame) -> DataFrame:
    """Return the active logistics providers by day and pickup district."""
    provider_key = logistics_provider_key().alias("provider_key")
    return logistics_fact.select(provider_key, "order_date", *SELLER_GEO).distinct()


def monthly_roster(daily_roster: DataFrame) -> DataFrame:
    """Deduplicate a daily seller or logistics roster to one row per provider, month and location."""
    return daily_roster.select(
        "provider_key", *SELLER_GEO, *year_and_month()
    ).distinct()
