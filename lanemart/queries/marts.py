"""Mart, dimension and roster queries. Each query overwrites its table and returns it."""

from pyspark.sql import DataFrame, SparkSession

from lanemart import tables
from lanemart.feeds import B2B, B2C, CATALOG, LOGISTICS, ORDER_FEEDS, VOUCHER
from lanemart.operators import dimensions, marts
from lanemart.operators.postal import accepted_postal
from lanemart.queries.inputs import Inputs
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize


def district_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish B2C orders, items and local-trade shares per day and seller-to-buyer lane."""
    inputs = Inputs(spark, data_dir, target, rules)
    return inputs.warehouse.publish(
        tables.DISTRICT_DAILY, marts.district_daily(inputs.fact(B2C))
    )


def category_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish B2C orders, items and local-trade shares per day, category and lane."""
    inputs = Inputs(spark, data_dir, target, rules)
    return inputs.warehouse.publish(
        tables.CATEGORY_DAILY, marts.category_daily(inputs.fact(B2C))
    )


def sub_category_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish B2C orders, items and local-trade shares per day, category, sub-category and lane."""
    inputs = Inputs(spark, data_dir, target, rules)
    mart_df = marts.sub_category_daily(inputs.fact(B2C))
    return inputs.warehouse.publish(tables.SUB_CATEGORY_DAILY, mart_df)


def b2b_district_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish B2B order and item counts per day and delivery district."""
    inputs = Inputs(spark, data_dir, target, rules)
    mart_df = marts.delivery_daily(inputs.fact(B2B))
    return inputs.warehouse.publish(tables.B2B_DISTRICT_DAILY, mart_df)


def voucher_district_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish gift-voucher order and item counts per day and delivery district."""
    inputs = Inputs(spark, data_dir, target, rules)
    mart_df = marts.delivery_daily(inputs.fact(VOUCHER))
    return inputs.warehouse.publish(tables.VOUCHER_DISTRICT_DAILY, mart_df)


def logistics_district_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish shipment counts and local shares per day and pick-up-to-delivery lane."""
    inputs = Inputs(spark, data_dir, target, rules)
    mart_df = marts.logistics_district_daily(inputs.fact(LOGISTICS))
    return inputs.warehouse.publish(tables.LOGISTICS_DISTRICT_DAILY, mart_df)


def logistics_category_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish shipped retail orders, items and local shares per day, category and lane."""
    inputs = Inputs(spark, data_dir, target, rules)
    mart_df = marts.logistics_category_daily(inputs.fact(LOGISTICS))
    return inputs.warehouse.publish(tables.LOGISTICS_CATEGORY_DAILY, mart_df)


def district_monthly(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish total and local orders of all order feeds per month, delivery and seller district."""
    inputs = Inputs(spark, data_dir, target, rules)
    return inputs.warehouse.publish(
        tables.DISTRICT_MONTHLY, inputs.monthly(*ORDER_FEEDS)
    )


def category_penetration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish order counts per day, delivery district and sub-category, with category subtotals."""
    inputs = Inputs(spark, data_dir, target, rules)
    fact_df = materialize(inputs.fact(B2C).select(*marts.CONSUMER_MART_INPUT))
    mart_df = marts.category_penetration(
        marts.category_daily(fact_df), marts.sub_category_daily(fact_df)
    )
    return inputs.warehouse.publish(tables.CATEGORY_PENETRATION, mart_df)


def dim_dates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the distinct order dates for each of the B2C and B2B feeds."""
    inputs = Inputs(spark, data_dir, target, rules)
    dates_df = dimensions.dim_dates({feed: inputs.kept(feed) for feed in (B2C, B2B)})
    return inputs.warehouse.publish(tables.DIM_DATES, dates_df)


def dim_districts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the distinct state and district names in the postal table."""
    inputs = Inputs(spark, data_dir, target)
    districts_df = dimensions.dim_districts(
        accepted_postal(inputs.source.postal_sheet())
    )
    return inputs.warehouse.publish(tables.DIM_DISTRICTS, districts_df)


def dim_categories(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the distinct category and sub-category pairs in B2C orders."""
    inputs = Inputs(spark, data_dir, target, rules)
    categories_df = dimensions.dim_categories(inputs.unlocated(B2C))
    return inputs.warehouse.publish(tables.DIM_CATEGORIES, categories_df)


def sellers_from_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish sellers with orders, by day, category and location."""
    inputs = Inputs(spark, data_dir, target, rules)
    roster_df = dimensions.sellers_from_orders(inputs.fact(B2C))
    return inputs.warehouse.publish(tables.SELLERS_FROM_ORDERS, roster_df)


def monthly_sellers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish catalogue sellers by month and district."""
    inputs = Inputs(spark, data_dir, target, rules)
    roster_df = dimensions.monthly_roster(inputs.fact(CATALOG))
    return inputs.warehouse.publish(tables.MONTHLY_SELLERS, roster_df)


def logistics_providers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish logistics providers by day and pick-up district."""
    inputs = Inputs(spark, data_dir, target, rules)
    roster_df = dimensions.logistics_providers(inputs.fact(LOGISTICS))
    return inputs.warehouse.publish(tables.LOGISTICS_PROVIDERS, roster_df)


def monthly_logistics_providers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish logistics providers by month and pick-up district."""
    inputs = Inputs(spark, data_dir, target, rules)
    roster_df = dimensions.monthly_roster(
        dimensions.logistics_providers(inputs.fact(LOGISTICS))
    )
    return inputs.warehouse.publish(tables.MONTHLY_LOGISTICS_PROVIDERS, roster_df)
