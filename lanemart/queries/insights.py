"""Queries for growth, seller concentration and precomputed dashboard views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanemart import tables
from lanemart.feeds import B2C, CATALOG, LOGISTICS
from lanemart.operators import concentration, dashboard, growth, marts
from lanemart.queries.inputs import Inputs
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize

_PROVIDER_ORDER_COLUMNS = ("order_date", "provider_key", "network_order_id")


def district_growth(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish month- and week-to-date growth per delivery district; return highest growth first."""
    inputs = Inputs(spark, data_dir, target, rules)
    start_date, as_of = inputs.report_span(as_of, months_back=1)
    report_df = growth.district_growth(
        marts.district_daily(inputs.fact(B2C, (start_date, as_of))), as_of
    )
    return growth.sort_district_growth(
        inputs.warehouse.publish(tables.DISTRICT_GROWTH, report_df)
    )


def sub_category_growth(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish month-to-date growth per sub-category; return highest growth first."""
    inputs = Inputs(spark, data_dir, target, rules)
    start_date, as_of = inputs.report_span(as_of, months_back=1)
    mart_df = marts.sub_category_daily(inputs.fact(B2C, (start_date, as_of)))
    report_df = growth.sub_category_growth(mart_df, as_of)
    published_df = inputs.warehouse.publish(tables.SUB_CATEGORY_GROWTH, report_df)
    return growth.sort_sub_category_growth(published_df)


def top_growth_districts(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each state's three fastest-growing districts and their top-gaining sub-category."""
    inputs = Inputs(spark, data_dir, rules=rules)
    start_date, as_of = inputs.report_span(as_of, months_back=1)
    fact_df = materialize(
        inputs.fact(B2C, (start_date, as_of)).select(*marts.CONSUMER_MART_INPUT)
    )
    district_df = marts.district_daily(fact_df)
    sub_category_df = marts.sub_category_daily(fact_df)
    return growth.top_growth_districts(district_df, sub_category_df, as_of)


def period_bounds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the growth reports' comparison periods and the number of order dates in each."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return growth.period_bounds(
        inputs.kept(B2C, inputs.report_span(None, months_back=1))
    )


def growth_history(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute order growth per district as of each historical date."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return growth.growth_history(marts.district_daily(inputs.fact(B2C)))


def provider_running_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the latest month's Pareto curve: orders per provider with a running total."""
    inputs = Inputs(spark, data_dir, rules=rules)
    start_date, as_of = inputs.report_span(as_of, months_back=0)
    return concentration.provider_running_orders(
        inputs.unlocated(B2C, (start_date, as_of)), as_of
    )


def seller_concentration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the percentage of providers that account for 80% of the latest month's orders."""
    inputs = Inputs(spark, data_dir, target, rules)
    start_date, as_of = inputs.report_span(as_of, months_back=0)
    orders_df = materialize(
        inputs.unlocated(B2C, (start_date, as_of)).select(*_PROVIDER_ORDER_COLUMNS)
    )
    concentration_df = concentration.seller_concentration(orders_df, as_of)
    return inputs.warehouse.publish(tables.SELLER_CONCENTRATION, concentration_df)


def concentration_history(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute seller concentration per month and category."""
    inputs = Inputs(spark, data_dir, rules=rules)
    fact_df = inputs.unlocated(B2C)
    orders_df = materialize(
        fact_df.select(*_PROVIDER_ORDER_COLUMNS, "consolidated_categories")
    )
    return concentration.concentration_history(orders_df)


def dashboard_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact monthly order, item, seller and pincode counts at every drill-down level."""
    inputs = Inputs(spark, data_dir, rules=rules)
    fact_df = inputs.fact(B2C)
    delivery_cols = ("delivery_state_code", "delivery_district", "delivery_pincode")
    orders_df = fact_df.select(
        *_PROVIDER_ORDER_COLUMNS,
        *delivery_cols,
        "consolidated_categories",
        "total_items"
    )
    return dashboard.dashboard_rollup(materialize(orders_df))


def state_flow_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly state-to-state flows for B2C orders and for shipments."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return dashboard.state_flow_matrix(inputs.monthly(B2C, LOGISTICS))


def top_supply_districts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top five supplying districts per delivery district and month."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return dashboard.top_supply_districts(marts.district_daily(inputs.fact(B2C)))


def active_sellers_masked(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count listed sellers per month, state, district and category, suppressing small counts."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return dashboard.active_sellers_masked(inputs.fact(CATALOG))


def rolling_demand(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily, 7-day and 28-day orders and 28-day distinct sellers per delivery state."""
    inputs = Inputs(spark, data_dir, rules=rules)
    fact_df = inputs.fact(B2C)
    orders_df = materialize(
        fact_df.select(*_PROVIDER_ORDER_COLUMNS, "delivery_state_code")
    )
    return dashboard.rolling_demand(orders_df)


def supply_demand_gap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare monthly demand with locally listed sellers per district and sub-category."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return dashboard.supply_demand_gap(inputs.fact(B2C), inputs.fact(CATALOG))
