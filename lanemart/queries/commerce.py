"""Fulfilment, seller lifecycle and trade network queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanemart import tables
from lanemart.feeds import B2C, CATALOG, LOGISTICS
from lanemart.operators import baskets, fulfilment, marts, networks, sellers, sketches
from lanemart.plans.sellers import merge_location_history
from lanemart.queries.inputs import Inputs, get_last_publication_time
from lanemart.rules import DEFAULT_RULES, Rules


def order_shipment_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile B2C orders with the logistics feed."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return fulfilment.order_shipment_match(
        inputs.unlocated(B2C), inputs.unlocated(LOGISTICS)
    )


def carrier_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly shipment outcomes and coverage per logistics carrier."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return fulfilment.carrier_scorecard(inputs.fact(LOGISTICS))


def cancellation_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly cancellation rates and median time to cancel per seller app and reason."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return fulfilment.cancellation_report(inputs.lines(B2C), rules=rules)


def seller_activation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute activation metrics for each seller, from first listing to first order."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sellers.compute_seller_activation(
        inputs.unlocated(B2C), inputs.lines(CATALOG)
    )


def seller_retention(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the retention rate of each monthly seller cohort in subsequent months."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sellers.compute_seller_retention(inputs.unlocated(B2C))


def seller_location_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    merge_from: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge seller location history in two batches: dates before ``merge_from``, then the rest."""
    inputs = Inputs(spark, data_dir, target, rules)
    merge_from = merge_from or get_last_publication_time().date()
    roster_df = inputs.fact(CATALOG)
    is_incremental = col("order_date") >= merge_from
    merge_location_history(roster_df.filter(~is_incremental), inputs.warehouse)
    return merge_location_history(roster_df.filter(is_incremental), inputs.warehouse)


def listing_at_order_time(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join daily sales to catalogue listings as of the order date."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sellers.join_listings_as_of_order(
        inputs.unlocated(B2C), inputs.lines(CATALOG)
    )


def district_supply_rank(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank districts by their importance as suppliers in the trade network."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return networks.district_supply_rank(marts.district_daily(inputs.fact(B2C)))


def masked_flow_estimate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate state-to-state flows, allocating orders with a masked or unknown location."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return networks.estimate_masked_flows(marts.district_daily(inputs.fact(B2C)))


def merchant_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster provider keys that belong to the same merchant across apps."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return networks.cluster_merchants(inputs.lines(B2C), inputs.postal, rules=rules)


def purchase_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group B2C orders connected by a shared checkout or logistics booking."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return networks.assign_purchase_groups(
        inputs.lines(B2C), inputs.kept(LOGISTICS), rules=rules
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find frequent itemsets of sub-categories ordered together."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return baskets.frequent_baskets(inputs.unlocated(B2C))


def approx_active_sellers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write daily seller sketches per state and estimate weekly, monthly and all-time counts."""
    inputs = Inputs(spark, data_dir, target, rules)
    daily_df = sketches.build_seller_sketches(inputs.fact(CATALOG))
    return sketches.approx_active_sellers(
        inputs.warehouse.publish(tables.SELLER_SKETCHES, daily_df)
    )


def approx_pincode_reach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate cumulative distinct delivery pincodes and sellers per category and day."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sketches.approx_pincode_reach(inputs.unlocated(B2C), inputs.postal)


def approx_agent_wait(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate median and tail agent assignment latency per month, carrier and shipment type."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sketches.approx_agent_wait(inputs.lines(LOGISTICS), rules=rules)


def approx_top_items(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the network's best-selling items with approximate order line counts."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return sketches.approx_top_items(inputs.lines(B2C), rules=rules)
