"""Queries that load the postal table and the fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanemart import tables
from lanemart.feeds import B2B, B2C, CATALOG, LOGISTICS, VOUCHER, Feed
from lanemart.operators.postal import accepted_postal
from lanemart.plans.facts import load_facts
from lanemart.plans.postal import backfill_geography, load_postal, merge_postal
from lanemart.queries.inputs import Inputs
from lanemart.rules import DEFAULT_RULES, Rules


def postal_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the postal sheet, quarantine invalid rows and load the valid ones."""
    inputs = Inputs(spark, data_dir, target)
    return load_postal(inputs.source.postal_sheet(), inputs.warehouse)


def postal_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert corrections into the postal table and report which pincodes changed."""
    inputs = Inputs(spark, data_dir, target)
    inputs.warehouse.replace(
        tables.POSTAL, accepted_postal(inputs.source.postal_sheet())
    )
    return merge_postal(inputs.source.correction_sheet(), inputs.warehouse)


def b2c_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load B2C orders with seller and delivery geography, per day, order and sub-category."""
    return _load_fact(Inputs(spark, data_dir, target, rules), B2C, strict)


def b2b_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load B2B orders with delivery geography, one row per day and order."""
    return _load_fact(Inputs(spark, data_dir, target, rules), B2B, strict)


def voucher_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load gift-voucher orders with delivery geography, one row per day and order."""
    return _load_fact(Inputs(spark, data_dir, target, rules), VOUCHER, strict)


def logistics_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load deduplicated, accepted, non-test shipment lines with pick-up and delivery geography."""
    return _load_fact(Inputs(spark, data_dir, target, rules), LOGISTICS, strict)


def seller_roster(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load catalogue snapshots enriched with a provider key and seller geography."""
    return _load_fact(Inputs(spark, data_dir, target, rules), CATALOG, strict=False)


def backfill_geo(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date.min,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load three fact tables, backfill geography from ``first_day`` and return change counts."""
    inputs = Inputs(spark, data_dir, target, rules)
    feeds = (B2C, B2B, LOGISTICS)
    inputs.warehouse.publish_all(
        {tables.FACT_BY_FEED[feed]: inputs.fact(feed) for feed in feeds}
    )
    corrections_df = inputs.source.correction_sheet()
    return backfill_geography(corrections_df, inputs.warehouse, first_day, feeds=feeds)


def _load_fact(inputs: Inputs, feed: Feed, strict: bool) -> DataFrame:
    loaded_tables = load_facts(
        inputs.source, inputs.postal, inputs.warehouse, [feed], inputs.rules, strict
    )
    return loaded_tables[tables.FACT_BY_FEED[feed]]
