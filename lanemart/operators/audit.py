"""Reconciliation checks across the raw lines, the postal sheet, the facts and the marts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
)

from lanemart.feeds import B2C, Feed
from lanemart.functions.labels import MISSING
from lanemart.functions.logic import any_of, first_matching_label, total
from lanemart.functions.pincodes import NO_PINCODE, is_well_formed_pincode
from lanemart.functions.text import has_text, trimmed
from lanemart.functions.times import month_start, month_start_from_parts, is_in_dates
from lanemart.operators.calendars import list_days
from lanemart.operators.facts import build_fact, clean_retail_lines
from lanemart.operators.frames import sum_by_keys, union_labelled
from lanemart.operators.geography import build_sheet_lookup
from lanemart.operators.joins import Lookup
from lanemart.operators.marts import ORDERS, district_daily
from lanemart.operators.postal import sheet_pincodes
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize


def enrichment_fanout(facts: Mapping[Feed, DataFrame], sheet: DataFrame) -> DataFrame:
    """Measure the fan-out of a join with the unvalidated postal sheet, per feed and day.

    Output row counts are computed without generating the duplicated rows.
    """
    sheet_lookup = build_sheet_lookup(sheet).narrowed(sheet_pincodes)

    def compute_fanout(feed: Feed) -> DataFrame:
        df = facts[feed].withColumn("factor", lit(1))
        match_counts = sheet_lookup.narrowed(
            lambda table: table.select("pincode", "sheet_rows")
        )
        for pincode in feed.pincodes.values():
            df = (
                match_counts.attach_to(
                    df.withColumn("pincode", col(pincode)), ["pincode"]
                )
                .withColumn("factor", col("factor") * coalesce("sheet_rows", lit(1)))
                .drop("sheet_rows")
            )
        return df.select("order_date", "factor")

    return (
        union_labelled("feed", {feed.name: compute_fanout(feed) for feed in facts})
        .groupBy("feed", "order_date")
        .agg(
            count("*").alias("rows_in"),
            F.sum("factor").alias("rows_out"),
            count_if(col("factor") > 1).alias("affected_rows"),
        )
        .withColumn("rows_match", col("rows_out") == col("rows_in"))
    )


def unmatched_pincodes(facts: Mapping[Feed, DataFrame], sheet: DataFrame) -> DataFrame:
    """Report fact pincodes that fail the geography lookup, with the reason and affected row count."""

    def unpivot_pincodes(feed: Feed) -> DataFrame:
        pairs = (
            struct(lit(side).alias("side"), col(pincode).alias("pincode"))
            for side, pincode in feed.pincodes.items()
        )
        return facts[feed].select("order_date", inline(array(*pairs)))

    fact_pincodes = (
        union_labelled("feed", {feed.name: unpivot_pincodes(feed) for feed in facts})
        .groupBy("feed", "side", "pincode")
        .agg(count("*").alias("fact_rows"), *_date_range_aggs())
    )
    pincode = col("pincode")
    is_conflict = col("is_conflict")
    known_pincodes = (
        sheet_pincodes(sheet).filter(has_text(pincode)).select("pincode", "is_conflict")
    )
    reasons = {
        "missing": ~has_text(pincode) | (pincode == NO_PINCODE),
        "conflict": is_conflict,
        "malformed": ~is_well_formed_pincode(pincode),
    }
    return (
        fact_pincodes.join(known_pincodes, "pincode", "left")
        .filter(is_conflict.isNull() | is_conflict)
        .withColumn("reason", first_matching_label(reasons, otherwise="unknown"))
        .select(
            "feed", "side", "pincode", "reason", "fact_rows", "first_day", "last_day"
        )
    )


def mart_reconciliation(
    b2c_fact: DataFrame, daily_marts: Mapping[str, DataFrame], b2c_monthly: DataFrame
) -> DataFrame:
    """Reconcile each B2C mart's monthly totals against the fact table.

    Item totals must match. ``overcount`` is the number of extra times a mart counts orders that
    span several of its lanes or categories.
    """
    marts = {
        name: mart.select(month_start(), ORDERS, "total_items")
        for name, mart in daily_marts.items()
    }
    marts["district_monthly"] = b2c_monthly.select(month_start_from_parts(), ORDERS)
    mart_totals = (
        union_labelled("table_name", marts)
        .groupBy("month_start", "table_name")
        .agg(
            F.sum(ORDERS).alias("mart_orders"), F.sum("total_items").alias("mart_items")
        )
    )
    fact_totals = b2c_fact.groupBy(month_start()).agg(
        count_distinct("order_date", "network_order_id").alias("fact_orders"),
        F.sum("total_items").alias("fact_items"),
    )
    return mart_totals.join(fact_totals, "month_start").select(
        "month_start",
        "table_name",
        "fact_orders",
        "fact_items",
        "mart_orders",
        "mart_items",
        (col("mart_orders") - col("fact_orders")).alias("overcount"),
    )


def inconsistent_orders(
    b2c_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find orders whose cleaned lines conflict on day, provider, status or delivery pincode.

    Lines that match on all four are pre-aggregated before the shuffle. Only orders with multiple
    remaining variants can conflict, so distinct counts are computed for those orders alone.
    """
    checked_cols = {
        "day_count": "order_date",
        "provider_count": "provider_key",
        "status_count": "order_status",
        "pincode_count": "delivery_pincode",
    }
    variants = materialize(
        clean_retail_lines(b2c_lines, B2C, rules)
        .dropna(subset="network_order_id")
        .withColumn("delivery_pincode", trimmed(col("delivery_pincode")))
        .groupBy("network_order_id", *checked_cols.values())
        .agg(count("*").alias("lines"))
    )
    candidates = variants.groupBy("network_order_id").count().filter("count > 1")
    return (
        variants.join(candidates, "network_order_id", "left_semi")
        .groupBy("network_order_id")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in checked_cols.items()
            ),
            F.sum("lines").alias("line_count"),
            *_date_range_aggs(),
        )
        .filter(any_of(col(name) > 1 for name in checked_cols))
    )


def order_categories(b2c_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List all source categories for each fact row with non-null keys; the fact has only one label.

    Lines are deduplicated first, so the list size is bounded by the number of categories.
    """
    keys = ("order_date", "network_order_id", "sub_category")
    categories = collect_list(coalesce("category", lit(MISSING)))
    return (
        filter_valid_lines(b2c_lines, B2C, rules)
        .dropna(subset=keys)
        .select(*keys, "category")
        .distinct()
        .groupBy(*keys)
        .agg(
            array_join(sort_array(categories), ",").alias("categories"),
            count("category").alias("category_count"),
        )
    )


def restatement_report(
    b2c_lines: DataFrame,
    postal: Lookup,
    published_at: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report daily district metrics that late-arriving lines have changed since ``published_at``.

    Both the published and final versions are computed only for days with late-arriving lines.
    """
    on_time = B2C.landed_before(published_at)
    late_days = list_days(filter_valid_lines(b2c_lines.filter(~on_time), B2C, rules))
    days = [day for day in late_days if day < published_at.date()]
    lines = b2c_lines.filter(B2C.around(days))
    keys = ["order_date", "delivery_state_code", "delivery_district"]

    def compute_metrics(version: str, source_lines: DataFrame) -> DataFrame:
        mart = district_daily(
            build_fact(source_lines, B2C, postal, rules).filter(is_in_dates(days))
        )
        return mart.select(
            *keys,
            col(ORDERS).alias(f"{version}_orders"),
            col("total_items").alias(f"{version}_items"),
            lit(1).alias(f"{version}_lanes"),
        )

    combined = sum_by_keys(
        keys,
        compute_metrics("published", lines.filter(on_time)),
        compute_metrics("final", lines),
    )
    change_types = {
        "added": col("published_lanes") == 0,
        "removed": col("final_lanes") == 0,
    }
    return combined.filter(
        "published_orders != final_orders OR published_items != final_items"
    ).select(
        *keys,
        "published_orders",
        "final_orders",
        "published_items",
        "final_items",
        first_matching_label(change_types, otherwise="changed").alias("change_type"),
    )


def storage_inventory(df: DataFrame) -> DataFrame:
    """Count a table's days, rows and data files. ``df`` must be read directly from its files."""
    by_file = df.groupBy("order_date", col("_metadata.file_path").alias("file")).count()
    return by_file.agg(
        count_distinct("order_date").alias("day_count"),
        total("count").alias("row_count"),
        *_date_range_aggs(),
        count_distinct("file").alias("file_count"),
    )


def _date_range_aggs() -> tuple[Column, Column]:
    return F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
