"""Validate and filter raw lines, and report rejection reasons."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
    when,
)

from lanemart.feeds import CATALOG, LOGISTICS, Feed
from lanemart.functions.labels import (
    CANCELLED,
    POINT_TO_POINT,
    logistics_status,
    shipment_type,
)
from lanemart.functions.logic import all_of, any_of, first_matching_label
from lanemart.functions.numbers import is_number, ratio
from lanemart.functions.times import is_valid_time
from lanemart.rules import DEFAULT_RULES, Rules

KEPT = "kept"


def filter_dated_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Keep lines with a valid date and add that date as ``order_date``."""
    return lines.filter(feed.has_day()).withColumn("order_date", feed.day())


def count_lines_per_day(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``line_count`` for each day in a feed, before applying exclusion rules."""
    return (
        filter_dated_lines(lines, feed)
        .groupBy("order_date")
        .agg(count("*").alias("line_count"))
    )


def filter_valid_lines(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep lines that qualify for the feed's fact table and add ``order_date``."""
    valid_lines = lines.filter(all_of(_build_validation_checks(feed, rules).values()))
    return valid_lines.withColumn("order_date", feed.day())


def with_outcome(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add an ``outcome`` column with each line's first failed check, or `KEPT` if all pass."""
    failures = {
        reason: ~check
        for reason, check in _build_validation_checks(feed, rules).items()
    }
    return lines.withColumn("outcome", first_matching_label(failures, otherwise=KEPT))


def compute_outcome_shares(labelled_lines: DataFrame, feed: Feed) -> DataFrame:
    """Count `with_outcome` lines by app and outcome, with each count's share of the app's total."""
    counts = labelled_lines.groupBy(col(feed.app_column).alias("app"), "outcome").agg(
        count("*").alias("line_count")
    )
    app_total = F.sum("line_count").over(Window.partitionBy("app"))
    return counts.withColumn("line_share", ratio("line_count", app_total))


def find_malformed_values(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per non-null timestamp or quantity in an order feed that fails to parse."""
    checks = _build_malformed_checks(feed)
    error_structs = (
        when(is_malformed, struct(lit(name).alias("field"), col(name).alias("value")))
        for name, is_malformed in checks.items()
    )
    return lines.filter(any_of(checks.values())).select(
        col(feed.app_column).alias("app"),
        col(_get_order_id_column(feed)).alias("order_id"),
        inline(array_compact(array(*error_structs))),
        "landed_at",
    )


def build_malformed_line_struct(feed: Feed, *extra_cols: Column) -> Column:
    """Build a struct of `find_malformed_values` inputs and ``extra_cols``; null if well-formed."""
    checks = _build_malformed_checks(feed)
    line_struct = struct(
        feed.app_column, _get_order_id_column(feed), *checks, "landed_at", *extra_cols
    )
    return when(any_of(checks.values()), line_struct)


def is_valid_line(feed: Feed, rules: Rules) -> Column:
    """True for lines kept by `filter_valid_lines`."""
    return all_of(_build_validation_checks(feed, rules).values())


def is_staging_seller(rules: Rules) -> Column:
    """True for retail lines from a seller app that only sends test traffic."""
    return col("seller_np").isin(*rules.staging_sellers)


def is_test_shipment(rules: Rules) -> Column:
    """True for logistics lines whose carrier or booking app is a test system."""
    is_test_carrier = _contains_any("bpp_id", rules.test_carrier_words)
    return is_test_carrier | _contains_any("bap_id", rules.test_booker_words)


def is_rejected_booking(rules: Rules) -> Column:
    """True if the carrier rejected the booking. A missing response is not a rejection."""
    error_code = col("on_confirm_error_code")
    is_nack = col("on_confirm_sync_response").eqNullSafe("NACK")
    return is_nack | (error_code.isNotNull() & error_code.isin(*rules.rejection_codes))


def is_unassigned_cancel(rules: Rules) -> Column:
    """True for point-to-point bookings since the cutover that were cancelled without an agent."""
    resolved_type = shipment_type(
        col("bpp_id"), col("shipment_type"), rules.point_to_point_carriers
    )
    return (
        LOGISTICS.between(first=rules.unassigned_cancel_cutover)
        & (logistics_status(col("latest_order_status")) == CANCELLED)
        & resolved_type.eqNullSafe(POINT_TO_POINT)
        & ~is_valid_time(col("f_agent_assigned_at_date"))
    )


def _build_validation_checks(feed: Feed, rules: Rules) -> dict[str, Column]:
    """Return the predicates a line must satisfy, in priority order, keyed by rejection reason."""
    date_checks = {
        "no_day": feed.has_day(),
        "before_start": feed.between(rules.first_day_of(feed)),
    }
    if feed is CATALOG:
        return date_checks
    if feed is LOGISTICS:
        return date_checks | {
            "no_app": col("bap_id").isNotNull() & col("bpp_id").isNotNull(),
            "test_traffic": ~is_test_shipment(rules),
            "rejected": ~is_rejected_booking(rules),
            "unassigned_cancel": ~is_unassigned_cancel(rules),
        }
    return date_checks | {
        "no_app": col("seller_np").isNotNull(),
        "test_traffic": ~is_staging_seller(rules),
    }


def _build_malformed_checks(feed: Feed) -> dict[str, Column]:
    """Map string timestamp and quantity columns to predicates for non-null, unparseable values."""
    validators = (
        {"f_agent_assigned_at_date": is_valid_time}
        if feed is LOGISTICS
        else {"qty": is_number}
    )
    if feed.has_text_times:
        validators[feed.time_column] = is_valid_time
    return {
        name: col(name).isNotNull() & ~is_valid(col(name))
        for name, is_valid in validators.items()
    }


def _get_order_id_column(feed: Feed) -> str:
    return "order_id" if feed is LOGISTICS else "network_order_id"


def _contains_any(column: str, keywords: Iterable[str]) -> Column:
    return any_of(lower(column).contains(keyword.lower()) for keyword in keywords)
