"""Published labels for statuses, trade domains, shipment types and categories."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, upper, when

from lanemart.functions.logic import first_matching_label
from lanemart.functions.text import normalize_text, has_text, null_if_empty, trimmed

IN_PROGRESS = "In-progress"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
IN_PROCESS = "In Process"
POINT_TO_POINT = "P2P"
OTHER_DOMAIN = "Others"
MISSING = "Missing"
UNDEFINED = "Undefined"
MULTI_CATEGORY = "Multi Category"


def retail_status(status: Column) -> Column:
    """Trim a retail status, defaulting to `IN_PROGRESS` if it is null or blank."""
    return coalesce(null_if_empty(trimmed(status)), lit(IN_PROGRESS))


def is_cancelled(status: Column) -> Column:
    """Return true if a retail status is cancelled, ignoring case and padding; never null."""
    return normalize_text(status).eqNullSafe(CANCELLED.lower())


def logistics_status(status: Column) -> Column:
    """Map a shipment status to `DELIVERED`, `CANCELLED` or `IN_PROCESS`."""
    upper_status = upper(status)
    return first_matching_label(
        {
            DELIVERED: upper_status == "COMPLETED",
            CANCELLED: upper_status == "CANCELLED",
        },
        otherwise=IN_PROCESS,
    )


def domain_label(domain: Column, code: str, label: str) -> Column:
    """Return ``label`` if the trimmed domain equals ``code``, otherwise `OTHER_DOMAIN`."""
    return when(trimmed(domain) == code, label).otherwise(OTHER_DOMAIN)


def shipment_type(
    carrier: Column, reported_type: Column, p2p_carriers: Collection[str]
) -> Column:
    """Return `POINT_TO_POINT` for point-to-point-only carriers, otherwise ``reported_type``."""
    return when(carrier.isin(*p2p_carriers), POINT_TO_POINT).otherwise(reported_type)


def default_category(category: Column) -> Column:
    """Return a shipment's category, or `UNDEFINED` if it is null or empty."""
    return coalesce(null_if_empty(category), lit(UNDEFINED))


def resolve_category(label: Column, multi_category_flag: Column) -> Column:
    """Resolve an order sub-category to `MULTI_CATEGORY` if flagged, else ``label`` or `MISSING`."""
    single_category = coalesce(label, lit(MISSING))
    return when(multi_category_flag == 1, MULTI_CATEGORY).otherwise(single_category)


def is_classified(sub_category: Column) -> Column:
    """Return true unless the value is null, empty or ``undefined`` (ignoring case); never null."""
    return has_text(sub_category) & (lower(sub_category) != UNDEFINED.lower())
