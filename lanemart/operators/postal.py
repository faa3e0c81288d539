"""Validate manually maintained postal sheets and upsert corrections into the postal table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from lanemart.functions.logic import first_matching_label
from lanemart.functions.text import has_text
from lanemart.schema import LOCATION_COLUMNS


def sheet_pincodes(sheet: DataFrame) -> DataFrame:
    """Aggregate a sheet to one row per pincode, with ``sheet_rows``, ``place`` and ``is_conflict``.

    A pincode is in conflict if it maps to multiple locations. Exact duplicates are not conflicts.
    """
    location = struct(*LOCATION_COLUMNS)
    return sheet.groupBy("pincode").agg(
        count("*").alias("sheet_rows"),
        F.min(location).alias("place"),
        (F.min(location) != F.max(location)).alias("is_conflict"),
    )


def accepted_postal(sheet: DataFrame) -> DataFrame:
    """Build the postal table: one unmodified row per pincode that maps to exactly one location."""
    is_valid = has_text(col("pincode")) & ~col("is_conflict")
    return sheet_pincodes(sheet).filter(is_valid).select("pincode", "place.*")


def get_rejected_postal_rows(sheet: DataFrame) -> DataFrame:
    """Return the distinct rows excluded by `accepted_postal`, each with its ``reason``."""
    return _get_rejected_rows(sheet, {})


def accepted_corrections(sheet: DataFrame) -> DataFrame:
    """Return the corrections that pass `accepted_postal` and have a non-null district and state."""
    return accepted_postal(sheet).filter(~_is_incomplete())


def get_rejected_corrections(sheet: DataFrame) -> DataFrame:
    """Return the distinct rows excluded by `accepted_corrections`, each with its ``reason``."""
    return _get_rejected_rows(sheet, {"incomplete": _is_incomplete()})


def merge_corrections(postal: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into the postal table and add each pincode's ``change_type``.

    A correction replaces the entire row for its pincode. No rows are deleted.
    """
    old, new = col("old"), col("new")
    joined = postal.select("pincode", struct(*LOCATION_COLUMNS).alias("old")).join(
        corrections.select("pincode", struct(*LOCATION_COLUMNS).alias("new")),
        "pincode",
        "full",
    )
    change_type = first_matching_label(
        {"inserted": old.isNull(), "updated": new != old}, "unchanged"
    )
    location_cols = (coalesce(new, old)[name].alias(name) for name in LOCATION_COLUMNS)
    return joined.select("pincode", *location_cols, change_type.alias("change_type"))


def _is_incomplete() -> Column:
    return col("district").isNull() | col("state").isNull()


def _get_rejected_rows(sheet: DataFrame, extra_reasons: dict[str, Column]) -> DataFrame:
    conflicts = (
        sheet_pincodes(sheet).filter("is_conflict").select("pincode", "is_conflict")
    )
    reasons = {"no_pincode": ~has_text(col("pincode")), "conflict": col("is_conflict")}
    return (
        sheet.distinct()
        .join(conflicts, "pincode", "left")
        .select(
            "pincode",
            *LOCATION_COLUMNS,
            first_matching_label(reasons | extra_reasons).alias("reason")
        )
        .filter(col("reason").isNotNull())
    )
