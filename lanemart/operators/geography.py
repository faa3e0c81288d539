"""Enrich rows with district and state by pincode, and apply later corrections."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from lanemart.feeds import Feed
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.joins import Lookup
from lanemart.operators.postal import accepted_corrections, accepted_postal
from lanemart.schema import LOCATION_COLUMNS

# A country's full postal sheet is a few megabytes. Sheets above this limit use a shuffle join.
MAX_SHEET_BROADCAST_BYTES = 64 << 20


def build_sheet_lookup(sheet: DataFrame) -> Lookup:
    """Build a lookup from an unfiltered postal sheet, checking whether it can be broadcast."""
    return Lookup.measured(sheet, MAX_SHEET_BROADCAST_BYTES)


def build_postal_lookup(sheet: DataFrame) -> Lookup:
    """Build the `add_geography` lookup from the valid pincodes of a sheet or stored postal table.

    Pincodes are unique in the lookup, so joining to it preserves the row count.
    """
    return build_sheet_lookup(sheet).narrowed(accepted_postal)


def build_correction_lookup(sheet: DataFrame) -> Lookup:
    """Build the `repair_geography` lookup from the valid rows of a corrections sheet."""
    return build_sheet_lookup(sheet).narrowed(accepted_corrections)


def add_location_struct(
    df: DataFrame, postal: Lookup, pincode_col: str, output_col: str
) -> DataFrame:
    """Add the location of ``pincode_col`` as the struct ``output_col``; null if unmatched."""
    columns = (
        col("pincode").alias(pincode_col),
        struct(*LOCATION_COLUMNS).alias(output_col),
    )
    return postal.narrowed(lambda table: table.select(*columns)).attach_to(
        df, [pincode_col]
    )


def add_side_geography(
    df: DataFrame, postal: Lookup, side: str, pincode_col: str
) -> DataFrame:
    """Add the district, state and state code of ``side``; null if the pincode is unmatched."""
    renames = {"pincode": pincode_col} | {
        field: f"{side}_{field}" for field in LOCATION_COLUMNS
    }
    return postal.narrowed(lambda table: table.withColumnsRenamed(renames)).attach_to(
        df, [pincode_col]
    )


def add_geography(df: DataFrame, feed: Feed, postal: Lookup) -> DataFrame:
    """Add geography columns for every side that ``feed`` has a pincode for."""
    for side, pincode_col in feed.pincodes.items():
        df = add_side_geography(df, postal, side, pincode_col)
    return df


def has_duplicate_pincodes(postal: Lookup) -> bool:
    """Check for duplicate pincodes. Without any, joining to the lookup preserves the row count."""
    return not postal.table.groupBy("pincode").count().filter("count > 1").isEmpty()


def find_row_count_mismatch_days(
    source_df: DataFrame, enriched_df: DataFrame
) -> list[date | None]:
    """Return the dates on which ``source_df`` and ``enriched_df`` have different row counts."""
    counts = sum_by_keys(
        ["order_date"],
        source_df.select("order_date", lit(1).alias("before")),
        enriched_df.select("order_date", lit(1).alias("after")),
    )
    mismatches = counts.filter("before != after").select("order_date").collect()
    return sorted((day for (day,) in mismatches), key=str)


def repair_geography(fact: DataFrame, feed: Feed, corrections: Lookup) -> DataFrame:
    """Overwrite the geography of corrected pincodes, leaving all other values unchanged.

    ``delivery_changed`` and ``seller_changed`` flag whether that side's values changed.
    """
    for side, pincode_col in feed.pincodes.items():
        stored = location_struct(side)
        repaired = coalesce("correction", stored)
        fact = (
            add_location_struct(fact, corrections, pincode_col, "correction")
            .withColumn(f"{side}_changed", repaired != stored)
            .withColumns(
                {f"{side}_{field}": repaired[field] for field in LOCATION_COLUMNS}
            )
            .drop("correction")
        )
    return fact


def location_struct(side: str) -> Column:
    """Return the district, state and state code columns of ``side`` as a struct."""
    return struct(*(col(f"{side}_{field}").alias(field) for field in LOCATION_COLUMNS))


def count_rows_by_location(
    fact: DataFrame, feed: Feed, only_changed: bool = False
) -> DataFrame:
    """Count fact rows per side, day and location; ``only_changed`` keeps those a repair changed."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            location_struct(side).alias("place"),
            (col(f"{side}_changed") if only_changed else lit(True)).alias("counts"),
        )
        for side in feed.pincodes
    ]
    exploded = fact.select("order_date", inline(array(*side_structs))).filter("counts")
    return exploded.groupBy(
        "side", "order_date", *(f"place.{field}" for field in LOCATION_COLUMNS)
    ).count()
