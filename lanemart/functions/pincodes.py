"""Pincode (postal code) cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper, when

# Sentinel for non-numeric pincodes in the logistics fact table.
NO_PINCODE = "-1"


def unmasked_pincode(pincode: Column) -> Column:
    """Return a retail pincode, or null if the app masked it with ``*`` or ``XXX`` (ignoring case)."""
    return when(~(pincode.contains("*") | upper(pincode).contains("XXX")), pincode)


def numeric_pincode(pincode: Column) -> Column:
    """Strip leading zeros from a logistics pincode; return `NO_PINCODE` unless it is all digits."""
    number = when(pincode.rlike(r"\A\d+\z"), pincode.try_cast("long"))
    return coalesce(number.cast("string"), lit(NO_PINCODE))


def is_well_formed_pincode(pincode: Column) -> Column:
    """Return true if ``pincode`` is exactly six digits."""
    return pincode.rlike(r"\A\d{6}\z")
