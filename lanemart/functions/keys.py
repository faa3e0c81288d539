"""Composite provider keys. A provider ID is unique only within its app, so keys combine both.

The dashboard uses three key formats, which cannot be joined to each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, trim

from lanemart.functions.text import normalize_text


def retail_provider_key(app: str = "seller_np") -> Column:
    """Build ``app-provider`` with each part trimmed and lowercased; null if either part is null."""
    return concat(
        normalize_text(col(app)), lit("-"), normalize_text(col("provider_id"))
    )


def catalog_provider_key() -> Column:
    """Build ``app__provider`` without normalization, treating nulls as empty strings."""
    return concat_ws("", "seller_app", lit("__"), "provider_id")


def logistics_provider_key() -> Column:
    """Build ``provider_carrier`` with outer spaces trimmed, treating nulls as empty strings."""
    return trim(concat_ws("", "provider_id", lit("_"), "bpp_id"))
