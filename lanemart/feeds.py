"""Raw feed definitions: schemas, event date expressions and time filters."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StringType, StructType

from lanemart.functions.logic import all_of, any_of
from lanemart.functions.times import (
    covering_date_ranges,
    is_valid_time,
    timestamp_ntz_literal,
)
from lanemart.schema import (
    LOCATION_COLUMNS,
    date_fields,
    schema,
    string_fields,
    timestamp_fields,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw feed.

    Date filters compare the raw time column with a literal to allow predicate pushdown.
    This also works for string timestamps, since valid ones sort chronologically.
    """

    name: str
    source_table: str
    schema: StructType
    time_column: str
    app_column: str
    # Maps each side available in the feed ("delivery" or "seller") to its pincode column.
    pincodes: dict[str, str]

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def has_text_times(self) -> bool:
        """Whether the creation time is a string column, and so may be malformed."""
        return isinstance(self.schema[self.time_column].dataType, StringType)

    def has_day(self) -> Column:
        """Return true if the row has a valid creation time; never null."""
        event_time = col(self.time_column)
        return (
            is_valid_time(event_time) if self.has_text_times else event_time.isNotNull()
        )

    def day(self) -> Column:
        """Return the event date of a row that satisfies `has_day`."""
        event_time = col(self.time_column)
        return (
            event_time.substr(1, 10) if self.has_text_times else event_time
        ).try_cast(DateType())

    def between(self, first: date | None = None, last: date | None = None) -> Column:
        """Return true for dates from ``first`` to ``last`` inclusive; both bounds are optional."""
        event_time = col(self.time_column)
        bounds = []
        if first is not None:
            bounds.append(event_time >= self._start_of(first))
        if last is not None and last < date.max:
            bounds.append(event_time < self._start_of(last + timedelta(days=1)))
        return all_of(bounds)

    def around(self, days: Collection[date]) -> Column:
        """Build a coarse pushdown filter that matches a superset of ``days``."""
        return any_of(
            self.between(first, last) for first, last in covering_date_ranges(days)
        )

    def landed_before(self, cutoff: datetime) -> Column:
        """Return true for rows that landed before ``cutoff``; false if the arrival time is null.

        The catalog feed has no arrival time, so the snapshot's crawl date is used instead.
        """
        return self._arrival().isNotNull() & (
            self._arrival() < timestamp_ntz_literal(cutoff)
        )

    def landed_since(self, cutoff: datetime) -> Column:
        """Return the negation of `landed_before`, in a form that allows predicate pushdown."""
        return self._arrival().isNull() | (
            self._arrival() >= timestamp_ntz_literal(cutoff)
        )

    def _arrival(self) -> Column:
        return col(
            "landed_at" if "landed_at" in self.schema.names else self.time_column
        )

    def _start_of(self, day: date) -> Column:
        return lit(day.isoformat()).cast(self.schema[self.time_column].dataType)


_RETAIL_COLUMNS = string_fields(
    "network_order_id",
    "seller_np",
    "provider_id",
    "qty",
    "domain",
    "order_status",
    "delivery_pincode",
)

B2C = Feed(
    name="b2c",
    source_table="b2c_lines",
    schema=schema(
        _RETAIL_COLUMNS,
        string_fields(
            "created_at", "seller_pincode", "sub_category", "category", "fulfillment_id"
        ),
        string_fields(
            "network_transaction_id",
            "item_fulfillment_id",
            "item_id",
            "fulfillment_status",
        ),
        string_fields(
            "delivery_city", "seller_city", "cancellation_code", "cancelled_at"
        ),
        timestamp_fields("landed_at"),
    ),
    time_column="created_at",
    app_column="seller_np",
    pincodes={"delivery": "delivery_pincode", "seller": "seller_pincode"},
)

B2B = Feed(
    name="b2b",
    source_table="b2b_lines",
    schema=schema(
        _RETAIL_COLUMNS, string_fields("created_at"), timestamp_fields("landed_at")
    ),
    time_column="created_at",
    app_column="seller_np",
    pincodes={"delivery": "delivery_pincode"},
)

VOUCHER = Feed(
    name="voucher",
    source_table="voucher_lines",
    schema=schema(
        _RETAIL_COLUMNS, date_fields("created_at"), timestamp_fields("landed_at")
    ),
    time_column="created_at",
    app_column="seller_np",
    pincodes={"delivery": "delivery_pincode"},
)

LOGISTICS = Feed(
    name="logistics",
    source_table="logistics_lines",
    schema=schema(
        string_fields(
            "order_id", "transaction_id", "item_id", "network_retail_order_id"
        ),
        string_fields("bap_id", "bpp_id", "provider_id"),
        timestamp_fields("order_created_at"),
        string_fields(
            "f_agent_assigned_at_date", "fulfillment_status", "latest_order_status"
        ),
        string_fields("shipment_type", "domain", "network_retail_order_category"),
        string_fields("pick_up_pincode", "delivery_pincode"),
        string_fields(
            "on_confirm_sync_response",
            "on_confirm_error_code",
            "on_confirm_error_message",
        ),
        timestamp_fields("landed_at"),
    ),
    time_column="order_created_at",
    app_column="bpp_id",
    pincodes={"delivery": "delivery_pincode", "seller": "pick_up_pincode"},
)

CATALOG = Feed(
    name="catalog",
    source_table="seller_listings",
    schema=schema(
        string_fields("seller_app", "provider_id"),
        date_fields("listing_date"),
        string_fields("category", "sub_category", "pincode"),
    ),
    time_column="listing_date",
    app_column="seller_app",
    pincodes={"seller": "pincode"},
)

ORDER_FEEDS = (B2C, B2B, VOUCHER, LOGISTICS)
ALL_FEEDS = (*ORDER_FEEDS, CATALOG)

POSTAL_SHEET_SCHEMA = schema(string_fields("pincode", *LOCATION_COLUMNS))
