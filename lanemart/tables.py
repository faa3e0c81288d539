"""Names, schemas and partition columns of all warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import DateType, StructType

from lanemart.feeds import (
    B2B,
    B2C,
    CATALOG,
    LOGISTICS,
    POSTAL_SHEET_SCHEMA,
    VOUCHER,
    Feed,
)
from lanemart.schema import (
    BOTH_GEO,
    DELIVERY_GEO,
    LANE_KEY,
    SELLER_GEO,
    YEAR_MONTH,
    binary_fields,
    boolean_fields,
    date_fields,
    double_fields,
    int_fields,
    long_fields,
    schema,
    string_fields,
    timestamp_fields,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. Incrementally updated tables have one directory per partition."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        """The column names, in their published order."""
        return self.schema.fieldNames()

    @property
    def is_by_day(self) -> bool:
        """Whether the table is partitioned by a single date column."""
        return [self.schema[name].dataType for name in self.partition_by] == [
            DateType()
        ]

    @property
    def has_lanes(self) -> bool:
        """Whether the table has all lane key columns (origin and destination)."""
        return set(LANE_KEY).issubset(self.columns)


DAY_PARTITION_COLUMNS = ("order_date",)

# Postal codes

POSTAL = Table("postal_load", POSTAL_SHEET_SCHEMA)
POSTAL_REJECTS = Table(
    "postal_rejects", schema(POSTAL_SHEET_SCHEMA.fields, string_fields("reason"))
)
CORRECTION_REJECTS = Table("correction_rejects", POSTAL_REJECTS.schema)
# Pincodes whose geography has changed since the fact tables were last refreshed.
CHANGED_PINCODES = Table("changed_pincodes", schema(string_fields("pincode")))

# Facts

B2C_FACT = Table(
    "b2c_fact",
    schema(
        date_fields("order_date"),
        string_fields("network_order_id", "sub_category", "seller_np"),
        double_fields("total_items"),
        string_fields(
            "domain",
            "provider_key",
            "order_status",
            "seller_pincode",
            "delivery_pincode",
        ),
        string_fields("consolidated_categories"),
        int_fields("multi_category_flag"),
        string_fields(*BOTH_GEO),
    ),
    DAY_PARTITION_COLUMNS,
)
B2B_FACT = Table(
    "b2b_fact",
    schema(
        date_fields("order_date"),
        string_fields("network_order_id", "seller_np"),
        double_fields("total_items"),
        string_fields(
            "domain", "provider_key", "order_status", "delivery_pincode", *DELIVERY_GEO
        ),
    ),
    DAY_PARTITION_COLUMNS,
)
VOUCHER_FACT = Table(
    "voucher_fact",
    schema(
        date_fields("order_date"),
        string_fields("network_order_id", "provider_key"),
        double_fields("total_items"),
        string_fields("domain", "order_status", "delivery_pincode", *DELIVERY_GEO),
    ),
    DAY_PARTITION_COLUMNS,
)
LOGISTICS_FACT = Table(
    "logistics_fact",
    schema(
        string_fields(
            "bap_id", "bpp_id", "provider_id", "order_id", "transaction_id", "item_id"
        ),
        string_fields("fulfillment_status"),
        date_fields("order_date"),
        string_fields("domain"),
        timestamp_fields("f_agent_assigned_at_date"),
        string_fields("logistics_status", "network_retail_order_id", "shipment_type"),
        string_fields(
            "pick_up_pincode", "delivery_pincode", "network_retail_order_category"
        ),
        string_fields(
            "on_confirm_sync_response",
            "on_confirm_error_code",
            "on_confirm_error_message",
        ),
        string_fields(*BOTH_GEO),
    ),
    DAY_PARTITION_COLUMNS,
)
SELLER_ROSTER = Table(
    "seller_roster",
    schema(
        string_fields("provider_key"),
        date_fields("order_date"),
        string_fields("category", "sub_category", *SELLER_GEO),
    ),
)

FACT_BY_FEED = {
    B2C: B2C_FACT,
    B2B: B2B_FACT,
    VOUCHER: VOUCHER_FACT,
    LOGISTICS: LOGISTICS_FACT,
    CATALOG: SELLER_ROSTER,
}


def get_extracted_schema(feed: Feed) -> StructType:
    """Return the feed's fact schema before geography enrichment, including its pincode columns."""
    fact = FACT_BY_FEED[feed]
    non_geo_fields = [field for field in fact.schema if field.name not in BOTH_GEO]
    pincode_columns = [
        name for name in feed.pincodes.values() if name not in fact.columns
    ]
    return schema(non_geo_fields, string_fields(*pincode_columns))


def raw_layer(feed: Feed) -> Table:
    """Return the table of the feed's unmodified lines, partitioned by order date."""
    return Table(
        f"raw/{feed.name}",
        schema(feed.schema.fields, date_fields("order_date")),
        DAY_PARTITION_COLUMNS,
    )


def staged_layer(feed: Feed) -> Table:
    """Return the table of extracted rows as strings. Partitioning by ``day`` keeps the date in each file."""
    fields = string_fields(*get_extracted_schema(feed).fieldNames())
    return Table(f"staged/{feed.name}", schema(fields, date_fields("day")), ("day",))


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table of the feed's excluded lines, unmodified, with the rule that excluded each."""
    return Table(
        f"quarantine/{feed.name}", schema(feed.schema.fields, string_fields("outcome"))
    )


# Marts

_LANE_COUNT_FIELDS = [
    *string_fields(*BOTH_GEO),
    *long_fields("total_orders_delivered", "pincode_count"),
]
_LOCALITY_FIELDS = long_fields(
    "intrastate_orders", "interstate_orders", "intradistrict_orders"
)
_LOCAL_SHARE_FIELDS = double_fields(
    "intrastate_orders_percentage", "intradistrict_orders_percentage"
)
_CONSUMER_MEASURES = [
    *_LANE_COUNT_FIELDS,
    *double_fields("total_items"),
    *_LOCALITY_FIELDS,
    *long_fields("interdistrict_orders"),
    *_LOCAL_SHARE_FIELDS,
]
_DELIVERY_MART_SCHEMA = schema(
    date_fields("order_date"),
    string_fields(*DELIVERY_GEO),
    long_fields("total_orders_delivered"),
    double_fields("total_items"),
)

DISTRICT_DAILY = Table(
    "district_daily",
    schema(date_fields("order_date"), _CONSUMER_MEASURES),
    DAY_PARTITION_COLUMNS,
)
CATEGORY_DAILY = Table(
    "category_daily",
    schema(date_fields("order_date"), string_fields("category"), _CONSUMER_MEASURES),
    DAY_PARTITION_COLUMNS,
)
SUB_CATEGORY_DAILY = Table(
    "sub_category_daily",
    schema(
        date_fields("order_date"),
        string_fields("category", "sub_category"),
        _CONSUMER_MEASURES,
    ),
    DAY_PARTITION_COLUMNS,
)
B2B_DISTRICT_DAILY = Table(
    "b2b_district_daily", _DELIVERY_MART_SCHEMA, DAY_PARTITION_COLUMNS
)
VOUCHER_DISTRICT_DAILY = Table(
    "voucher_district_daily", _DELIVERY_MART_SCHEMA, DAY_PARTITION_COLUMNS
)
LOGISTICS_DISTRICT_DAILY = Table(
    "logistics_district_daily",
    schema(
        date_fields("order_date"),
        _LANE_COUNT_FIELDS,
        _LOCALITY_FIELDS,
        _LOCAL_SHARE_FIELDS,
    ),
    DAY_PARTITION_COLUMNS,
)
LOGISTICS_CATEGORY_DAILY = Table(
    "logistics_category_daily",
    schema(
        date_fields("order_date"),
        string_fields("category"),
        _LANE_COUNT_FIELDS,
        double_fields("total_items"),
        _LOCALITY_FIELDS,
        _LOCAL_SHARE_FIELDS,
    ),
    DAY_PARTITION_COLUMNS,
)
DISTRICT_MONTHLY = Table(
    "district_monthly",
    schema(
        string_fields("domain_name", "sub_domain"),
        int_fields(*YEAR_MONTH),
        string_fields(*BOTH_GEO),
        long_fields(
            "total_orders_delivered", "intrastate_orders", "intradistrict_orders"
        ),
    ),
    ("sub_domain", *YEAR_MONTH),
)
CATEGORY_PENETRATION = Table(
    "category_penetration",
    schema(
        date_fields("order_date"),
        string_fields("category", "sub_category", *DELIVERY_GEO),
        long_fields("total_orders_delivered"),
    ),
)

DAILY_MART_BY_FEED = {
    B2C: DISTRICT_DAILY,
    B2B: B2B_DISTRICT_DAILY,
    VOUCHER: VOUCHER_DISTRICT_DAILY,
    LOGISTICS: LOGISTICS_DISTRICT_DAILY,
}

# Dimensions and rosters

_MONTHLY_ROSTER_SCHEMA = schema(
    string_fields("provider_key", *SELLER_GEO), int_fields(*YEAR_MONTH)
)

DIM_DATES = Table(
    "dim_dates", schema(string_fields("feed"), date_fields("order_date")), ("feed",)
)
DIM_DISTRICTS = Table(
    "dim_districts", schema(string_fields("delivery_state", "delivery_district"))
)
DIM_CATEGORIES = Table(
    "dim_categories", schema(string_fields("category", "sub_category"))
)
SELLERS_FROM_ORDERS = Table("sellers_from_orders", SELLER_ROSTER.schema)
MONTHLY_SELLERS = Table("monthly_sellers", _MONTHLY_ROSTER_SCHEMA)
LOGISTICS_PROVIDERS = Table(
    "logistics_providers",
    schema(
        string_fields("provider_key"),
        date_fields("order_date"),
        string_fields(*SELLER_GEO),
    ),
    DAY_PARTITION_COLUMNS,
)
MONTHLY_LOGISTICS_PROVIDERS = Table(
    "monthly_logistics_providers", _MONTHLY_ROSTER_SCHEMA
)
SELLER_LOCATION_HISTORY = Table(
    "seller_location_history",
    schema(
        string_fields("provider_key"),
        date_fields("valid_from", "valid_to", "last_seen"),
        string_fields("seller_state_code", "seller_district"),
        long_fields("listing_days"),
    ),
)
SELLER_SKETCHES = Table(
    "seller_sketches",
    schema(
        date_fields("order_date"),
        string_fields("seller_state_code"),
        long_fields("listing_count"),
        binary_fields("sellers"),
    ),
)

# Insights

_PERIOD_SUM_COLUMNS = [
    f"{period}_{measure}"
    for period in ("current_mtd", "prev_mtd", "current_wtd", "prev_wtd")
    for measure in ("demand", "intrastate", "intradistrict")
]
_GAIN_COLUMNS = [
    f"{period_prefix}{measure}_gain"
    for period_prefix in ("", "wtd_")
    for measure in ("total", "intrastate", "intradistrict")
]

DISTRICT_GROWTH = Table(
    "district_growth",
    schema(
        string_fields("delivery_state", "delivery_district"),
        long_fields(*_PERIOD_SUM_COLUMNS, *_GAIN_COLUMNS),
        double_fields(*(f"{gain}_percent" for gain in _GAIN_COLUMNS)),
        string_fields(
            "current_period", "prev_period", "current_wtd_period", "prev_wtd_period"
        ),
    ),
)
SUB_CATEGORY_GROWTH = Table(
    "sub_category_growth",
    schema(
        string_fields("sub_category"),
        long_fields("current_mtd_demand", "prev_mtd_demand", "gain"),
        int_fields("gain_percent"),
        string_fields("current_period", "prev_period"),
    ),
)
SELLER_CONCENTRATION = Table(
    "seller_concentration",
    schema(
        string_fields("current_period"),
        double_fields("percentage_of_providers_meeting_80p"),
    ),
)

# Published tables by environment

PRODUCTION_TABLES = (
    POSTAL,
    *FACT_BY_FEED.values(),
    *DAILY_MART_BY_FEED.values(),
    DISTRICT_MONTHLY,
    DIM_DATES,
    DIM_DISTRICTS,
    MONTHLY_SELLERS,
    LOGISTICS_PROVIDERS,
    MONTHLY_LOGISTICS_PROVIDERS,
)
STAGING_ONLY_TABLES = (
    CATEGORY_DAILY,
    SUB_CATEGORY_DAILY,
    LOGISTICS_CATEGORY_DAILY,
    CATEGORY_PENETRATION,
    DIM_CATEGORIES,
    DISTRICT_GROWTH,
    SUB_CATEGORY_GROWTH,
    SELLER_CONCENTRATION,
)

# Quality and audit

# The defect counters of the quality report, in their published order.
DEFECT_COUNTERS = (
    "null_fulfilment_id",
    "null_net_tran_id",
    "null_qty",
    "null_itm_fulfilment_id",
    "null_del_pc",
    "null_created_date_time",
    "null_domain",
    "null_del_cty",
    "null_cans_code",
    "null_cans_dt_time",
    "null_ord_stats",
    "null_fulfil_status",
    "null_itm_cat",
    "null_cat_cons",
    "null_sell_pincode",
    "null_prov_id",
    "null_itm_id",
    "null_sell_np",
    "null_net_ord_id",
    "null_sell_cty",
)
_QUALITY_COUNTER_FIELDS = [
    *date_fields("ord_date"),
    *string_fields("seller_np"),
    *long_fields(*DEFECT_COUNTERS, "total_orders", "total_canceled_orders"),
]

QUALITY_REPORT = Table(
    "quality_report",
    schema(date_fields("curr_date"), _QUALITY_COUNTER_FIELDS),
    ("curr_date",),
)
RUN_MANIFEST = Table(
    "run_manifest",
    schema(
        timestamp_fields("run_at"),
        string_fields("table_name"),
        int_fields("major", "minor", "minor_minor"),
        string_fields("note"),
        long_fields("row_count"),
    ),
)


def malformed_lines(feed: Feed) -> Table:
    """Return the table of unparseable timestamp and numeric values from the feed's latest load."""
    table_schema = schema(
        string_fields("app", "order_id", "field", "value"),
        timestamp_fields("landed_at"),
    )
    return Table(f"malformed_lines/{feed.name}", table_schema)


def get_completed_days_table(feed: Feed) -> Table:
    """Return the table tracking which fact partitions a resumable build completed, and in which run."""
    return Table(
        f"completed_days/{feed.name}",
        schema(date_fields("order_date"), int_fields("built_in_run")),
    )


# Streaming tables. A batch_id column identifies the micro-batch that last wrote each row.

RECEIVED_B2C_LINES = Table(
    "received_b2c_lines",
    schema(
        string_fields(
            "network_order_id",
            "seller_np",
            "provider_id",
            "qty",
            "domain",
            "order_status",
        ),
        string_fields(
            "delivery_pincode",
            "created_at",
            "seller_pincode",
            "sub_category",
            "category",
        ),
        date_fields("order_date"),
        long_fields("batch_id"),
    ),
    DAY_PARTITION_COLUMNS,
)
LIVE_QUALITY_REPORT = Table(
    "live_quality_report",
    schema(_QUALITY_COUNTER_FIELDS, date_fields("month_start")),
    ("month_start",),
)
LIVE_MONTHLY_SELLERS = Table(
    "live_monthly_sellers",
    schema(
        _MONTHLY_ROSTER_SCHEMA.fields,
        date_fields("first_listed", "last_listed", "month_start"),
    ),
    ("month_start",),
)
HOURLY_ORDERS = Table(
    "hourly_orders",
    schema(
        timestamp_fields("window_start"),
        string_fields("seller_np"),
        long_fields("order_count", "line_count", "late_lines", "batch_id"),
        date_fields("month_start"),
    ),
    ("month_start",),
)
HOURLY_ORDER_IDS = Table(
    "hourly_order_ids",
    schema(
        timestamp_fields("window_start"),
        string_fields("seller_np", "network_order_id"),
        date_fields("order_date"),
        long_fields("batch_id"),
    ),
    DAY_PARTITION_COLUMNS,
)
ORDER_STATUS = Table(
    "order_status",
    schema(
        string_fields("network_order_id", "current_status"),
        timestamp_fields("last_landed_at", "ordered_at"),
        long_fields("line_count"),
        date_fields("order_date"),
    ),
    DAY_PARTITION_COLUMNS,
)
ORDER_EVENTS = Table(
    "order_events",
    schema(
        string_fields("network_order_id"),
        boolean_fields("is_booking"),
        timestamp_fields("happened_at"),
        string_fields("shipment_id", "bpp_id"),
        date_fields("order_date"),
    ),
    DAY_PARTITION_COLUMNS,
)
ORDER_SHIPMENTS = Table(
    "order_shipments",
    schema(
        string_fields("network_order_id"),
        timestamp_fields("ordered_at"),
        string_fields("shipment_id", "bpp_id"),
        timestamp_fields("booked_at"),
        long_fields("wait_seconds"),
        date_fields("order_date"),
    ),
    DAY_PARTITION_COLUMNS,
)


def get_date_partitioned_tables() -> dict[str, Table]:
    """Return the tables partitioned by a single date column (day or month), keyed by name."""
    feed_tables = (
        layer(feed) for feed in FACT_BY_FEED for layer in (raw_layer, staged_layer)
    )
    streaming_tables = (
        RECEIVED_B2C_LINES,
        LIVE_QUALITY_REPORT,
        LIVE_MONTHLY_SELLERS,
        HOURLY_ORDERS,
        HOURLY_ORDER_IDS,
        ORDER_STATUS,
        ORDER_EVENTS,
        ORDER_SHIPMENTS,
    )
    all_tables = (
        *PRODUCTION_TABLES,
        *STAGING_ONLY_TABLES,
        QUALITY_REPORT,
        *feed_tables,
        *streaming_tables,
    )
    return {table.name: table for table in all_tables if table.is_by_day}
