"""Factories for valid test rows with overridable fields. All names, IDs and places are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lanemart.feeds import ALL_FEEDS, POSTAL_SHEET_SCHEMA

DAY = date(2024, 3, 5)
POSTAL_ROWS = [
    ("100001", "Alder", "Northmark", "NM"),
    ("100002", "Alder", "Northmark", "NM"),
    ("110001", "Birch", "Northmark", "NM"),
    ("200001", "Cedar", "Eastvale", "EV"),
    ("300001", "Cedar", "Southmoor", "SM"),
]


def make_order_line(order: str | None = "o1", day: date = DAY, **overrides) -> dict:
    """Build a B2C or B2B order line."""
    return {
        "network_order_id": order,
        "seller_np": "AppA",
        "provider_id": "P1",
        "qty": "1",
        "domain": "nic2004:52110",
        "order_status": "Completed",
        "created_at": f"{day}T10:00:00",
        "seller_pincode": "100001",
        "delivery_pincode": "100002",
        "category": "Grocery",
        "sub_category": "Tea",
        "item_id": "i1",
        "landed_at": datetime(day.year, day.month, day.day, 11),
    } | overrides


def make_voucher_line(order: str | None = "v1", day: date = DAY, **overrides) -> dict:
    return make_order_line(order, day, created_at=day, domain="NET:FIS10") | overrides


def make_shipment_line(
    shipment_id: str | None = "s1", day: date = DAY, **overrides
) -> dict:
    return {
        "order_id": shipment_id,
        "transaction_id": "t1",
        "item_id": "i1",
        "network_retail_order_id": "o1",
        "bap_id": "buyer",
        "bpp_id": "carrier",
        "provider_id": "fleet",
        "order_created_at": datetime(day.year, day.month, day.day, 12),
        "latest_order_status": "Completed",
        "shipment_type": "P2P",
        "pick_up_pincode": "100001",
        "delivery_pincode": "100001",
        "landed_at": datetime(day.year, day.month, day.day, 13),
    } | overrides


def make_listing(provider: str | None = "P1", day: date = DAY, **overrides) -> dict:
    return {
        "seller_app": "AppA",
        "provider_id": provider,
        "listing_date": day,
        "category": "Grocery",
        "sub_category": "Tea",
        "pincode": "100001",
    } | overrides


def make_lines_for_all_feeds(*days: date) -> dict[str, list[dict]]:
    """Build one line per feed for each of ``days``, keyed by table name."""
    return {
        "b2c_lines": [make_order_line(day=day) for day in days],
        "b2b_lines": [make_order_line(day=day) for day in days],
        "voucher_lines": [make_voucher_line(day=day) for day in days],
        "logistics_lines": [make_shipment_line(day=day) for day in days],
        "seller_listings": [make_listing(day=day) for day in days],
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = schema.fieldNames()
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def sheet(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, POSTAL_SHEET_SCHEMA, rows)


def write_tables(output_dir: Path, **tables: Iterable) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, except for ``postal_codes``."""
    schemas = {feed.source_table: feed.schema for feed in ALL_FEEDS}
    schemas |= dict.fromkeys(["postal_codes", "postal_updates"], POSTAL_SHEET_SCHEMA)
    tables = dict.fromkeys(schemas, ()) | {"postal_codes": POSTAL_ROWS} | tables
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
