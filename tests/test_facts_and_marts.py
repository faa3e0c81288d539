"""Tests that build facts and marts from raw lines and compare them with hand-computed results."""

from datetime import date

import pytest

from lanemart import tables
from lanemart.errors import MalformedLinesError, RowCountError
from lanemart.feeds import B2B, B2C, CATALOG, LOGISTICS
from lanemart.operators import dimensions, marts
from lanemart.operators.facts import build_fact
from lanemart.operators.geography import build_sheet_lookup
from lanemart.plans.facts import load_facts
from lanemart.rules import Rules
from tests.support.compare import column, values
from tests.support.rows import (
    DAY,
    POSTAL_ROWS,
    make_df,
    make_listing,
    make_order_line,
    sheet,
    make_shipment_line,
)

LINES = [
    make_order_line("o1", sub_category="Rice", qty="2"),
    make_order_line("o1", sub_category="Rice", qty="2.5", order_status=" "),
    make_order_line("o1"),
    make_order_line(
        "o2", sub_category="Rice", order_status="Cancelled", delivery_pincode=" 100002 "
    ),
    make_order_line(
        "o2", sub_category="Rice", order_status="Cancelled", category="Food"
    ),
    make_order_line("o3", sub_category=None, qty=None, delivery_pincode="110001"),
    make_order_line("o4", seller_pincode="200001", delivery_pincode="300001"),
    make_order_line(
        "o4", seller_pincode="200001", delivery_pincode="300001", category=None
    ),
    make_order_line("o5", qty="4", delivery_pincode="10XXX1"),
    make_order_line("o6", seller_np=None),
    make_order_line("o7", seller_np="staging.gateway.example"),
]
MAY = date(2024, 5, 2)


@pytest.fixture
def fact_of(spark, postal):
    return lambda feed, lines, **rule_overrides: build_fact(
        make_df(spark, feed.schema, lines), feed, postal, Rules(**rule_overrides)
    )


def test_b2c_fact_aggregates_by_order_and_sub_category(fact_of):
    columns = (
        "network_order_id",
        "sub_category",
        "consolidated_categories",
        "multi_category_flag",
    )
    columns += ("total_items", "order_status", "delivery_district")
    assert values(fact_of(B2C, LINES), *columns) == [
        ("o1", "Rice", "Grocery", 0, 5, "In-progress", "Alder"),
        ("o1", "Tea", "Grocery", 0, 1, "Completed", "Alder"),
        ("o2", "Rice", "Multi Category", 1, 2, "Cancelled", "Alder"),
        ("o3", None, "Missing", 0, 0, "Completed", "Birch"),
        ("o4", "Tea", "Grocery,Missing", 0, 2, "Completed", "Cedar"),
        ("o5", "Tea", "Grocery", 0, 4, "Completed", None),
    ]


def test_district_mart_identifies_local_orders_by_location_name(fact_of):
    mart_df = marts.district_daily(fact_of(B2C, LINES))
    measures = tables.DISTRICT_DAILY.columns[7:]
    assert values(mart_df, "delivery_district", "seller_state_code", *measures) == [
        (None, "NM", 1, 0, 4, 0, 0, 0, 0, 0, 0),
        ("Alder", "NM", 2, 2, 8, 2, 0, 2, 0, 100, 100),
        ("Birch", "NM", 1, 1, 0, 1, 0, 0, 1, 100, 0),
        ("Cedar", "EV", 1, 1, 2, 0, 1, 1, 0, 0, 100),
    ]


def test_category_subtotal_counts_distinct_orders(fact_of):
    fact_df = fact_of(B2C, LINES)
    mart_df = marts.category_penetration(
        marts.category_daily(fact_df), marts.sub_category_daily(fact_df)
    )
    grocery_df = mart_df.filter("category = 'Grocery' AND delivery_district = 'Alder'")
    assert values(grocery_df, "sub_category", marts.ORDERS) == [
        ("ALL", 1),
        ("Rice", 1),
        ("Tea", 1),
    ]


def test_percentage_for_zero_order_lanes_varies_by_mart(fact_of):
    b2c_df = fact_of(B2C, [make_order_line(None)])
    logistics_df = fact_of(
        LOGISTICS, [make_shipment_line(network_retail_order_id=None)]
    )
    columns = (marts.ORDERS, "intrastate_orders", "intrastate_orders_percentage")
    assert values(marts.district_daily(b2c_df), *columns) == [(0, 1, 0)]
    assert values(marts.sub_category_daily(b2c_df), *columns) == [(0, 1, 0)]
    assert values(marts.category_daily(b2c_df), *columns) == [(0, 1, None)]
    assert values(marts.logistics_category_daily(logistics_df), *columns) == [
        (0, 1, 100)
    ]


def test_large_quantities_sum_without_precision_loss(fact_of):
    lines = (
        [make_order_line(qty="9" * 18)] * 20
        + [make_order_line(qty="-" + "9" * 18)] * 20
        + [make_order_line()]
    )
    assert column(fact_of(B2B, lines), "total_items") == [1]


def test_rules_can_be_overridden(fact_of):
    lines = [
        make_order_line("a", seller_np="qa"),
        make_order_line("b", date(2020, 1, 1), domain="x"),
    ]
    fact_df = fact_of(
        B2C,
        lines,
        start_day=date(2019, 1, 1),
        staging_sellers=("qa",),
        b2c_domain_code="x",
    )
    assert values(fact_df, "network_order_id", "domain") == [("b", "Retail")]
    assert fact_of(B2C, LINES, staging_sellers=()).count() == 7


def test_logistics_fact_filters_invalid_shipments(fact_of):
    cancelled = {"latest_order_status": "cancelled"}
    valid_lines = [
        make_shipment_line("plain", MAY),
        make_shipment_line("before the cut-over", date(2024, 4, 30), **cancelled),
        make_shipment_line(
            "had an agent", MAY, **cancelled, f_agent_assigned_at_date=f"{MAY}T13:00:00"
        ),
        make_shipment_line("no type", MAY, **cancelled, shipment_type=None),
        make_shipment_line("preprod booker", MAY, bap_id="My-PreProd"),
    ]
    excluded_lines = [
        make_shipment_line("plain", MAY, landed_at=None),
        make_shipment_line(day=MAY, **cancelled),
        make_shipment_line(
            day=MAY, **cancelled, shipment_type=None, bpp_id="lsp.zolvik.example"
        ),
        make_shipment_line(bpp_id="My-PreProd"),
        make_shipment_line(bpp_id=None),
        make_shipment_line(bap_id="DemoProject"),
        make_shipment_line(on_confirm_sync_response="NACK"),
        make_shipment_line(on_confirm_error_code="65001"),
    ]
    fact_df = fact_of(LOGISTICS, valid_lines + excluded_lines)
    assert column(fact_df, "order_id") == sorted(
        line["order_id"] for line in valid_lines
    )


def test_composite_shipment_keys_do_not_collide(fact_of):
    lines = [
        make_shipment_line("12", transaction_id="3"),
        make_shipment_line("1", transaction_id="23"),
    ]
    assert column(
        marts.logistics_district_daily(fact_of(LOGISTICS, lines)), marts.ORDERS
    ) == [2]


def test_roster_preserves_duplicates_and_unmatched_pincodes(fact_of):
    roster_df = fact_of(
        CATALOG, [make_listing(), make_listing(), make_listing(None, pincode="100001 ")]
    )
    assert values(roster_df, "provider_key", "seller_district") == [
        ("AppA__", None),
        ("AppA__P1", "Alder"),
        ("AppA__P1", "Alder"),
    ]
    assert dimensions.monthly_roster(roster_df).count() == 2


def test_load_is_idempotent_and_records_malformed_values(source_of, postal, warehouse):
    # The quantity and the timestamp are deliberately malformed.
    source = source_of(
        b2c_lines=[make_order_line(qty="two"), make_order_line("o2", created_at="noon")]
    )
    for _ in range(2):
        load_facts(source, postal, warehouse, [B2C])
    assert values(
        warehouse.read(tables.B2C_FACT), "network_order_id", "total_items"
    ) == [("o1", 0)]
    assert warehouse.day_folders(tables.B2C_FACT) == {DAY}
    assert values(
        warehouse.read(tables.malformed_lines(B2C)), "order_id", "field", "value"
    ) == [
        ("o1", "qty", "two"),
        ("o2", "created_at", "noon"),
    ]


def test_load_overwrites_affected_partitions_or_entire_table(
    source_of, postal, warehouse
):
    june = date(2024, 6, 1)
    load_facts(
        source_of(b2b_lines=[make_order_line(), make_order_line(day=MAY)]),
        postal,
        warehouse,
        [B2B],
    )
    updated_source = source_of(
        b2b_lines=[make_order_line(day=MAY, seller_np=None), make_order_line(day=june)]
    )
    for full_overwrite, expected_days in ((False, [DAY, june]), (True, [june])):
        load_facts(updated_source, postal, warehouse, [B2B], whole=full_overwrite)
        assert column(warehouse.read(tables.B2B_FACT), "order_date") == expected_days


def test_strict_load_fails_before_modifying_fact_table(source_of, postal, warehouse):
    valid_source = source_of(logistics_lines=[make_shipment_line()])
    load_facts(valid_source, postal, warehouse, [LOGISTICS], strict=True)
    malformed_source = source_of(
        logistics_lines=[make_shipment_line("s2", f_agent_assigned_at_date="soon")]
    )
    with pytest.raises(MalformedLinesError):
        load_facts(malformed_source, postal, warehouse, [LOGISTICS], strict=True)
    assert column(warehouse.read(tables.LOGISTICS_FACT), "order_id") == ["s1"]


def test_load_fails_on_lookup_join_fanout(spark, source_of, warehouse):
    duplicate_key_lookup = build_sheet_lookup(
        sheet(spark, [*POSTAL_ROWS, POSTAL_ROWS[1]])
    )
    with pytest.raises(RowCountError) as exc_info:
        load_facts(source_of(b2c_lines=LINES), duplicate_key_lookup, warehouse, [B2C])
    assert exc_info.value.days == (DAY,)
    assert not warehouse.has(tables.B2C_FACT)
