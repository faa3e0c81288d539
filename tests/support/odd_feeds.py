"""Test feeds sampled from small pools of edge-case values, so that edge cases often co-occur.

All values are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

# Dates on both sides of every cutover, month end and week start that a job depends on.
_DAYS = [
    date.fromisoformat(text)
    for text in (
        "2023-10-31 2023-11-01 2024-02-29 2024-03-01 2024-03-10 2024-03-31 2024-04-01 2024-04-30 "
        "2024-05-01 2024-06-01 2024-06-30 2024-07-01 2024-07-02 2024-07-24 2024-07-29 2024-07-31"
    ).split()
]
# 02:30 does not exist on 10 March 2024 in time zones that start daylight saving time that day.
_TIMES_OF_DAY = ["00:00:00", "02:30:00", "10:15:00", "10:45:59", "23:59:59"]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "Invalid date",
    "2024-02-30T10:00:00",
    "2024-07-01T24:00:00",
    "2024-07-01T23:59:60",
    "2024-07-01 10:00:00",
    "2024-07-01T10:00:00\n",
    "2024-07-01T10:00:00.000Z",
    "2024-7-1T10:00:00",
    "0000-01-01T00:00:00",
    "1970-01-01T00:00:00",
]
_LONG_TEXT = 'he said "no",\nthen \\ left; ' * 90
_ORDERS = [None, "", " o1", "O1", *(f"o{number}" for number in range(40))]
_APPS = [
    None,
    "",
    "staging.gateway.example",
    "Staging.gateway.example",
    " AppA\t",
    "ÄPP",
]
_APPS += ["AppA", "appa", "AppB"] * 3
_PROVIDERS = [
    None,
    "",
    " P1",
    "p1\x0b",
    "P1",
    "P1",
    "P1",
    "P2",
    "P3",
    "P4",
    "\xa0P5",
    "P-6",
]
_QUANTITIES = [
    None,
    "",
    "two",
    "1,000",
    "1e3",
    "1.",
    ".5",
    "٣",
    " 3\t",
    "+2",
    "-2.5",
    "2.5",
]
_QUANTITIES += [
    "0.49",
    "1",
    "1",
    "2",
    "1234567890123456789",
    "0.4" + "9" * 60,
    "000000000007",
]
_STATUSES = [
    None,
    "",
    " \t",
    "Cancelled",
    "Cancelled",
    " cancelled ",
    "CANCELLED",
    "Completed",
]
_STATUSES += ["completed", "Accepted", "Completed "]
_CATEGORIES = [
    None,
    "",
    "Missing",
    "Undefined",
    "Grocery",
    "Grocery",
    "Grocery",
    "Meals",
    "Épices",
]
_SUB_CATEGORIES = [
    None,
    "",
    "undefined",
    "UNDEFINED",
    "ALL",
    "tea",
    " Tea",
    "अचार",
    _LONG_TEXT,
]
_SUB_CATEGORIES += ["Tea", "Rice"] * 3
_SHIPMENT_IDS = [("12", "3"), ("1", "23"), (None, None), ("", ""), ("5", None)]
_POSTAL = [
    ("100001", "Alder", "Northmark", "NM"),
    ("100001", "Alder", "Northmark", "NM"),
    ("100002", "Alder", "Northmark", "NM"),
    ("100003", "Alder", "North Mark", "NM"),
    ("100004", "Alder", None, "NM"),
    ("110001", "Birch", "Northmark", "NM"),
    ("200001", "Cedar", "Eastvale", "EV"),
    ("300001", "Cedar", "Southmoor", "SM"),
    ("300002", None, "Southmoor", "SM"),
    ("300003", "Élm", "Southmoor", None),
    ("400001", "Fir", "Westfold", "WF"),
    ("400001", "Gorse", "Westfold", "WF"),
    ("400002", "Fir", "Westfold", "WF"),
    ("400002", "Fir", "Westfold", None),
    ("500001", None, None, None),
    ("500002", "", "", ""),
    ("600001 ", "Hazel", "Westfold", "WF"),
    ("070001", "Ivy", "Westfold", "WF"),
    ("", "Juniper", "Westfold", "WF"),
    ("", "Juniper", "Westfold", "WF"),
    (None, "Larch", "Westfold", "WF"),
]
_CORRECTIONS = [
    ("100001", "Alder", "Northmark", "NM"),
    ("100002", "Alder East", "Northmark", None),
    ("100002", "Alder East", "Northmark", None),
    ("110001", "Birch", None, "NM"),
    ("200001", "Cedar North", "Eastvale", "EV"),
    ("200001", None, "Eastvale", "EV"),
    ("400001", "Fir", "Westfold", "WF"),
    ("999999", "Maple", "Westfold", "WF"),
    ("", "Oak", "Westfold", "WF"),
    (None, "Oak", "Westfold", "WF"),
]
_PINCODES = [row[0] for row in _POSTAL] + [row[0] for row in _POSTAL[:8]] * 3
_PINCODES += [
    "XXXXXX",
    "10xXx1",
    "10****",
    " 100001\r\n",
    "0100001",
    "000",
    "999999",
    "600001",
]
_PINCODES += ["-1", " ", "100001.0", "100001\n", "9" * 19, "१००००१"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def sample_order_and_timestamp() -> tuple[str | None, datetime]:
        """Sample an order ID and a timestamp.

        Most lines of an order share a date, and one hot key gets about a third of all lines.
        """
        order_id = "o1" if rng.random() < 0.3 else choice(_ORDERS)
        default_day = _DAYS[_ORDERS.index(order_id) % len(_DAYS)]
        day = default_day if rng.random() < 0.7 else choice(_DAYS)
        return order_id, datetime.fromisoformat(f"{day}T{choice(_TIMES_OF_DAY)}")

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            seconds=choice([-1, 0, 1, 600, 7200, 86_400, 86_401, 4_000_000])
        )

    def format_timestamp(timestamp: datetime, malformed_rate: float) -> str | None:
        return (
            choice(_MALFORMED_TIMESTAMPS)
            if rng.random() < malformed_rate
            else timestamp.isoformat()
        )

    def generate_retail_line() -> dict:
        order_id, ordered_at = sample_order_and_timestamp()
        return {
            "network_order_id": order_id,
            "seller_np": choice(_APPS),
            "provider_id": choice(_PROVIDERS),
            "qty": choice(_QUANTITIES),
            "domain": choice(
                [None, "nic2004:52110", " NET:RET10\n", "NET:FIS10", "net:fis10"]
            ),
            "order_status": choice(_STATUSES),
            "created_at": format_timestamp(ordered_at, 0.1),
            "delivery_pincode": choice(_PINCODES),
            "seller_pincode": choice(_PINCODES),
            "category": choice(_CATEGORIES),
            "sub_category": choice(_SUB_CATEGORIES),
            "network_transaction_id": choice([None, "", f"t{rng.randrange(1500)}"]),
            "item_id": choice([None, "", "i1", f"i{rng.randrange(300)}", 'i"\\']),
            "fulfillment_id": choice([None, "", "f"]),
            "item_fulfillment_id": choice([None, "f"]),
            "fulfillment_status": choice([None, "Packed"]),
            "delivery_city": choice(
                [None, "XXX", "xxx", "Alderton", " ALDERTON", _LONG_TEXT]
            ),
            "seller_city": choice([None, "XXX", "Alderton"]),
            "cancellation_code": choice(
                [None, " ", "001", " 001", "x std:011", "Item Out of Stock"]
            ),
            "cancelled_at": format_timestamp(add_jitter(ordered_at), 0.3),
            "landed_at": None if rng.random() < 0.03 else add_jitter(ordered_at),
        }

    def generate_shipment_line() -> dict:
        order_id, ordered_at = sample_order_and_timestamp()
        booked_at = add_jitter(ordered_at) + timedelta(
            microseconds=choice([0, 0, 0, 999_999])
        )
        shipment_id, transaction_id = choice(_SHIPMENT_IDS)
        return {
            "order_id": shipment_id,
            "transaction_id": transaction_id
            and choice([transaction_id, f"t{rng.randrange(200)}"]),
            "item_id": choice([None, "i1", "i2"]),
            "network_retail_order_id": choice(
                [order_id, order_id, order_id, "unknown"]
            ),
            "bap_id": choice(
                [None, "My-TEST", "DemoProject", "preprod"] + ["buyer"] * 20
            ),
            "bpp_id": choice(
                [None, "PreProd", "latest", "demoproject", "c\t", "c "]
                + ["carrier", "lsp.zolvik.example"] * 10
            ),
            "provider_id": choice([None, "", " fleet", "\tfleet", "fleet"]),
            "order_created_at": None if rng.random() < 0.03 else booked_at,
            "f_agent_assigned_at_date": format_timestamp(
                add_jitter(booked_at).replace(microsecond=0), 0.4
            ),
            "latest_order_status": choice(_STATUSES),
            "shipment_type": choice([None, "P2P", "p2p", "P2H2P"]),
            "network_retail_order_category": choice([None, "", " ", "Grocery"]),
            "pick_up_pincode": choice([choice(_PINCODES), "100001", "100003"]),
            "delivery_pincode": choice(_PINCODES),
            "on_confirm_sync_response": choice([None, "NACK", "nack"] + ["ACK"] * 9),
            "on_confirm_error_code": choice(
                ["65001", "66001", "65001 ", "60001"] + [None] * 16
            ),
            "on_confirm_error_message": choice(
                [None, None, "", "नहीं" + _LONG_TEXT * 3]
            ),
            "landed_at": None if rng.random() < 0.03 else add_jitter(booked_at),
        }

    def generate_listing() -> dict:
        return {
            "seller_app": choice(_APPS),
            "provider_id": choice(_PROVIDERS),
            "listing_date": choice([None, *_DAYS]),
            "category": choice(_CATEGORIES),
            "sub_category": choice(_SUB_CATEGORIES),
            "pincode": choice(_PINCODES),
        }

    vouchers = [
        generate_retail_line() | {"created_at": choice([None, *_DAYS])}
        for _ in range(200)
    ]
    shipments = [generate_shipment_line() for _ in range(700)]
    resent_shipments = [
        line | {"landed_at": datetime(2024, 7, 20)} for line in shipments[:40]
    ]
    return {
        "b2c_lines": add_duplicates([generate_retail_line() for _ in range(1200)]),
        "b2b_lines": add_duplicates([generate_retail_line() for _ in range(200)]),
        "voucher_lines": add_duplicates(vouchers),
        "logistics_lines": add_duplicates(shipments) + resent_shipments,
        "seller_listings": add_duplicates([generate_listing() for _ in range(700)]),
        "postal_codes": _POSTAL,
        "postal_updates": _CORRECTIONS,
    }
