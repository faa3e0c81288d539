"""Schema definition helpers and column groups shared across tables."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DELIVERY_GEO = ("delivery_district", "delivery_state", "delivery_state_code")
SELLER_GEO = ("seller_district", "seller_state", "seller_state_code")
BOTH_GEO = (*DELIVERY_GEO, *SELLER_GEO)
# Location columns in the postal table, in the same order as the groups above.
LOCATION_COLUMNS = ("district", "state", "state_code")
# Lanes are keyed by state code because a state name can have more than one spelling.
LANE_KEY = (
    "delivery_district",
    "delivery_state_code",
    "seller_district",
    "seller_state_code",
)
# Composite key that uniquely identifies a shipment.
SHIPMENT_KEY = ("order_id", "transaction_id", "bap_id", "bpp_id", "order_date")
YEAR_MONTH = ("order_year", "order_month")


def _make_field_factory(data_type: DataType) -> Callable[..., list[StructField]]:
    return lambda *names: [StructField(name, data_type) for name in names]


string_fields = _make_field_factory(StringType())
date_fields = _make_field_factory(DateType())
timestamp_fields = _make_field_factory(TimestampNTZType())
int_fields = _make_field_factory(IntegerType())
long_fields = _make_field_factory(LongType())
double_fields = _make_field_factory(DoubleType())
boolean_fields = _make_field_factory(BooleanType())
binary_fields = _make_field_factory(BinaryType())


def schema(*field_groups: list[StructField]) -> StructType:
    """Build a schema from the nullable fields in ``field_groups``, preserving their order."""
    return StructType(list(chain.from_iterable(field_groups)))
