from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from lanemart.errors import ConfigurationError
from lanemart.functions import keys, labels, numbers, pincodes, text, times
from lanemart.functions.periods import growth_periods
from lanemart.rules import Rules
from tests.support.rows import make_df


@pytest.fixture
def applied(spark):
    """Return a helper that evaluates an expression on a string column and maps inputs to results."""

    def evaluate(expression, inputs):
        df = make_df(spark, "value string", [(value,) for value in inputs])
        return dict(df.select("value", expression(col("value"))).collect())

    return evaluate


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            text.trimmed,
            {" \t\n\v\f\ra b\r\n": "a b", "\xa0a": "\xa0a", "\x1fa": "\x1fa"},
        ),
        (
            times.parse_time,
            {
                "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2023-02-29T10:00:00": None,
                "2024-03-05T24:00:00": None,
                "2024-03-05 10:00:00": None,
                "2024-03-05T10:00:00\n": None,
                "2024-03-05": None,
            },
        ),
        (
            numbers.whole_quantity,
            {"2.5": 3, "-2.5": -3, " +3\t": 3, "0.49": 0, "9" * 18 + ".5": 10**18}
            | dict.fromkeys(["9" * 19, "1e3", "1.", ".5", "1,000", "two", "", None]),
        ),
        (
            pincodes.unmasked_pincode,
            {
                "10xXx1": None,
                "10****": None,
                "XX0001": "XX0001",
                " 1 ": " 1 ",
                None: None,
            },
        ),
        (
            pincodes.numeric_pincode,
            {
                "0100001": "100001",
                "000": "0",
                str(2**63 - 1): str(2**63 - 1),
                "0" * 30 + "7": "7",
            }
            | dict.fromkeys([str(2**63), " 100001", "10A001", "+1", "", None], "-1"),
        ),
        (
            labels.retail_status,
            {None: "In-progress", " \t": "In-progress", " done ": "done"},
        ),
        (
            labels.logistics_status,
            {"completed": "Delivered", "CANCELLED": "Cancelled"}
            | dict.fromkeys(["Completed ", "Accepted", None], "In Process"),
        ),
        (labels.default_category, {None: "Undefined", "": "Undefined", " ": " "}),
        (
            labels.is_classified,
            {None: False, "": False, "UnDefined": False, " undefined": True},
        ),
        (labels.is_cancelled, {" CANCELLED\n": True, "canceled": False, None: False}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_string_expressions_match_documented_behavior(applied, expression, expected):
    assert applied(expression, expected) == expected


def test_provider_keys_differ_in_trimming_and_null_handling(spark):
    df = make_df(
        spark, "app string, provider_id string", [(" AppA ", " P1"), ("AppA", None)]
    )
    providers_df = df.withColumns(
        dict.fromkeys(["seller_np", "seller_app", "bpp_id"], col("app"))
    )
    keys_df = providers_df.select(
        keys.retail_provider_key(),
        keys.catalog_provider_key(),
        keys.logistics_provider_key(),
    )
    assert keys_df.collect() == [
        ("appa-p1", " AppA __ P1", "P1_ AppA"),
        (None, "AppA__", "_AppA"),
    ]


@pytest.mark.parametrize(
    ("previous", "current", "two_places", "whole"),
    [
        (160, 183, 14.38, 14),
        (160, 137, -14.38, -14),
        (8, 9, 12.5, 13),
        (8, 7, -12.5, -13),
        (20_000, 22_499, 12.5, 13),
        (0, 0, 100.0, 100),
        (3 * 10**12, 10**12, -66.67, -67),
    ],
)
def test_growth_rounds_half_away_from_zero(spark, previous, current, two_places, whole):
    df = make_df(spark, "current long, previous long", [(current, previous)])
    columns = col("current"), col("previous")
    result_df = df.select(
        numbers.growth_percent(*columns), numbers.whole_growth_percent(*columns)
    )
    assert result_df.first() == (two_places, whole)


@pytest.mark.parametrize(
    ("clamp", "previous_end"), [(False, date(2024, 3, 2)), (True, date(2024, 2, 29))]
)
def test_previous_mtd_overflows_short_month_unless_clamped(spark, clamp, previous_end):
    periods = growth_periods(lit(date(2024, 3, 31)), clamp)
    bounds = (
        spark.range(1).select(*(array(*period) for period in periods.values())).first()
    )
    assert dict(zip(periods, bounds, strict=True)) == {
        "current_mtd": [date(2024, 3, 1), date(2024, 3, 31)],
        "prev_mtd": [date(2024, 2, 1), previous_end],
        "current_wtd": [date(2024, 3, 25), date(2024, 3, 31)],
        "prev_wtd": [date(2024, 3, 18), date(2024, 3, 24)],
    }


def test_covering_date_ranges_exclude_largest_gaps():
    days = [date(2024, 1, day) for day in (1, 2, 4, 20, 21, 30)]
    date_ranges = times.covering_date_ranges(days, max_spans=3)
    assert [(start.day, end.day) for start, end in date_ranges] == [
        (1, 4),
        (20, 21),
        (30, 30),
    ]
    assert times.covering_date_ranges([]) == []


def test_rules_are_parsed_from_json():
    rules = Rules.from_json('{"start_day": "2024-01-01", "staging_sellers": ["qa"]}')
    assert rules == Rules(start_day=date(2024, 1, 1), staging_sellers=("qa",))


@pytest.mark.parametrize(
    "overrides", ['{"start": "2024-01-01"}', '{"staging_sellers": "qa"}']
)
def test_invalid_rules_raise_configuration_error(overrides):
    with pytest.raises(ConfigurationError):
        Rules.from_json(overrides)
