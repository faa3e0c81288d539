"""Worked examples for growth, concentration, quality and seller reports."""

import random
import statistics
from datetime import date, timedelta

import pytest

from lanemart import tables
from lanemart.feeds import B2B, B2C, VOUCHER
from lanemart.operators import concentration, growth, quality
from lanemart.operators.statistics import exact_median
from lanemart.plans.quality import append_quality_report, quarantine_exclusions
from lanemart.plans.sellers import merge_location_history
from tests.support.compare import column, values
from tests.support.rows import DAY, make_df, make_order_line, make_voucher_line


@pytest.fixture
def district_mart(spark):
    def make_mart(*entries: tuple[str, str, int]):
        rows = (
            {"delivery_state": "S", "delivery_district": district}
            | {
                "order_date": date.fromisoformat(f"2024-{day}"),
                "total_orders_delivered": orders,
            }
            for district, day, orders in entries
        )
        return make_df(spark, tables.DISTRICT_DAILY.schema, rows)

    return make_mart


MARCH = [("A", "02-10", 10), ("A", "03-01", 5), ("A", "03-20", 4), ("A", "03-31", 6)]
MARCH += [("B", "03-26", 3), ("C", "02-05", 8)]


def test_district_growth_at_the_end_of_march(district_mart):
    report = growth.sort_district_growth(growth.district_growth(district_mart(*MARCH)))
    mtd_columns = ("current_mtd_demand", "prev_mtd_demand", "total_gain_percent")
    wtd_columns = ("current_wtd_demand", "prev_wtd_demand", "wtd_total_gain_percent")
    assert report.select("delivery_district", *mtd_columns, *wtd_columns).collect() == [
        ("B", 3, 0, 100, 3, 0, 100),
        ("A", 15, 15, 0, 6, 4, 50),
        ("C", 0, 8, -100, 0, 0, 100),
    ]
    assert set(column(report, "prev_period")) == {"Feb 01, 2024 to Mar 02, 2024"}


@pytest.mark.parametrize(
    ("options", "expected"),
    [({"clamp": True}, (15, 10)), ({"as_of": date(2024, 3, 20)}, (9, 10))],
)
def test_growth_periods_respect_clamp_and_as_of(district_mart, options, expected):
    report = growth.district_growth(district_mart(*MARCH), **options)
    district_a = report.filter("delivery_district = 'A'")
    assert values(district_a, "current_mtd_demand", "prev_mtd_demand") == [expected]


def test_district_without_current_orders_has_one_row(district_mart):
    mart = district_mart(("D", "03-01", 2), ("D", "03-25", 3), ("E", "04-02", 1))
    report = growth.district_growth(mart).filter("delivery_district = 'D'")
    assert values(report, "prev_mtd_demand", "prev_wtd_demand") == [(2, 3)]


@pytest.mark.parametrize(
    ("sizes", "running", "percentage"),
    [
        ([5, 3, 1, 1], [5, 8, 10, 10], 50),
        ([5, 2, 2, 1], [5, 9, 9, 10], 25),
        ([2, 2, 2, 2, 2], [10] * 5, 0),
        ([10], [10], 0),
    ],
)
def test_tied_providers_are_included_or_excluded_together(
    spark, sizes, running, percentage
):
    orders = (
        {
            "order_date": DAY,
            "provider_key": f"p{provider}",
            "network_order_id": f"{provider}-{n}",
        }
        for provider, size in enumerate(sizes)
        for n in range(size)
    )
    prior_year_order = {
        "order_date": date(2023, 3, 5),
        "provider_key": "old",
        "network_order_id": "x",
    }
    fact = make_df(spark, tables.B2C_FACT.schema, [*orders, prior_year_order])
    assert (
        column(concentration.provider_running_orders(fact), "running_orders") == running
    )
    assert values(concentration.seller_concentration(fact)) == [
        ("Mar 05, 2024 - Mar 05, 2024", percentage)
    ]


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_exact_median_matches_stdlib_median(spark, band_width):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (group, value)
        for group, samples in groups.items()
        for value in [*samples, None]
    ]
    value_counts = (
        make_df(spark, "group int, value long", rows).groupBy("group", "value").count()
    )
    medians = exact_median(value_counts, ["group"], "value", band_width)
    assert dict(medians.collect()) == {
        g: statistics.median(samples) for g, samples in groups.items()
    }


def test_freshness_compares_both_year_and_month(spark):
    lines = {
        B2C: make_df(spark, B2C.schema, [make_order_line(day=date(2023, 3, 5))]),
        VOUCHER: make_df(
            spark, VOUCHER.schema, [make_voucher_line(day=date(2024, 3, 31))]
        ),
    }
    assert values(quality.compute_source_freshness(lines, date(2024, 4, 10))) == [
        ("b2c", date(2024, 3, 1), 0, False),
        ("voucher", date(2024, 3, 1), 1, True),
    ]


@pytest.mark.parametrize(("defects", "flagged"), [(7, 1), (6, 0)])
def test_quality_regression_threshold_is_inclusive(spark, defects, flagged):
    def make_daily_lines(day: date, null_count: int) -> list[dict]:
        return [
            make_order_line(day=day, qty=None if n < null_count else "1")
            for n in range(20)
        ]

    # In floating point, 7/20 - 2/20 falls just short of 0.25.
    lines = make_daily_lines(DAY - timedelta(28), 2) + make_daily_lines(DAY, defects)
    defect_counts = quality.count_defects(make_df(spark, B2C.schema, lines))
    assert (
        column(quality.detect_quality_regressions(defect_counts), "rule_name")
        == ["null_qty"] * flagged
    )


def test_volume_drops_and_spikes_are_flagged(spark):
    volumes = [8] * 14 + [0, 2, 24, 25]
    lines = [
        make_order_line(day=DAY + timedelta(n), seller_np=app)
        for n, volume in enumerate(volumes)
        for app in ["other"] + ["watched"] * volume
    ]
    report = quality.detect_volume_anomalies({B2B: make_df(spark, B2B.schema, lines)})
    app_report = report.filter("app = 'watched'")
    verdicts = [verdict for _, verdict in values(app_report, "order_date", "verdict")]
    assert verdicts == ["unrated"] * 14 + ["drop", "normal", "normal", "spike"]


def test_quality_report_keeps_earlier_run_dates(source_of, warehouse):
    second_day = DAY + timedelta(1)
    third_day = DAY + timedelta(2)
    masked_line = make_order_line(delivery_pincode="10XXX1")
    source = source_of(b2c_lines=[masked_line, make_order_line(day=second_day)])
    for run_date in (second_day, third_day, third_day):
        stored = append_quality_report(source, warehouse, run_date)
    assert values(stored, "curr_date", "ord_date", "null_del_pc") == [
        (second_day, DAY, 1),
        (third_day, second_day, 0),
    ]


def test_excluded_lines_are_quarantined_unchanged(spark, source_of, warehouse):
    excluded_line = make_order_line("o2", seller_np=None, qty=" 2.5")
    quarantine_exclusions(
        source_of(b2c_lines=[make_order_line(), excluded_line]), warehouse
    )
    table = tables.get_quarantine_table(B2C)
    expected = make_df(spark, table.schema, [excluded_line | {"outcome": "no_app"}])
    assert values(warehouse.read(table)) == values(expected)


def test_location_history_merge_is_idempotent(spark, warehouse):
    def make_snapshots(**district_by_day: str):
        rows = (
            {"provider_key": "p", "order_date": date(2024, 1, int(day[1:]))}
            | {"seller_district": district, "seller_state_code": "NM"}
            for day, district in district_by_day.items()
        )
        return make_df(spark, tables.SELLER_ROSTER.schema, rows)

    later_snapshots = make_snapshots(d15="Alder", d22="Birch", d29="Alder")
    for roster in (
        make_snapshots(d1="Alder", d8="Alder"),
        later_snapshots,
        later_snapshots,
    ):
        history = merge_location_history(roster, warehouse)
    assert values(
        history, "valid_from", "valid_to", "seller_district", "listing_days"
    ) == [
        (date(2024, 1, 1), date(2024, 1, 22), "Alder", 3),
        (date(2024, 1, 22), date(2024, 1, 29), "Birch", 1),
        (date(2024, 1, 29), None, "Alder", 1),
    ]
