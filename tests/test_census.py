"""Load statistics collected in a single scan must match those from the separate scans it replaces."""

from datetime import date

import pytest

from lanemart import tables
from lanemart.feeds import B2C, ORDER_FEEDS
from lanemart.operators.census import LineCounts
from lanemart.operators.facts import order_keys
from lanemart.operators.quality import compute_source_freshness
from lanemart.operators.screening import filter_valid_lines, find_malformed_values
from lanemart.operators.slices import compute_day_sizes, repartition_by_day_slices
from lanemart.plans.refresh import Profile, full_refresh
from lanemart.sources.source import Source
from tests.support.compare import values
from tests.support.rows import make_df, make_order_line


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_line_counts_match_separate_scans(request, spark, folder):
    source = Source(spark, request.getfixturevalue(folder))
    feed_dfs = {feed: source.lines(feed) for feed in ORDER_FEEDS}
    stats = LineCounts.of(feed_dfs)
    run_date = date(2024, 8, 1)
    count_dfs = {feed: stats.line_counts(feed) for feed in feed_dfs}
    assert values(compute_source_freshness(count_dfs, run_date)) == values(
        compute_source_freshness(feed_dfs, run_date)
    )
    for feed, lines_df in feed_dfs.items():
        malformed_df = find_malformed_values(stats.malformed_lines(feed), feed)
        assert values(malformed_df) == values(find_malformed_values(lines_df, feed))
        exact_sizes = sorted(
            compute_day_sizes(filter_valid_lines(lines_df, feed), order_keys(feed))
        )
        for actual, expected in zip(
            sorted(stats.day_sizes[feed]), exact_sizes, strict=True
        ):
            assert (actual.day, actual.rows) == (expected.day, expected.rows)
            assert expected.fullest <= actual.fullest <= actual.rows


def test_detects_skewed_order_key_with_malformed_lines(spark):
    # The quantities are synthetic and deliberately malformed.
    lines_df = make_df(
        spark, B2C.schema, [make_order_line(None, qty=f"x{n}") for n in range(200)]
    )
    day_sizes = LineCounts.of({B2C: lines_df}).day_sizes[B2C]
    valid_df = filter_valid_lines(lines_df, B2C)
    assert (
        repartition_by_day_slices(
            valid_df, order_keys(B2C), rows_per_task=100, days=day_sizes
        )
        is valid_df
    )
