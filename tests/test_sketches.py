"""Compare the approximate queries with exact results."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, date_add, floor, lit, when

from lanemart.operators import sketches
from lanemart.queries import commerce
from tests.support.compare import query_duckdb, collect_query_results
from tests.support.rows import DAY, make_order_line


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_sellers_are_within_five_percent(spark, data_dirs):
    exact_sql = """
        SELECT
            kind, CASE WHEN kind <> 'all' THEN date_trunc(kind, order_date)::DATE END,
            seller_state_code, count(*), count(DISTINCT provider_key)
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS kind FROM seller_roster)
        GROUP BY ALL"""
    for data_dir, rows in collect_query_results(
        spark, commerce.approx_active_sellers, data_dirs
    ):
        exact_rows = query_duckdb(data_dir, exact_sql, "seller_roster")
        expected = {row[:3]: (row[3], approx_count(row[4])) for row in exact_rows}
        assert {row[:3]: row[3:] for row in rows} == expected


def test_reach_is_within_five_percent(spark, data_dirs):
    exact_sql = """
        SELECT DISTINCT
            consolidated_categories, order_date, count(*) OVER so_far,
            count(DISTINCT pincode) OVER so_far, count(DISTINCT provider_key) OVER so_far
        FROM b2c_fact LEFT JOIN postal_load ON pincode = delivery_pincode
        WINDOW so_far AS (PARTITION BY consolidated_categories ORDER BY order_date)"""
    for data_dir, rows in collect_query_results(
        spark, commerce.approx_pincode_reach, data_dirs
    ):
        exact_rows = query_duckdb(data_dir, exact_sql, "b2c_fact", "postal_load")
        expected = {
            row[:2]: (row[2], approx_count(row[3]), approx_count(row[4]))
            for row in exact_rows
        }
        assert {row[:2]: row[2:] for row in rows} == expected


def test_wait_quantile_rank_error_is_within_one_percent(spark, data_dirs):
    exact_sql = """
        SELECT date_trunc('month', order_created_at)::DATE, bpp_id, shipment_type,
            list_sort(list((epoch_us(f_agent_assigned_at_date) - epoch_us(order_created_at)) / 1e6))
        FROM (
            SELECT DISTINCT order_id, transaction_id, bap_id, bpp_id, shipment_type,
                order_created_at, f_agent_assigned_at_date
            FROM shipment_lines
            WHERE outcome = 'kept' AND f_agent_assigned_at_date >= order_created_at
        )
        GROUP BY ALL"""
    for data_dir, rows in collect_query_results(
        spark, commerce.approx_agent_wait, data_dirs
    ):
        waits_by_group = {
            row[:3]: row[3]
            for row in query_duckdb(data_dir, exact_sql, "shipment_lines")
        }
        sizes = {group: len(waits) for group, waits in waits_by_group.items()}
        assert {row[:3]: row.assignments for row in rows} == sizes
        for row in rows:
            waits, size = waits_by_group[row[:3]], row.assignments
            for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
                min_rank = max(1, math.floor((quantile - 0.01) * size))
                max_rank = min(size, math.ceil((quantile + 0.01) * size))
                assert waits[min_rank - 1] <= estimate <= waits[max_rank - 1]


def assert_heavy_hitters(
    rows: list, exact_counts: dict[tuple, int], total: int
) -> None:
    estimates = {row[:2]: row.approx_lines for row in rows}
    assert {
        item for item, count in exact_counts.items() if count >= total / 500
    } <= set(estimates)
    assert all(row.total_lines == total for row in rows)
    for item, estimate in estimates.items():
        assert exact_counts[item] >= total / 1000
        assert abs(estimate - exact_counts[item]) <= total / 1000


def test_top_items_include_heavy_hitters_and_exclude_rare_items(spark, data_dirs):
    exact_sql = """
        SELECT provider_key, item_id, count(*) FROM consumer_lines
        WHERE provider_key || item_id IS NOT NULL GROUP BY ALL"""
    for data_dir, rows in collect_query_results(
        spark, commerce.approx_top_items, data_dirs
    ):
        exact_counts = {
            row[:2]: row[2]
            for row in query_duckdb(data_dir, exact_sql, "consumer_lines")
        }
        assert_heavy_hitters(rows, exact_counts, sum(exact_counts.values()))


def test_top_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # Synthetic data: 400,000 lines with unique items, except for three that repeat regularly.
    cycle_pos = col("id") % 1000
    item = (
        when(cycle_pos < 2, "edge")
        .when(cycle_pos < 335, "hot")
        .when(col("id") % 2000 == 999, "light")
    )
    constants = {name: lit(value) for name, value in make_order_line().items()}
    lines = spark.range(400_000).withColumns(
        constants | {"item_id": coalesce(item, col("id").cast("string"))}
    )
    exact_counts = {
        ("appa-p1", "edge"): 800,
        ("appa-p1", "hot"): 133_200,
        ("appa-p1", "light"): 200,
    }
    assert_heavy_hitters(
        sketches.approx_top_items(lines).collect(), exact_counts, 400_000
    )


def test_seller_sketches_stay_small_and_merge_across_days(spark):
    # Synthetic data: 200,000 sellers, each listed on two of three days.
    roster = spark.range(400_000).select(
        date_add(lit(DAY), (col("id") % 3).cast("int")).alias("order_date"),
        lit("NM").alias("seller_state_code"),
        floor(col("id") / 2).cast("string").alias("provider_key"),
    )
    daily_sketches = sketches.build_seller_sketches(roster)
    assert all(len(row.sellers) < 20_000 for row in daily_sketches.collect())
    assert sketches.merge_seller_sketches(daily_sketches).collect() == [
        ("NM", 400_000, approx_count(200_000))
    ]
