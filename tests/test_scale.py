"""Tests for query plan properties that matter at scale: pruning, shuffle counts and skew."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from lanemart import tables
from lanemart.feeds import B2C, CATALOG, LOGISTICS
from lanemart.operators import dashboard, growth, marts
from lanemart.operators.facts import build_fact
from lanemart.operators.frames import empty_df
from lanemart.operators.fulfilment import pair_orders_with_bookings
from lanemart.operators.joins import Lookup, salted_join
from lanemart.plans.incremental import find_days_to_refresh
from lanemart.queries.inputs import Inputs
from lanemart.schema import date_fields, long_fields, schema
from lanemart.scratch import materialize
from lanemart.session import default_settings
from tests.support.compare import list_data_files, values
from tests.support.plans import executed_plans, get_physical_plan
from tests.support.rows import DAY, make_order_line

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (node for node in plan.split("\n\n") if f"{table}.parquet" in node)
    return scan


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("feed", "shuffles"), [(B2C, 1), (LOGISTICS, 1), (CATALOG, 0)], ids=repr
)
def test_fact_uses_one_scan_and_at_most_one_shuffle(inputs, feed, shuffles):
    plan = get_physical_plan(inputs.unlocated(feed))
    assert f"GreaterThanOrEqual({feed.time_column},2023-11-01" in find_table_scan(
        plan, feed.source_table
    )
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert "Python" not in plan


def test_mart_prunes_columns_and_broadcasts_postal_table(spark, inputs):
    with default_settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(marts.district_daily(inputs.fact(B2C)))
    assert not re.search(
        "provider_id|order_status|item_id", find_table_scan(plan, "b2c_lines")
    )
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 2


@pytest.mark.parametrize(
    ("mart", "feed", "shuffles"),
    [
        (marts.district_daily, B2C, 3),
        (marts.category_daily, B2C, 3),
        (marts.sub_category_daily, B2C, 2),
        (marts.logistics_district_daily, LOGISTICS, 3),
        (marts.logistics_category_daily, LOGISTICS, 4),
    ],
)
def test_lane_mart_shares_shuffles_across_steps(inputs, mart, feed, shuffles):
    plan = get_physical_plan(mart(materialize(inputs.fact(feed))))
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert count_plan_nodes(plan, "Expand") == 0


def test_rollup_does_not_group_by_order_id(inputs):
    plan = get_physical_plan(dashboard.dashboard_rollup(materialize(inputs.fact(B2C))))
    grouping_keys = re.findall(r"^Keys \[.*", plan, re.MULTILINE)
    assert grouping_keys
    assert not any("network_order_id" in keys for keys in grouping_keys)


def test_growth_prunes_partitions_outside_report_periods(inputs, warehouse):
    mart = warehouse.publish(
        tables.DISTRICT_DAILY, marts.district_daily(inputs.fact(B2C))
    )
    (partition_filters,) = re.findall(
        "PartitionFilters: .*", get_physical_plan(growth.district_growth(mart))
    )
    assert ">= 2024-06-01" in partition_filters


def test_latest_day_lookup_scans_only_recent_lines_of_active_feed(spark, source_of):
    source = source_of(b2c_lines=[make_order_line(), make_order_line(day=date.today())])
    with executed_plans(spark) as plans:
        first_day, as_of = Inputs(spark, source.folder).report_span(None, months_back=1)
    assert as_of == date.today()
    assert [
        f"GreaterThanOrEqual(created_at,{first_day})" in plan for plan in plans
    ] == [True]


def test_find_days_to_refresh_pushes_down_landed_at_filter(spark, inputs, warehouse):
    warehouse.replace(
        tables.DISTRICT_DAILY, empty_df(spark, tables.DISTRICT_DAILY.schema)
    )
    with executed_plans(spark) as plans:
        find_days_to_refresh(inputs.lines(B2C), B2C, warehouse, datetime(2024, 7, 1))
    pushed_filter = "Or(IsNull(landed_at),GreaterThanOrEqual(landed_at,2024-07-01"
    assert [pushed_filter in plan for plan in plans] == [True]


def test_clearly_oversized_lookup_is_measured_without_scan(spark, inputs):
    with executed_plans(spark) as plans:
        assert not Lookup.measured(inputs.lines(B2C), max_bytes=100).is_small
    assert plans == []


def test_oversized_lookup_shuffle_join_matches_broadcast_join(spark, inputs):
    large_lookup = Lookup.measured(inputs.postal.table, max_bytes=100)
    assert inputs.postal.is_small
    assert not large_lookup.is_small
    with default_settings(spark, NO_BROADCASTS):
        assert values(build_fact(inputs.lines(B2C), B2C, large_lookup)) == values(
            inputs.fact(B2C)
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_duplicate_rows_of_hot_key(spark, hot_key):
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id")).alias("key")
    skewed_df = spark.range(40_000, numPartitions=64).select(key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    with default_settings(spark, NO_BROADCASTS | NO_PARTITION_COALESCING):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
        sizes = get_partition_sizes(joined_df)
        assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    assert max(sizes) < 0.25 * sum(sizes)


def test_booking_pairs_for_hot_order_id_are_spread_across_partitions(spark):
    # Synthetic data: one order ID with 20 order events followed by 4,000 bookings on the same day.
    events = spark.range(4_020, numPartitions=8).selectExpr(
        "'o1' AS network_order_id",
        "id >= 20 AS is_booking",
        f"TIMESTAMP_NTZ '{DAY}' + make_dt_interval(0, 0, 0, id) AS happened_at",
        "string(id) AS shipment_id",
        "'carrier' AS bpp_id",
        f"DATE '{DAY}' AS order_date",
    )
    with default_settings(spark, NO_BROADCASTS | NO_PARTITION_COALESCING):
        sizes = get_partition_sizes(pair_orders_with_bookings(events))
    assert sum(sizes) == 20 * 4_000
    assert max(sizes) < 0.25 * sum(sizes)


def test_write_splits_only_large_partitions_into_multiple_files(spark, warehouse):
    table = tables.Table(
        "noise",
        schema(date_fields("order_date"), long_fields("noise")),
        tables.DAY_PARTITION_COLUMNS,
    )
    low_volume_day = date(2024, 1, 1)
    day = when(col("id") % 1000 == 0, low_volume_day).otherwise(DAY).alias("order_date")
    df = spark.range(200_000, numPartitions=8).select(
        day, xxhash64("id").alias("noise")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB"}
    ):
        warehouse.replace(table, df)
    assert len(list_data_files(f"{warehouse.path(table)}/order_date={DAY}")) >= 4
    assert (
        len(list_data_files(f"{warehouse.path(table)}/order_date={low_volume_day}"))
        == 1
    )


def test_jobs_leave_session_config_unchanged(spark, inputs, warehouse):
    original_conf = spark.conf.getAll
    warehouse.publish_all(
        {tables.FACT_BY_FEED[feed]: inputs.fact(feed) for feed in (B2C, LOGISTICS)}
    )
    assert spark.conf.getAll == original_conf
