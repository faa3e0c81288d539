"""Tests for day-slice repartitioning: balanced tasks, same results and one shuffle end to end."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from lanemart import tables
from lanemart.feeds import B2C, LOGISTICS
from lanemart.operators import marts
from lanemart.operators.facts import build_fact
from lanemart.operators.joins import Lookup
from lanemart.operators.slices import repartition_by_day_slices, get_slice_columns
from lanemart.plans import incremental, refresh
from lanemart.queries.inputs import Inputs
from lanemart.rules import DEFAULT_RULES
from lanemart.scratch import materialize
from tests.support.compare import values
from tests.support.plans import executed_plans, count_shuffles_per_write
from tests.support.rows import DAY, make_lines_for_all_feeds, make_df

LOW_VOLUME_DAY = date(2024, 1, 1)


def test_large_day_is_split_by_key_and_small_day_stays_in_one_partition(spark):
    day = (
        when(col("id") < 100, LOW_VOLUME_DAY)
        .when(col("id") >= 110, DAY)
        .alias("order_date")
    )
    df = spark.range(20_000).select(day, nullif(col("id") % 5_000, lit(7)).alias("key"))
    sliced_df = repartition_by_day_slices(df, ["key"], rows_per_task=1_000)
    tagged_df = materialize(sliced_df.withColumn("task", spark_partition_id()))
    assert values(tagged_df, *df.columns) == values(df)
    assert max(size for _, size in tagged_df.groupBy("task").count().collect()) < 1_500
    assert (
        tagged_df.select(*df.columns, "task").distinct().count()
        == df.distinct().count()
    )
    assert (
        tagged_df.filter(col("order_date") == LOW_VOLUME_DAY)
        .select("task")
        .distinct()
        .count()
        == 1
    )


def test_slicing_is_skipped_when_group_exceeds_task_capacity(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(20_000).select(lit(DAY).alias("order_date"), key)
    assert repartition_by_day_slices(df, ["key"], rows_per_task=1_000) is df


def test_shuffle_join_lookup_drops_slice_columns(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    large_lookup = Lookup(inputs.postal.table, is_small=False)
    assert (
        get_slice_columns(build_fact(inputs.lines(B2C), B2C, large_lookup, sliced=True))
        == []
    )


@pytest.mark.parametrize(
    ("feed", "builds"),
    [
        (B2C, [marts.district_daily, marts.category_daily, marts.sub_category_daily]),
        (LOGISTICS, [marts.logistics_district_daily, marts.logistics_category_daily]),
    ],
)
def test_slicing_preserves_fact_and_mart_rows(spark, odd_dir, feed, builds):
    inputs = Inputs(spark, odd_dir)
    fact = materialize(inputs.fact(feed))
    sliced_fact = build_fact(inputs.lines(feed), feed, inputs.postal, sliced=True)
    assert values(sliced_fact, *fact.columns) == values(fact)
    fact_by_lane = marts.repartition_by_day_and_lane(fact)
    for build_mart in builds:
        assert values(build_mart(fact_by_lane), *build_mart(fact).columns) == values(
            build_mart(fact)
        )


def test_rebuild_shuffles_each_fact_and_lane_mart_once(spark, source_of, warehouse):
    source = source_of(**make_lines_for_all_feeds(DAY, LOW_VOLUME_DAY))
    with executed_plans(spark) as plans:
        stored = refresh.rebuild_all(source, warehouse, refresh.Profile.STAGING)
    # These tables aggregate to a few rows in the first shuffle; only those rows are shuffled again.
    small_tables = (
        tables.B2B_DISTRICT_DAILY,
        tables.VOUCHER_DISTRICT_DAILY,
        tables.LOGISTICS_PROVIDERS,
    )
    for table in stored:
        if table.partition_by == tables.DAY_PARTITION_COLUMNS:
            shuffles = count_shuffles_per_write(plans, warehouse.path(table))
            assert shuffles == [2 if table in small_tables else 1], table


def test_replace_fact_days_shuffles_once(spark, source_of, postal, warehouse):
    lines = source_of(**make_lines_for_all_feeds(DAY, LOW_VOLUME_DAY)).lines(B2C)
    materialized_postal = postal.narrowed(materialize)
    with executed_plans(spark) as plans:
        incremental.replace_fact_days(
            lines, B2C, materialized_postal, warehouse, [DAY], DEFAULT_RULES
        )
    assert count_shuffles_per_write(plans, warehouse.path(tables.B2C_FACT)) == [1]
    assert values(warehouse.read(tables.B2C_FACT), "order_date", "total_items") == [
        (DAY, 1)
    ]


def test_penetration_shuffles_once_and_keeps_sub_category_named_all(spark, warehouse):
    def make_mart(table: tables.Table, *rows: tuple):
        columns = ("category", marts.ORDERS, "sub_category")
        return make_df(spark, table.schema, [dict(zip(columns, row)) for row in rows])

    categories = make_mart(tables.CATEGORY_DAILY, ("a", 2), ("b", 1), ("b", 4))
    sub_categories = make_mart(
        tables.SUB_CATEGORY_DAILY, ("a", 2, "ALL"), ("b", 3, "ALL"), ("b", 0, None)
    )
    table = tables.CATEGORY_PENETRATION
    with executed_plans(spark) as plans:
        stored = warehouse.publish(
            table, marts.category_penetration(categories, sub_categories)
        )
    assert count_shuffles_per_write(plans, warehouse.path(table)) == [1]
    assert values(stored, "category", "sub_category", marts.ORDERS) == [
        ("a", "ALL", 2),
        ("b", None, 0),
        ("b", "ALL", 3),
        ("b", "ALL", 5),
    ]
