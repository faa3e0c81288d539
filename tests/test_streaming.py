"""Streaming fault-tolerance tests: out-of-order lines, restarts and replayed micro-batches."""

import inspect
import os
import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanemart import tables
from lanemart.errors import ConfigurationError
from lanemart.feeds import B2C, CATALOG, LOGISTICS, Feed
from lanemart.plans.compaction import compact_days
from lanemart.queries.inputs import Inputs
from lanemart.scratch import materialize
from lanemart.sources.source import Source
from lanemart.streaming import counters, facts, orders
from lanemart.streaming.replay import replay
from lanemart.streaming.runner import Landing
from tests.support.compare import (
    query_duckdb,
    assert_same_rows,
    list_data_files,
    values,
)
from tests.support.odd_feeds import generate_edge_case_tables
from tests.support.plans import executed_plans, count_shuffles_per_write
from tests.support.rows import (
    DAY,
    make_arrow_table,
    make_df,
    make_order_line,
    make_shipment_line,
)

# Maps each stream to its output table and the SQL definition of its expected result.
STREAMS = {
    facts.start_refresh: (tables.B2C_FACT, "b2c_fact"),
    facts.start_logistics_fact: (tables.LOGISTICS_FACT, "logistics_fact"),
    counters.start_quality_report: (
        tables.LIVE_QUALITY_REPORT,
        "stream_quality_report",
    ),
    counters.start_monthly_sellers: (
        tables.LIVE_MONTHLY_SELLERS,
        "stream_monthly_sellers",
    ),
    counters.start_hourly_orders: (tables.HOURLY_ORDERS, "stream_hourly_orders"),
    orders.start_order_status: (tables.ORDER_STATUS, "stream_order_status"),
    orders.start_order_shipments: (tables.ORDER_SHIPMENTS, "stream_order_shipments"),
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


def write_landing_file(landing: Landing, feed: Feed, lines: list[dict]) -> Path:
    feed_dir = Path(landing.path(feed))
    feed_dir.mkdir(parents=True, exist_ok=True)
    path = feed_dir / f"{len(list_data_files(feed_dir))}.parquet"
    pq.write_table(make_arrow_table(feed.schema, lines), path)
    return path


class CrashAfterWrite(Landing):
    """Fails the stream after a batch is written but before Spark commits it, forcing a replay."""

    def start(self, stream_df, warehouse, table, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("made-up fault")

        return super().start(stream_df, warehouse, table, apply_then_fail)


@pytest.mark.parametrize("start", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_lines_and_replay(
    spark, odd_dir, landing, warehouse, start
):
    table, definition = STREAMS[start]
    feeds = (B2C, LOGISTICS, CATALOG)
    if "postal" in inspect.signature(start).parameters:
        start = partial(start, postal=Inputs(spark, odd_dir).postal)
    lines_by_feed = {
        feed: generate_edge_case_tables()[feed.source_table] for feed in feeds
    }
    for feed in feeds:
        random.Random(1).shuffle(lines_by_feed[feed])
        write_landing_file(landing, feed, lines_by_feed[feed][0::2])
    start(landing, warehouse).awaitTermination()

    for feed in feeds:
        write_landing_file(landing, feed, lines_by_feed[feed][1::2])
    with pytest.raises(Exception, match="made-up fault"):
        start(CrashAfterWrite(spark, landing.folder), warehouse).awaitTermination()
    start(landing, warehouse).awaitTermination()

    expected = query_duckdb(odd_dir, f"SELECT * FROM {definition}", definition)
    published_columns = table.columns[: len(expected[0])]
    assert_same_rows(values(warehouse.read(table), *published_columns), expected)


def test_late_line_updates_its_order_without_rewriting_other_partitions(
    landing, warehouse, postal
):
    other_day = date(2024, 2, 1)
    write_landing_file(
        landing, B2C, [make_order_line(), make_order_line(day=other_day)]
    )
    facts.start_refresh(landing, warehouse, postal).awaitTermination()
    files_before = list_data_files(warehouse.root)

    write_landing_file(landing, B2C, [make_order_line(delivery_pincode="110001")])
    facts.start_refresh(landing, warehouse, postal).awaitTermination()
    mart_df = warehouse.read(tables.DISTRICT_DAILY)
    lanes = values(
        mart_df,
        "order_date",
        "delivery_district",
        "total_orders_delivered",
        "total_items",
    )
    assert lanes == [(other_day, "Alder", 1, 1), (DAY, "Birch", 1, 2)]
    assert {name for name in files_before if str(other_day) in name} <= list_data_files(
        warehouse.root
    )


def test_micro_batch_shuffles_once_each_for_fact_and_mart(landing, warehouse, postal):
    write_landing_file(
        landing, B2C, [make_order_line(), make_order_line(day=date(2024, 2, 1))]
    )
    materialized_postal = postal.narrowed(materialize)
    with executed_plans(landing.spark) as plans:
        facts.start_refresh(landing, warehouse, materialized_postal).awaitTermination()
    for table in (tables.B2C_FACT, tables.DISTRICT_DAILY):
        assert count_shuffles_per_write(plans, warehouse.path(table)) == [1]


def test_refresh_stream_rejects_externally_built_fact_table(
    spark, landing, warehouse, postal
):
    warehouse.replace(
        tables.B2C_FACT, make_df(spark, tables.B2C_FACT.schema, [{"order_date": DAY}])
    )
    with pytest.raises(ConfigurationError):
        facts.start_refresh(landing, warehouse, postal)


def test_stream_resumes_after_replay_and_ingests_files_of_any_age(
    source_of, landing, warehouse
):
    start = partial(orders.start_order_status, warehouse=warehouse)
    history = source_of(b2c_lines=[make_order_line(order_status="Accepted")])
    replay(history, [B2C], landing, start, stops=[])
    old_file = write_landing_file(
        landing, B2C, [make_order_line(order_status="Packed", landed_at=None)]
    )
    os.utime(old_file, (0, 0))
    start(landing).awaitTermination()
    status_df = warehouse.read(tables.ORDER_STATUS)
    assert values(status_df, "current_status", "line_count") == [("Accepted", 2)]


def test_replay_splits_large_input_across_multiple_read_tasks(
    spark, landing, warehouse
):
    null_exprs = (f"NULL AS {name}" for name in B2C.schema.names if name != "item_id")
    lines_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS item_id", *null_exprs
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())

    def start(zone):
        return zone.start(
            zone.lines(B2C), warehouse, tables.B2C_FACT, record_partition_sizes
        )

    replay(Source(spark, elsewhere={B2C: lines_df}), [B2C], landing, start, stops=[])
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000


def test_order_status_batch_reads_only_affected_partitions(landing, warehouse):
    earlier_day = date(2024, 3, 4)
    unrelated_day = date(2024, 2, 1)
    write_landing_file(
        landing,
        B2C,
        [
            make_order_line(order_status="Accepted"),
            make_order_line("o2", unrelated_day),
        ],
    )
    orders.start_order_status(landing, warehouse).awaitTermination()
    # Corrupt the unrelated partition's files so that any attempt to read them fails.
    for file in Path(warehouse.path(tables.ORDER_STATUS)).glob(
        f"*{unrelated_day}/*.parquet"
    ):
        file.write_bytes(b"not Parquet")

    write_landing_file(
        landing, B2C, [make_order_line(day=earlier_day, landed_at=datetime(2024, 5, 1))]
    )
    orders.start_order_status(landing, warehouse).awaitTermination()
    status_df = warehouse.read_days(tables.ORDER_STATUS, [earlier_day, DAY])
    assert values(status_df, "current_status", "ordered_at", "line_count") == [
        ("Completed", datetime(2024, 3, 4, 10), 2)
    ]


def test_batch_replay_is_idempotent_after_compaction(spark, landing, warehouse, postal):
    write_landing_file(landing, B2C, [make_order_line()])
    facts.start_refresh(landing, warehouse, postal).awaitTermination()
    write_landing_file(landing, B2C, [make_order_line(), make_order_line()])
    with pytest.raises(Exception, match="made-up fault"):
        failing_landing = CrashAfterWrite(spark, landing.folder)
        facts.start_refresh(failing_landing, warehouse, postal).awaitTermination()

    assert compact_days(warehouse, tables.RECEIVED_B2C_LINES) == [DAY]
    facts.start_refresh(landing, warehouse, postal).awaitTermination()
    assert values(warehouse.read(tables.B2C_FACT), "total_items") == [(3,)]


def test_unmatched_order_is_emitted_immediately_and_updated_on_shipment(
    landing, warehouse
):
    def ingest_and_collect(
        order_lines: list[dict], shipment_lines: list[dict]
    ) -> list[tuple]:
        write_landing_file(landing, B2C, order_lines)
        write_landing_file(landing, LOGISTICS, shipment_lines)
        orders.start_order_shipments(landing, warehouse).awaitTermination()
        return values(
            warehouse.read(tables.ORDER_SHIPMENTS), "shipment_id", "wait_seconds"
        )

    at_window_end = make_shipment_line("s1", order_created_at=datetime(2024, 3, 6, 10))
    after_window_end = make_shipment_line(
        "s2", order_created_at=datetime(2024, 3, 6, 10, 0, 0, 1)
    )
    assert ingest_and_collect([make_order_line()], []) == [(None, None)]
    assert ingest_and_collect([], [at_window_end, after_window_end]) == [("s1", 86_400)]
