"""Tests for the full refresh, mart rebuild and incremental jobs."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from lanemart import tables
from lanemart.feeds import B2B, B2C
from lanemart.plans import refresh
from lanemart.plans.incremental import (
    read_completed_days,
    find_days_to_refresh,
    refresh_days,
    refresh_feeds,
    resume_facts,
)
from lanemart.plans.postal import merge_postal
from lanemart.plans.refresh import (
    Profile,
    incremental_refresh,
    full_refresh,
    rebuild_marts,
)
from lanemart.sources.warehouse import Warehouse
from tests.support.compare import column, list_data_files, values
from tests.support.rows import (
    DAY,
    make_lines_for_all_feeds,
    make_df,
    make_order_line,
    sheet,
)

FEB, APR = date(2024, 2, 1), date(2024, 4, 1)
CONSUMER_TABLES = (tables.B2C_FACT, tables.DISTRICT_DAILY, tables.DISTRICT_MONTHLY)


def test_incremental_refresh_matches_full_build(spark, postal, warehouse, tmp_path):
    watermark = datetime(2024, 4, 1)
    initial_lines = [
        make_order_line(day=FEB),
        make_order_line(),
        make_order_line("o2", date(2024, 3, 9)),
    ]
    late_lines = [
        make_order_line(delivery_pincode="110001", landed_at=watermark),
        make_order_line(day=APR, landed_at=None),
    ]
    excluded_lines = [make_order_line(day=FEB, seller_np=None, landed_at=watermark)]
    lines = make_df(spark, B2C.schema, initial_lines + late_lines + excluded_lines)

    def run_refresh(lines, target, landed_since=None) -> list[date]:
        days = find_days_to_refresh(lines, B2C, target, landed_since)
        refresh_days(lines, B2C, postal, target, days)
        return days

    run_refresh(make_df(spark, B2C.schema, initial_lines), warehouse)
    files_before = list_data_files(warehouse.root)
    assert run_refresh(lines, warehouse, watermark) == [DAY, APR]
    replaced_partitions = {
        Path(name).parent.name
        for name in files_before - list_data_files(warehouse.root)
    }
    assert replaced_partitions == {f"order_date={DAY}", "order_month=3"}

    full_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    run_refresh(lines, full_warehouse)
    for table in CONSUMER_TABLES:
        assert values(warehouse.read(table)) == values(full_warehouse.read(table))
    assert find_days_to_refresh(lines, B2C, warehouse) == []


def test_refresh_removes_requested_day_with_no_source_lines(spark, postal, warehouse):
    lines = [make_order_line(day=FEB), make_order_line()]
    refresh_days(make_df(spark, B2C.schema, lines), B2C, postal, warehouse, [FEB, DAY])
    refresh_days(make_df(spark, B2C.schema, lines[:1]), B2C, postal, warehouse, [DAY])
    assert [warehouse.read(table).count() for table in CONSUMER_TABLES] == [1, 1, 1]


def test_interrupted_build_resumes_from_checkpoint(
    spark, source_of, postal, warehouse, monkeypatch
):
    source = source_of(**make_lines_for_all_feeds(FEB, DAY, APR))
    original_append = Warehouse.append

    def fail_before_march_checkpoint(self, table, rows):
        if DAY in column(rows, "order_date"):
            raise OSError("made-up fault")
        original_append(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(Warehouse, "append", fail_before_march_checkpoint)
        resume_facts(source, postal, warehouse, [B2B], days_per_step=1)
    # Simulate rows left by a partial write, including a day that is missing from the source.
    orphan_rows = [{"order_date": DAY}, {"order_date": date(2024, 5, 5)}]
    warehouse.append(
        tables.B2B_FACT, make_df(spark, tables.B2B_FACT.schema, orphan_rows)
    )
    february_path = f"{warehouse.path(tables.B2B_FACT)}/order_date={FEB}"
    completed_files = list_data_files(february_path)

    assert resume_facts(source, postal, warehouse, [B2B]) == {
        B2B: [DAY, APR, date(2024, 5, 5)]
    }
    assert column(warehouse.read(tables.B2B_FACT), "order_date") == [FEB, DAY, APR]
    assert column(read_completed_days(warehouse, B2B), "built_in_run") == [1, 2, 2, 2]
    assert list_data_files(february_path) == completed_files
    assert resume_facts(source, postal, warehouse, [B2B]) == {B2B: []}
