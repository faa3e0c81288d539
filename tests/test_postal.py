from datetime import date
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from lanemart import tables
from lanemart.feeds import B2C
from lanemart.operators.facts import build_fact
from lanemart.plans.postal import (
    CSV_EXPORT,
    PARQUET_EXPORT,
    backfill_geography,
    load_postal,
    merge_postal,
)
from lanemart.sources.postal_sheet import read_postal_sheet
from lanemart.sources.warehouse import Warehouse
from tests.support.compare import column, list_data_files, sort_rows, values
from tests.support.rows import DAY, POSTAL_ROWS, make_df, make_order_line, sheet

# Synthetic values that CSV writers tend to alter.
EDGE_CASE_ROWS = [
    ("007001", 'The "Old", Town', "Line\nbreak", None),
    (" 100001\t", "", None, "\\N"),
    ("#1", "अचार", "back\\slash\r\n", '""'),
]


def test_exports_round_trip_accepted_rows(spark, warehouse):
    for _ in range(2):
        stored = load_postal(sheet(spark, EDGE_CASE_ROWS * 2), warehouse)
    assert values(stored) == sort_rows(EDGE_CASE_ROWS)
    for export in (CSV_EXPORT, PARQUET_EXPORT):
        assert values(read_postal_sheet(spark, f"{warehouse.root}/{export}")) == values(
            stored
        )
    parquet_glob = f"{warehouse.root}/{PARQUET_EXPORT}/*.parquet"
    codecs = duckdb.execute(
        "SELECT DISTINCT compression FROM parquet_metadata(?)", [parquet_glob]
    )
    assert codecs.fetchall() == [("LZ4_RAW",)]


def test_load_validates_csv_and_stores_rejects(tmp_path, warehouse):
    path = tmp_path / "sheet.csv"
    path.write_text(
        "pincode,district,state,state_code\n01,A,S,X\n2,A,S,X\n2,B,S,X\n,C,S,X\n"
    )
    assert column(load_postal(str(path), warehouse), "pincode") == ["01"]
    assert values(warehouse.read(tables.POSTAL_REJECTS), "district", "reason") == [
        ("A", "conflict"),
        ("B", "conflict"),
        ("C", "no_pincode"),
    ]


def test_header_mismatch_leaves_table_unchanged(spark, tmp_path, warehouse):
    load_postal(sheet(spark, POSTAL_ROWS), warehouse)
    path = tmp_path / "sheet.csv"
    path.write_text("pincode,state,district,state_code\n01,S,A,X\n")
    with pytest.raises(Py4JJavaError, match="header"):
        load_postal(str(path), warehouse)
    assert values(warehouse.read(tables.POSTAL)) == POSTAL_ROWS


def test_merging_corrections_is_idempotent(spark, warehouse):
    warehouse.replace(tables.POSTAL, sheet(spark, POSTAL_ROWS[:2]))
    valid_rows = [
        ("100002", "Alder East", "Northmark", None),
        ("900001", "Yew", "Westfold", "WF"),
    ]
    corrections = sheet(spark, [*valid_rows, ("100001", None, "Northmark", "NM")])

    for expected in (["inserted", "unchanged", "updated"], ["unchanged"] * 3):
        assert column(merge_postal(corrections, warehouse), "change_type") == expected
    assert values(warehouse.read(tables.POSTAL)) == [POSTAL_ROWS[0], *valid_rows]
    assert column(warehouse.read(tables.CORRECTION_REJECTS), "reason") == ["incomplete"]


def test_backfill_rerun_recovers_from_failed_partition_swap(
    spark, postal, warehouse, monkeypatch
):
    fact = build_fact(make_df(spark, B2C.schema, [make_order_line()]), B2C, postal)
    warehouse.replace(tables.B2C_FACT, fact)
    corrections = sheet(spark, [("100002", "Alder East", "Northmark", "NM")])

    def truncate_partition_and_fail(*_):
        empty_df = fact.drop("order_date").limit(0)
        empty_df.write.parquet(
            f"{warehouse.path(tables.B2C_FACT)}/order_date={DAY}", "overwrite"
        )
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(Warehouse, "_swap_in", truncate_partition_and_fail)
        backfill_geography(corrections, warehouse, DAY, feeds=[B2C])
    backfill_geography(corrections, warehouse, DAY, feeds=[B2C])
    assert column(warehouse.read(tables.B2C_FACT), "delivery_district") == [
        "Alder East"
    ]


def test_backfill_rewrites_only_changed_partitions_in_range(spark, postal, warehouse):
    earlier_day = date(2024, 3, 31)
    start_day = date(2024, 4, 1)
    unaffected_day = date(2024, 4, 2)
    lines = [make_order_line(day=earlier_day), make_order_line(day=start_day)]
    lines += [
        make_order_line("o2", day, delivery_pincode="110001")
        for day in (start_day, unaffected_day)
    ]
    warehouse.replace(
        tables.B2C_FACT, build_fact(make_df(spark, B2C.schema, lines), B2C, postal)
    )
    corrections = sheet(spark, [("100002", "Alder East", "Northmark", None)])
    table_path = warehouse.path(tables.B2C_FACT)
    files_before = list_data_files(table_path)

    report = backfill_geography(corrections, warehouse, start_day, feeds=[B2C])
    assert sum(column(report, "changed_rows")) == 1
    assert values(
        warehouse.read(tables.B2C_FACT), "order_date", "delivery_district"
    ) == [
        (earlier_day, "Alder"),
        (start_day, "Alder East"),
        (start_day, "Birch"),
        (unaffected_day, "Birch"),
    ]
    files_after = list_data_files(table_path)
    assert {Path(name).parent.name for name in files_before ^ files_after} == {
        f"order_date={start_day}"
    }

    rerun_report = backfill_geography(corrections, warehouse, start_day, feeds=[B2C])
    assert sum(column(rerun_report, "changed_rows")) == 0
    assert list_data_files(table_path) == files_after
