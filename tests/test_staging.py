from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanemart import tables
from lanemart.errors import RowCountError
from lanemart.feeds import ALL_FEEDS, B2B, B2C, VOUCHER
from lanemart.operators.geography import build_postal_lookup, build_sheet_lookup
from lanemart.plans import staging
from lanemart.schema import schema, string_fields
from lanemart.sources.source import Source
from lanemart.sources.staged_files import scan_staged
from tests.support.compare import (
    query_duckdb,
    assert_same_rows,
    column,
    list_data_files,
    values,
)
from tests.support.rows import (
    DAY,
    POSTAL_ROWS,
    make_lines_for_all_feeds,
    make_order_line,
    sheet,
)

NEXT_DAY = date(2024, 3, 6)


def write_external_staged_file(warehouse, *rows: dict) -> None:
    """Stage voucher rows in one file with reversed column order to simulate an external writer."""
    column_names = reversed(tables.get_extracted_schema(VOUCHER).fieldNames())
    staging_dir = Path(warehouse.path(tables.staged_layer(VOUCHER)))
    staging_dir.mkdir(parents=True)
    string_schema = pa.schema([(name, pa.string()) for name in column_names])
    pq.write_table(
        pa.Table.from_pylist(list(rows), string_schema),
        staging_dir / "vouchers.parquet",
    )


def test_extract_then_transform_produces_expected_facts(spark, odd_dir, warehouse):
    source = Source(spark, odd_dir)
    staging.extract_to_staging(source, warehouse)
    report = staging.transform_staged(
        warehouse, build_postal_lookup(source.postal_sheet()), ALL_FEEDS
    )
    assert column(report, "rows_in") == column(report, "rows_out")
    for table in tables.FACT_BY_FEED.values():
        expected = query_duckdb(odd_dir, f"SELECT * FROM {table.name}", table.name)
        assert_same_rows(warehouse.read(table).collect(), expected, table.name)


def test_reextracting_day_leaves_other_partitions_unchanged(source_of, warehouse):
    staging.extract_to_staging(
        source_of(**make_lines_for_all_feeds(DAY, NEXT_DAY)), warehouse, [B2C, B2B]
    )
    files_before = list_data_files(warehouse.root)
    test_traffic_source = source_of(
        b2c_lines=[make_order_line(seller_np=None), make_order_line(day=NEXT_DAY)]
    )

    report = staging.extract_to_staging(test_traffic_source, warehouse, [B2C], DAY, DAY)
    assert values(report) == [("b2c", DAY, 1, 0)]
    assert {
        str(Path(name).parent)
        for name in files_before - list_data_files(warehouse.root)
    } == {f"staged/b2c/day={DAY}"}


def test_corrupt_files_are_fully_skipped_and_distinguished_from_empty_files(
    spark, tmp_path
):
    # The corrupt files are synthetic.
    arrow_table = pa.table({"value": [str(n) * 20 for n in range(2000)]})
    pq.write_table(arrow_table.slice(0, 3), tmp_path / "good one.parquet")
    pq.write_table(arrow_table.slice(0, 0), tmp_path / "no-rows.parquet")
    (tmp_path / "no-bytes.parquet").write_bytes(b"")
    (tmp_path / "cut-off.parquet").write_bytes(b"PAR1 and nothing more")
    (tmp_path / "notes.txt").write_text("not a staged file")
    corrupt_path = tmp_path / "rotten.parquet"
    pq.write_table(arrow_table, corrupt_path, row_group_size=1000, use_dictionary=False)
    second_row_group_offset = (
        pq.read_metadata(corrupt_path).row_group(1).column(0).data_page_offset
    )
    with corrupt_path.open("r+b") as file:
        file.seek(second_row_group_offset)
        file.write(b"\xff" * 200)

    staged = scan_staged(spark, str(tmp_path), schema(string_fields("value")))
    assert staged.rows.count() == 3
    assert {Path(path).stem: reason for path, reason in staged.reasons()} == {
        "no-rows": "empty",
        "no-bytes": "empty",
        "cut-off": "unreadable",
        "rotten": "unreadable",
    }


def test_invalid_date_is_stored_and_reported_as_null(postal, warehouse):
    days = ["someday", None, str(DAY)]
    write_external_staged_file(
        warehouse, *({"order_date": day, "total_items": "2"} for day in days)
    )
    report = staging.transform_staged(warehouse, postal, [VOUCHER])
    stored = values(warehouse.read(tables.VOUCHER_FACT), "order_date", "total_items")
    assert stored == [(None, 2), (None, 2), (DAY, 2)]
    assert values(report, "order_date", "rows_in", "rows_out") == [
        (None, 2, 2),
        (DAY, 1, 1),
    ]


def test_invalid_number_fails_job(postal, warehouse):
    write_external_staged_file(
        warehouse, {"order_date": str(DAY), "total_items": "many"}
    )
    with pytest.raises(Exception, match="total_items is not a number: many"):
        staging.transform_staged(warehouse, postal, [VOUCHER])


def test_day_with_join_fanout_is_rejected(spark, warehouse):
    write_external_staged_file(
        warehouse,
        {"order_date": str(DAY), "delivery_pincode": "100001"},
        {"order_date": str(NEXT_DAY), "delivery_pincode": "100002"},
    )
    lookup_with_duplicates = build_sheet_lookup(
        sheet(spark, [*POSTAL_ROWS, POSTAL_ROWS[0]])
    )
    with pytest.raises(RowCountError, match=str(DAY)):
        staging.transform_staged(warehouse, lookup_with_duplicates, [VOUCHER])
    assert column(warehouse.read(tables.VOUCHER_FACT), "order_date") == [NEXT_DAY]


def test_inventory_counts_only_non_empty_files(source_of, postal, warehouse):
    excluded_lines = [
        make_order_line(day=day, seller_np=None) for day in (DAY, DAY, NEXT_DAY)
    ]
    source = source_of(b2c_lines=excluded_lines)
    staging.archive_raw_lines(source, warehouse, [B2C])
    staging.extract_to_staging(source, warehouse, [B2C])
    staging.transform_staged(warehouse, postal, [B2C])
    raw_file_count = len(list_data_files(warehouse.path(tables.raw_layer(B2C))))
    assert values(staging.build_partition_inventory(warehouse, [B2C])) == [
        ("b2c", "processed", 0, 0, None, None, 0),
        ("b2c", "raw", 2, 3, DAY, NEXT_DAY, raw_file_count),
    ]
