from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from lanemart import tables
from lanemart.errors import ConfigurationError
from lanemart.plans.compaction import compact_days
from lanemart.schema import date_fields, long_fields, schema
from lanemart.sources.warehouse import Warehouse
from tests.support.compare import list_data_files, values
from tests.support.plans import executed_plans
from tests.support.rows import make_df

COUNTS = tables.Table(
    "counts",
    schema(date_fields("order_date"), long_fields("n")),
    tables.DAY_PARTITION_COLUMNS,
)
MON, TUE = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def scattered(spark, warehouse) -> list[tuple]:
    """Write a fragmented table and return its rows.

    The Monday and null partitions have three files each; the Tuesday partition has one.
    """
    for extra_rows in ([(TUE, 2)], [], []):
        warehouse.append(
            COUNTS, make_df(spark, COUNTS.schema, [(MON, 1), (None, None), *extra_rows])
        )
    return values(warehouse.read(COUNTS))


def test_rewrites_only_fragmented_partitions_and_preserves_duplicates(
    warehouse, scattered
):
    files_before = list_data_files(warehouse.root)
    assert compact_days(warehouse, COUNTS, spare_files=2) == []
    assert compact_days(warehouse, COUNTS) == [MON, None]
    assert values(warehouse.read(COUNTS)) == scattered
    file_counts = values(warehouse.files_by_day(COUNTS), "order_date", "files")
    assert file_counts == [(None, 1), (MON, 1), (TUE, 1)]
    assert [
        Path(path).parent.name
        for path in files_before & list_data_files(warehouse.root)
    ] == [f"order_date={TUE}"]
    assert compact_days(warehouse, COUNTS) == []


def test_compacts_partitions_in_parallel_without_shuffle(spark, warehouse, scattered):
    files_before = list_data_files(warehouse.root)
    with executed_plans(spark) as plans:
        compact_days(warehouse, COUNTS)
    write_plans = [
        plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert ["Exchange" in plan for plan in write_plans] == [False, False]
    task_ids = {
        Path(path).name.split("-")[1]
        for path in list_data_files(warehouse.root) - files_before
    }
    assert len(task_ids) == min(2, spark.sparkContext.defaultParallelism)
    assert values(warehouse.read(COUNTS)) == scattered


def test_rerun_recovers_from_failed_partition_swap(warehouse, scattered, monkeypatch):
    def fail_swap(*_):
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(Warehouse, "_swap_in", fail_swap)
        compact_days(warehouse, COUNTS)
    assert values(warehouse.read(COUNTS)) == scattered
    compact_days(warehouse, COUNTS)
    assert values(warehouse.read(COUNTS)) == scattered
    assert len(list_data_files(warehouse.path(COUNTS))) == 3


def test_partition_above_target_size_compacts_to_multiple_files(spark, warehouse):
    hashes_df = spark.range(200_000, numPartitions=40).select(xxhash64("id").alias("n"))
    hashes_df.write.parquet(f"{warehouse.path(COUNTS)}/order_date={MON}")
    assert compact_days(warehouse, COUNTS, target_bytes=210_000) == [MON]
    assert 3 <= len(list_data_files(warehouse.path(COUNTS))) <= 8
    assert Counter(warehouse.read(COUNTS).select("n").collect()) == Counter(
        hashes_df.collect()
    )


def test_rejects_table_not_partitioned_by_day(warehouse):
    with pytest.raises(ConfigurationError):
        compact_days(warehouse, tables.DIM_DATES)
