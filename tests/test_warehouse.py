import tempfile
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, raise_error, when

from lanemart import scratch
from lanemart.errors import ConfigurationError, MissingTableError
from lanemart.schema import date_fields, long_fields, schema
from lanemart.session import default_settings
from lanemart.sources.warehouse import Warehouse
from lanemart.tables import DAY_PARTITION_COLUMNS, Table
from tests.support.compare import list_data_files, values
from tests.support.rows import make_df

COUNTS = Table(
    "counts", schema(date_fields("order_date"), long_fields("n")), DAY_PARTITION_COLUMNS
)
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, COUNTS.schema, records)


def test_missing_table_raises_but_empty_table_is_readable(warehouse, rows):
    with pytest.raises(MissingTableError):
        warehouse.read(COUNTS)
    assert warehouse.publish(COUNTS, rows()).collect() == []


def test_columns_are_matched_by_name_and_cast_to_schema(spark, warehouse):
    raw_df = make_df(
        spark, "extra int, n string, order_date string", [(0, "7", "2024-01-01")]
    )
    assert values(warehouse.publish(COUNTS, raw_df)) == [(MON, 7)]


def test_replace_drops_other_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, rows
):
    warehouse.replace(COUNTS, rows((MON, 1)))
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert values(warehouse.publish(COUNTS, rows((TUE, 2)))) == [(TUE, 2)]


@pytest.mark.parametrize("table", [COUNTS, Table("whole", COUNTS.schema)], ids=repr)
def test_failed_replace_preserves_existing_rows(warehouse, rows, table):
    warehouse.replace(table, rows((MON, 1), (TUE, 2)))
    failing_df = (
        rows((MON, 5), (WED, 6))
        .repartition(2)
        .withColumn("n", raise_error("made-up fault"))
    )
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace(table, failing_df)
    assert values(warehouse.read(table)) == [(MON, 1), (TUE, 2)]
    assert values(warehouse.publish(table, rows((WED, 3)))) == [(WED, 3)]


@pytest.mark.parametrize("table", [COUNTS, Table("whole", COUNTS.schema)], ids=repr)
def test_row_count_is_recorded_on_publish_and_invalidated_on_append(
    warehouse, rows, table
):
    counting_warehouse = warehouse.counting()
    for records in ([], [(MON, 1), (MON, 1), (None, None)], [(TUE, 2)], []):
        published_df = counting_warehouse.publish(table, rows(*records))
        assert (
            counting_warehouse.counted_rows(table)
            == published_df.count()
            == len(records)
        )
    assert counting_warehouse.counting().counted_rows(table) is None
    counting_warehouse.append(table, rows((WED, 3)))
    assert counting_warehouse.counted_rows(table) is None


def test_replace_days_overwrites_listed_partitions_even_without_new_rows(
    warehouse, rows
):
    warehouse.replace(COUNTS, rows((MON, 1), (TUE, 2), (WED, 3)))
    monday_files = list_data_files(f"{warehouse.path(COUNTS)}/order_date={MON}")
    warehouse.replace_days(COUNTS, rows((TUE, 20)), [TUE, WED])
    assert values(warehouse.read(COUNTS)) == [(MON, 1), (TUE, 20)]
    assert list_data_files(f"{warehouse.path(COUNTS)}/order_date={MON}") == monday_files


def test_append_new_uses_null_safe_key_comparison(warehouse, rows):
    for batch_df in (rows((MON, None)), rows((MON, None), (MON, 1))):
        warehouse.append_new(COUNTS, batch_df, COUNTS.columns)
    assert values(warehouse.read(COUNTS)) == [(MON, None), (MON, 1)]


def test_append_ignores_uncommitted_output_of_killed_job(warehouse, rows):
    # Simulate output from a finished task whose job never committed.
    uncommitted_path = (
        f"{warehouse.path(COUNTS)}/_temporary/0/task_202401010000_0001_m_000000"
    )
    rows((MON, 99)).write.partitionBy(*DAY_PARTITION_COLUMNS).parquet(uncommitted_path)
    warehouse.append(COUNTS, rows((MON, 1)))
    assert values(warehouse.read(COUNTS)) == [(MON, 1)]


def test_update_preserves_existing_rows_when_transform_fails(warehouse, rows):
    warehouse.replace(COUNTS, rows((MON, 1), (TUE, 2)))
    failing_expr = when(col("n") == 2, raise_error("made-up fault")).otherwise(0)
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.update(COUNTS, lambda df: df.withColumn("n", failing_expr))
    warehouse.append(COUNTS, rows((WED, 3)))
    assert values(warehouse.read(COUNTS)) == [(MON, 1), (TUE, 2), (WED, 3)]


def test_update_interrupted_during_swap_is_applied_exactly_once(
    warehouse, rows, monkeypatch
):
    warehouse.replace(COUNTS, rows((MON, 1), (TUE, 2)))

    def truncate_partition_then_fail(*_):
        rows().drop("order_date").write.mode("overwrite").parquet(
            f"{warehouse.path(COUNTS)}/order_date={MON}"
        )
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(Warehouse, "_swap_in", truncate_partition_then_fail)
        warehouse.update(COUNTS, lambda df: df.withColumn("n", col("n") * 10))

    for _ in range(2):
        warehouse.update(COUNTS, lambda df: df.withColumn("n", col("n") + 1))
    assert values(warehouse.read(COUNTS)) == [(MON, 12), (TUE, 22)]


def test_temporary_copy_is_written_to_shared_dir_and_deleted_on_exit(spark, rows):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, tempfile.gettempdir())
    with scratch.temporary_copy(spark, rows((MON, 1))) as copy_df:
        path = Path(urlsplit(copy_df.inputFiles()[0]).path)
        assert path.is_file()
        assert path.is_relative_to(urlsplit(shared_dir).path)
    assert not path.exists()


def test_successive_copies_deletes_previous_copy_on_each_iteration(spark, rows):
    def exists_on_disk(df) -> bool:
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    with scratch.successive_copies(spark) as materialize_next:
        first_df = materialize_next(rows((MON, 1)))
        second_df = materialize_next(first_df.withColumn("n", col("n") + 1))
        assert (exists_on_disk(first_df), values(second_df)) == (False, [(MON, 2)])
    assert not exists_on_disk(second_df)


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        default_settings(spark, {config_key: "77"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(config_key) == "77"
    assert spark.conf.get(config_key, None) is None


def test_create_scratch_dir_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        scratch.create_scratch_dir(spark, "test")
