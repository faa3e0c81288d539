"""A directory of Parquet tables supporting full-table and partition-level writes."""

import re
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from lanemart import files
from lanemart.errors import MissingTableError
from lanemart.operators.calendars import list_days
from lanemart.operators.frames import conform_to_schema, empty_df, union_all
from lanemart.operators.joins import null_safe_anti_join
from lanemart.operators.slices import get_slice_columns
from lanemart.schema import long_fields, schema, string_fields
from lanemart.session import (
    limit_listing_parallelism,
    default_settings,
    run_each,
    use_small_partitions,
)
from lanemart.tables import DAY_PARTITION_COLUMNS, Table

_APPLIED_MARKER = "_APPLIED"
# Spark's partition directory value for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``, one directory each. Each table supports one writer at a time.

    Input columns are matched to the table schema by name. Spark commits files only after all
    tasks of a write succeed, so executor loss never leaves partial output.
    """

    spark: SparkSession
    root: str
    # Row counts for tables whose last write was a `replace`. Only tracked when using `counting`.
    _row_counts: dict[str, int] | None = field(default=None, compare=False, repr=False)

    def counting(self) -> Self:
        """Return a per-run instance of this warehouse in which `replace` records row counts."""
        return type(self)(self.spark, self.root, {})

    def counted_rows(self, table: Table) -> int | None:
        """Return the row count recorded for ``table`` (see `counting`), or None if unknown."""
        return (self._row_counts or {}).get(table.name)

    def path(self, table: Table) -> str:
        """Return the directory path of ``table``."""
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been written successfully, even if it is empty."""
        return files.exists(self.spark, f"{self.path(table)}/{files.SUCCESS_MARKER}")

    def require(self, table: Table) -> None:
        """Raise `MissingTableError` if ``table`` does not exist."""
        if not self.has(table):
            raise MissingTableError(f"{table.name} is not stored in {self.root}")

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, which must exist."""
        self.require(table)
        return self._scan(table, self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if it has never been written."""
        if not files.exists(self.spark, self.path(table)):
            return empty_df(self.spark, table.schema)
        return self._scan(table, self.path(table))

    def read_days(self, table: Table, days: Collection[date | None]) -> DataFrame:
        """Read the date partitions for ``days`` without listing files in any other partition."""
        if partition_dirs := self._folders_of(table, days):
            return self._scan(table, self.path(table), partition_dirs)
        return empty_df(self.spark, table.schema)

    def day_folders(self, table: Table) -> set[date]:
        """Return the dates that have a partition directory, regardless of its contents."""
        pattern = re.compile(rf"{table.partition_by[0]}=(\d{{4}}-\d\d-\d\d)")
        names = files.list_child_names(self.spark, self.path(table))
        return {
            date.fromisoformat(match[1])
            for match in map(pattern.fullmatch, names)
            if match
        }

    def files_by_day(
        self, table: Table, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Count data ``files`` and ``bytes`` per date partition, optionally limited to ``days``."""
        date_col = table.partition_by[0]
        files_df = empty_df(
            self.spark, schema(string_fields(date_col), long_fields("length"))
        )
        if partition_dirs := (
            self._all_folders(table) if days is None else self._folders_of(table, days)
        ):
            reader = self.spark.read.format("binaryFile").option(
                "basePath", self.path(table)
            )
            with limit_listing_parallelism(self.spark):
                files_df = reader.load(partition_dirs)
        return files_df.groupBy(col(date_col).cast("date").alias(date_col)).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite all of ``table`` with ``df``, creating the table if it does not exist.

        Existing rows remain readable until all new rows are written, and are kept if that fails.
        """
        if self._row_counts is None:
            self._replace_whole(table, df, partial(self._balanced, table))
            return
        observation = Observation()

        def rebalance_and_count(new_df: DataFrame) -> DataFrame:
            # Observe after the last shuffle; in earlier stages, retried tasks can be double-counted.
            return self._balanced(table, new_df).observe(
                observation, count("*").alias("rows")
            )

        self._replace_whole(table, df, rebalance_and_count)
        self._row_counts[table.name] = observation.get["rows"]

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table using `replace` and read it back for downstream steps."""
        self.replace(table, df)
        return self.read(table)

    def publish_all(
        self, table_dfs: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Run `publish` concurrently for independent tables."""
        published_dfs = run_each(
            self.spark, lambda table: self.publish(table, table_dfs[table]), table_dfs
        )
        return dict(zip(table_dfs, published_dfs, strict=True))

    def replace_sorted(
        self,
        table: Table,
        df: DataFrame,
        order_by: Sequence[str],
        is_range_partitioned: bool = False,
    ) -> None:
        """Overwrite the table with files that are range-partitioned and sorted by ``order_by``.

        A row hash is appended to the range key so that even a single skewed key is split. If
        ``is_range_partitioned`` is set, ``df`` is only sorted within its existing partitions.
        """

        def sort_by_range(unsorted_df: DataFrame) -> DataFrame:
            if not is_range_partitioned:
                unsorted_df = unsorted_df.repartitionByRange(
                    *order_by, xxhash64(*table.columns)
                )
            return unsorted_df.sortWithinPartitions(*order_by)

        self._replace_whole(table, conform_to_schema(df, table.schema), sort_by_range)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[tuple] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched.

        Those listed in ``partitions`` are also overwritten, and end up empty if ``df`` has no rows
        for them. An unpartitioned table is overwritten in full.
        """
        if not table.partition_by:
            self.replace(table, df)
            return
        self.finish_interrupted_update(table)
        partition_dirs = [
            self._partition_folder(table, values) for values in partitions
        ]
        self._overwrite_folders(table, self._balanced(table, df), partition_dirs)

    def replace_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the date partitions for ``days`` with ``df``, preserving the others."""
        if days or not self.has(table):
            self.replace_partitions(table, df, [(day,) for day in days])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table``."""
        self.finish_interrupted_update(table)
        # With the default attempt ID, the commit would also pick up files left by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(30) + 1)
        }
        rebalanced_df = conform_to_schema(df, table.schema).hint(
            "rebalance", *table.partition_by
        )
        self._write(table, rebalanced_df, "append", options)

    def append_new(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently append the rows of ``df`` that match no existing row on ``key_cols``."""
        self.finish_interrupted_update(table)
        existing_df = self._stored(table, self._days_of(table, df))
        self.append(table, null_safe_anti_join(df, existing_df, key_cols))

    def update(
        self,
        table: Table,
        update_fn: Callable[[DataFrame], DataFrame],
        days: Collection[date | None] | None = None,
    ) -> None:
        """Overwrite the rows for ``days``, or the whole table, with ``update_fn(existing_df)``.

        Partitions for which ``update_fn`` returns no rows are left unchanged.

        The new rows cannot be recomputed once their input is overwritten, so they are written to a
        staging directory first. If the job fails while swapping them in, the next write to the
        table completes the swap.
        """
        self.finish_interrupted_update(table)
        updated_df = conform_to_schema(
            update_fn(self._stored(table, days)), table.schema
        )
        self._write_beside_and_swap_in(table, updated_df)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Update the affected day or month partitions to ``merge_fn(existing_df, updates_df)``."""
        self.update(
            table,
            lambda existing_df: merge_fn(existing_df, updates_df),
            self._days_of(table, updates_df),
        )

    def merge_files(
        self, table: Table, task_counts: Mapping[tuple[date | None, ...], int]
    ) -> None:
        """Compact each batch of days using its given task count, writing one file per task and day.

        Each task reads the files it replaces, which avoids a shuffle. As in `update`, a staging
        copy lets the next write complete an interrupted swap.
        """
        self.finish_interrupted_update(table)

        def read_coalesced(days: tuple[date | None, ...]) -> DataFrame:
            partition_dirs = [self._partition_folder(table, (day,)) for day in days]
            return self._scan(table, self.path(table), partition_dirs).coalesce(
                task_counts[days]
            )

        compacted_df = union_all(run_each(self.spark, read_coalesced, task_counts))
        settings = {
            # Spark would otherwise collapse a union of single-partition batches into one task.
            "spark.sql.unionOutputPartitioning": "false",
            # Several input splits per task keep a large partition's output files similar in size.
            "spark.sql.files.minPartitionNum": str(8 * max(task_counts.values())),
        }
        with default_settings(self.spark, settings):
            self._write_beside_and_swap_in(table, compacted_df, lambda _: compacted_df)

    def finish_interrupted_update(self, table: Table) -> None:
        """Complete an `update` that was interrupted mid-swap. Called before every write."""
        for name in files.list_child_names(self.spark, self._pending_updates(table)):
            staging_dir = f"{self._pending_updates(table)}/{name}"
            success_path = f"{staging_dir}/{files.SUCCESS_MARKER}"
            applied_path = f"{staging_dir}/{_APPLIED_MARKER}"
            if files.exists(self.spark, success_path) and not files.exists(
                self.spark, applied_path
            ):
                self._swap_in(table, staging_dir)
                files.touch(self.spark, applied_path)

    @staticmethod
    def _days_of(table: Table, df: DataFrame) -> list[date] | None:
        return list_days(df, table.partition_by[0]) if table.partition_by else None

    def _stored(self, table: Table, days: Collection[date] | None) -> DataFrame:
        return (
            self.read_or_empty(table) if days is None else self.read_days(table, days)
        )

    def _scan(
        self, table: Table, base_path: str, partition_dirs: Sequence[str] = ()
    ) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(partition_dirs or [base_path])).select(
                *table.columns
            )

    @staticmethod
    def _balanced(table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows by the table's partition columns, splitting large partitions across tasks."""
        is_balanced = not table.partition_by or (
            table.partition_by == DAY_PARTITION_COLUMNS and get_slice_columns(df)
        )
        df = conform_to_schema(df, table.schema)
        return df if is_balanced else df.hint("rebalance", *table.partition_by)

    def _replace_whole(
        self, table: Table, df: DataFrame, layout_fn: LayoutTransform
    ) -> None:
        """Overwrite the whole table, keeping the existing rows until the new ones are written.

        Dynamic overwrite swaps partitions in once all are written, but Spark truncates an
        unpartitioned table first, so that case needs a staging copy.
        """
        self.finish_interrupted_update(table)
        if partition_dirs := self._all_folders(table):
            self._overwrite_folders(table, layout_fn(df), partition_dirs)
        elif self.has(table) and not table.partition_by:
            self._write_beside_and_swap_in(
                table, conform_to_schema(df, table.schema), layout_fn
            )
        else:
            self._overwrite(table, layout_fn(df), whole=True)

    def _overwrite_folders(
        self, table: Table, df: DataFrame, partition_dirs: Sequence[str]
    ) -> None:
        # File names are unique per write, so if an old file remains, its partition was not rewritten.
        old_files = {
            partition_dir: files.find_any_file(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        self._overwrite(table, df, whole=False)
        for partition_dir, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                empty_partition_df = empty_df(self.spark, table.schema).drop(
                    *table.partition_by
                )
                empty_partition_df.write.mode("overwrite").parquet(partition_dir)

    def _overwrite(self, table: Table, df: DataFrame, whole: bool) -> None:
        options = {"partitionOverwriteMode": "static" if whole else "dynamic"}
        self._write(table, df, "overwrite", options)

    def _write(
        self, table: Table, df: DataFrame, mode: str, options: Mapping[str, str]
    ) -> None:
        if self._row_counts:
            self._row_counts.pop(table.name, None)
        writer = df.write.mode(mode).options(**options).partitionBy(*table.partition_by)
        with use_small_partitions(self.spark) if table.partition_by else nullcontext():
            writer.parquet(self.path(table))
        self._mark_complete(self.path(table))

    def _partition_folder(self, table: Table, values: tuple) -> str:
        names = (_NULL_PARTITION if value is None else value for value in values)
        segments = (
            f"{column}={name}" for column, name in zip(table.partition_by, names)
        )
        return "/".join([self.path(table), *segments])

    def _all_folders(self, table: Table) -> list[str]:
        """List all existing partition directories of ``table``."""
        partition_dirs = [self.path(table)] if table.partition_by else []
        for column in table.partition_by:
            partition_dirs = [
                f"{parent_dir}/{name}"
                for parent_dir in partition_dirs
                for name in files.list_child_names(self.spark, parent_dir)
                if name.startswith(f"{column}=")
            ]
        return partition_dirs

    def _folders_of(self, table: Table, days: Collection[date | None]) -> list[str]:
        requested_dirs = {self._partition_folder(table, (day,)) for day in days}
        return sorted(requested_dirs.intersection(self._all_folders(table)))

    def _mark_complete(self, output_dir: str) -> None:
        files.touch(self.spark, f"{output_dir}/{files.SUCCESS_MARKER}")

    def _pending_updates(self, table: Table) -> str:
        return f"{self.root}/_pending/{table.name}"

    def _write_beside_and_swap_in(
        self, table: Table, df: DataFrame, layout_fn: LayoutTransform | None = None
    ) -> None:
        with files.folder_kept_on_failure(
            self.spark, self._pending_updates(table)
        ) as staging_dir:
            df.write.mode("append").parquet(staging_dir)
            self._mark_complete(staging_dir)
            self._swap_in(table, staging_dir, layout_fn)

    def _swap_in(
        self, table: Table, staging_dir: str, layout_fn: LayoutTransform | None = None
    ) -> None:
        df = self._scan(table, staging_dir)
        df = layout_fn(df) if layout_fn else self._balanced(table, df)
        self._overwrite(table, df, whole=not table.partition_by)
