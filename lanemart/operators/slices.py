"""Repartition rows by day so that downstream aggregations and the write share one shuffle.

A sliced DataFrame has two extra columns (see `get_slice_columns`). Spark adds no shuffle for an
aggregation whose grouping keys include them, and the warehouse writes a DataFrame that still has
them without repartitioning. Any step that reshuffles the rows must drop these columns.
"""

import heapq
import json
from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

ROWS_PER_TASK = 250_000
# The hash comes first so that sorts resolve most comparisons on one number, not several strings.
_SLICE_COLUMNS = ("_group", "_task")
_BUCKETS_PER_DAY = 64


class DaySize(NamedTuple):
    """Row counts for a ``day``: in total (``rows``) and in its largest bucket (``fullest``)."""

    day: date | None
    rows: int
    fullest: int

    @property
    def largest_group(self) -> float:
        """The estimated row count of the day's largest group."""
        return self.fullest - self.rows / _BUCKETS_PER_DAY if self.day else self.rows


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return a row's hash bucket within its day. Rows with equal ``keys`` share a bucket."""
    return pmod(xxhash64("order_date", *keys), lit(_BUCKETS_PER_DAY))


def compute_day_sizes(df: DataFrame, keys: Sequence[str]) -> list[DaySize]:
    """Return per-day row counts for a DataFrame that will be grouped by day and ``keys``."""
    bucket_counts = df.groupBy("order_date", hash_bucket(keys)).count()
    # There is only one row per day, so the result is small enough to collect and broadcast.
    day_counts = (
        bucket_counts.groupBy("order_date")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    return [DaySize(*row) for row in day_counts]


def repartition_by_day_slices(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    days: Sequence[DaySize] | None = None,
) -> DataFrame:
    """Repartition ``df`` into balanced partitions of up to roughly ``rows_per_task`` rows.

    Rows with the same day and ``keys`` are co-located: a small day stays in one partition, and a
    large one is split by ``keys``. Rows are counted first unless ``days`` supplies the day sizes.
    If a single group exceeds ``rows_per_task``, ``df`` is returned unchanged, because a regular
    ``groupBy`` partially aggregates such a skewed group before the shuffle.
    """
    spark = df.sparkSession
    group_hash = xxhash64("order_date", *keys)
    days = compute_day_sizes(df, keys) if days is None else days
    row_counts = {day: row_count for day, row_count, _ in days if day}
    if not row_counts or max(day.largest_group for day in days) > rows_per_task:
        return df

    day_tasks = _assign_tasks(
        row_counts, rows_per_task, spark.sparkContext.defaultParallelism
    )
    payload = json.dumps(
        [{"order_date": str(day), "_tasks": ids} for day, ids in day_tasks.items()]
    )
    entries = from_json(
        lit(payload), "array<struct<order_date: date, _tasks: array<int>>>"
    )
    assignments_df = broadcast(spark.range(1, numPartitions=1).select(inline(entries)))
    task_id = get("_tasks", pmod(group_hash, array_size("_tasks")).cast("int"))
    return (
        df.join(assignments_df, "order_date", "left")
        .select(*df.columns, coalesce(task_id, lit(0)).alias("_task"))
        .repartitionById(max(map(max, day_tasks.values())) + 1, "_task")
        .withColumn("_group", group_hash)
    )


def get_slice_columns(df: DataFrame) -> list[str]:
    """Return the columns added by `repartition_by_day_slices`, or an empty list if not sliced."""
    return list(_SLICE_COLUMNS) if set(_SLICE_COLUMNS).issubset(df.columns) else []


def group_by_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group ``df`` by ``keys``, which must include the day and slicing keys if it is sliced."""
    return df.groupBy(*get_slice_columns(df), *keys)


def ensure_partitioned_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` unless slicing has already co-located its rows."""
    return df if get_slice_columns(df) else df.repartition(*keys)


def _assign_tasks(
    sizes: Mapping[date, int], rows_per_task: int, num_cores: int
) -> dict[date, list[int]]:
    """Assign each day's slices to tasks greedily: largest first, to the least loaded task."""
    num_waves = ceil(sum(sizes.values()) / rows_per_task / num_cores)
    load_heap = [(0.0, task_id) for task_id in range(num_waves * num_cores)]
    slice_counts = {day: ceil(size / rows_per_task) for day, size in sizes.items()}
    day_tasks = {day: [] for day in sizes}
    for size, day in sorted(
        ((sizes[day] / slice_counts[day], day) for day in sizes), reverse=True
    ):
        for _ in range(slice_counts[day]):
            load, task_id = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, task_id))
            day_tasks[day].append(task_id)
    return day_tasks
