"""Compact the small files that repeated loads and late data leave in a day-partitioned table."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from math import ceil

from lanemart.errors import ConfigurationError
from lanemart.sources.warehouse import Warehouse
from lanemart.tables import Table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
# A task sorts all the days packed into it, and rows take many times their on-disk size in memory.
_BIN_PACK_BYTES = 16 << 20


def compact_days(
    warehouse: Warehouse,
    table: Table,
    target_bytes: int = TARGET_BYTES,
    days: Collection[date | None] | None = None,
    spare_files: int = 0,
) -> list[date | None]:
    """Compact the day partitions that have too many files for their size, and return those days.

    A partition is allowed one file per ``target_bytes``, plus ``spare_files``. Unless ``days`` is
    given, all partitions are checked, including the null partition. Rows are unchanged, and a
    failed run loses no data: the next write to the table completes the compaction.
    """
    if not table.is_by_day:
        raise ConfigurationError(f"{table.name} is not stored by day")
    (partition_col,) = table.partition_by
    warehouse.finish_interrupted_update(table)
    # There is only one row per day, so the result is small enough to collect.
    bytes_by_day = {
        row[partition_col]: row.bytes
        for row in warehouse.files_by_day(table, days).collect()
        if row.files > ceil(row.bytes / target_bytes) + spare_files
    }
    log.info("%s: compacting %d days", table.name, len(bytes_by_day))
    if bytes_by_day:
        num_cores = warehouse.spark.sparkContext.defaultParallelism
        warehouse.merge_files(
            table, _plan_batches(bytes_by_day, target_bytes, num_cores)
        )
    return sorted(bytes_by_day, key=str)


def _plan_batches(
    sizes: Mapping[date | None, int], target_bytes: int, num_cores: int
) -> dict[tuple[date | None, ...], int]:
    """Map batches of days to task counts: small days share a task, large days get one per file."""
    bin_size = min(target_bytes, _BIN_PACK_BYTES, sum(sizes.values()) / num_cores)
    batches = {
        (day,): ceil(size / target_bytes)
        for day, size in sizes.items()
        if size > bin_size
    }
    small_days = sorted(
        (day for day, size in sizes.items() if size <= bin_size), key=sizes.get
    )
    num_waves = sum(map(sizes.get, small_days)) // (_BIN_PACK_BYTES * num_cores) + 1
    num_tasks = min(len(small_days), num_waves * num_cores)
    return batches | {
        tuple(small_days[task_id::num_tasks]): 1 for task_id in range(num_tasks)
    }
