"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lanemart import files
from lanemart.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share one process and its disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors, kept until the application exits."""
    return files.create_temp_dir(spark, _get_shared_dir(spark), f"lanemart-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss, truncates lineage and allows column pruning.
    """
    spark = rows.sparkSession
    return _materialize(spark, rows, create_scratch_dir(spark, "step"))


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for this context only, so long-running jobs don't accumulate copies."""
    with files.folder_kept_on_failure(spark, _get_shared_dir(spark)) as folder:
        yield _materialize(spark, rows, folder)


@contextmanager
def successive_copies(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for iterative jobs, where each copy replaces the previous one.

    The final copy is kept until the context exits.
    """
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_copy(spark, rows))

        yield materialize_next


def _materialize(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
