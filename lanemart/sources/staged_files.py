"""Scan a feed's staged files, skipping any that are empty or unreadable."""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, lit, octet_length, replace
from pyspark.sql.types import StructType

from lanemart import files
from lanemart.operators.frames import sum_by_keys, empty_df
from lanemart.scratch import materialize
from lanemart.session import limit_listing_parallelism

EMPTY = "empty"
UNREADABLE = "unreadable"
# Magic bytes at the end of every complete Parquet file.
_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class StagedFiles:
    """Scan result: ``rows`` from valid files, their ``counts`` by group, and ``skipped`` files."""

    rows: DataFrame
    counts: DataFrame
    skipped: DataFrame

    def reasons(self) -> Iterator[tuple[str, str]]:
        """Yield ``(file_uri, reason)`` for each skipped file."""
        for file_uri, expected_count in self.skipped.toLocalIterator():
            tail = files.read_last_bytes(
                self.rows.sparkSession, unquote(file_uri), len(_PARQUET_MAGIC)
            )
            yield file_uri, (
                EMPTY
                if not expected_count and tail in (b"", _PARQUET_MAGIC)
                else UNREADABLE
            )


def scan_staged(
    spark: SparkSession, folder: str, schema: StructType, *group_cols: str
) -> StagedFiles:
    """Read all ``*.parquet`` files under ``folder`` recursively, matching string columns by name.

    A single pass decodes all rows and counts them by file and ``group_cols``. A file is skipped
    entirely if it is empty or has fewer decodable rows than its footer reports. If any file is
    skipped, ``rows`` is read with ``ignoreCorruptFiles``, so validate it against ``counts``.
    """
    if not files.exists(spark, folder):
        empty_rows_df = empty_df(spark, schema)
        empty_skipped_df = empty_rows_df.select(
            lit("").alias("file"), lit(0).alias("promised")
        )
        return StagedFiles(
            empty_rows_df, empty_rows_df.groupBy(*group_cols).count(), empty_skipped_df
        )

    def read_files(ignore_corrupt: bool) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        with limit_listing_parallelism(spark):
            return (
                reader.schema(schema)
                .option("ignoreCorruptFiles", ignore_corrupt)
                .parquet(folder)
            )

    raw_df = read_files(ignore_corrupt=True)
    file_col = _normalize_file_uri("_metadata.file_path")
    is_decodable = octet_length(concat_ws("", *raw_df.columns)) >= 0
    decoded_counts_df = materialize(
        raw_df.groupBy(file_col, *group_cols).agg(count_if(is_decodable).alias("count"))
    )
    file_counts_df = sum_by_keys(
        ["file"],
        files.input_files(raw_df).select(_normalize_file_uri("path")),
        raw_df.select(file_col, lit(1).alias("promised")),
        decoded_counts_df.select("file", "count"),
    )
    skipped_df = materialize(
        file_counts_df.filter("promised = 0 OR count != promised").drop("count")
    )
    grouped_counts = decoded_counts_df.join(skipped_df, "file", "left_anti").groupBy(
        *group_cols
    )
    if skipped_df.isEmpty():
        valid_df = read_files(ignore_corrupt=False)
    else:
        valid_df = (
            raw_df.select(file_col, "*")
            .join(skipped_df, "file", "left_anti")
            .drop("file")
        )
    return StagedFiles(
        valid_df, grouped_counts.agg(F.sum("count").alias("count")), skipped_df
    )


def _normalize_file_uri(path_col: str) -> Column:
    """Normalize file URIs, since Spark reports both ``file:/a`` and ``file:///a``."""
    return replace(path_col, lit(":///"), lit(":/")).alias("file")
