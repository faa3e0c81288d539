"""Helpers for running vectorised Python in Spark tasks on size-bounded chunks of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text. This size keeps them in CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 512
# Each running task holds two off-heap copies of its batch: in the executor and the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

DOCUMENT_KEY_TYPE = "struct<doc_id: long, digest: long>"

Columns = Mapping[str, object]


def sanitize_text(col_name: str = "text") -> Column:
    """Coerce the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(sanitize_text()).alias("digest"))


def join_document_results(docs: DataFrame, *results: DataFrame) -> DataFrame:
    """Left-join ``results`` onto ``docs``. Each must have at most one row per ``document`` key.

    The key is computed before the joins, so the text is shuffled only if it is used downstream.
    """
    join_key = f"document_{uuid4().hex}"
    docs = docs.withColumn(join_key, document_key())
    for result in results:
        result_cols = [name for name in result.columns if name != "document"]
        docs = docs.drop(*result_cols).join(
            result.withColumnRenamed("document", join_key), join_key, "left"
        )
    return docs.drop(join_key)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return contiguous row slices, each no larger than ``chunk_bytes`` plus one row."""
    sizes = (
        pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``. It yields mappings of column name to any list or array."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. The ``text`` column must not contain nulls."""
    return map_partitions(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimiser does not repeat the call in each filter and field.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` and cap the Arrow batch size.

    This lets workers import from a source checkout. An explicitly set batch size is preserved.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
