"""Corpus-level key counts, and per-document sums over a lookup table of any size.

A key is a word, a byte n-gram or any other feature extracted many times from a text. Key
frequencies are heavily skewed, so the lookup has two stages. A bounded set of the most frequent
keys is broadcast and summed map-side. Only the tail, which has no hot keys, is shuffled and joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, md5, octet_length, unhex

from lanemart.functions.logic import zero_if_null
from lanemart.llm.arrays import reduce_rows
from lanemart.llm.tasks import (
    DOCUMENT_KEY_TYPE,
    Columns,
    document_key,
    map_chunks,
    map_partitions,
    text_chunks,
    sanitize_text,
)
from lanemart.operators.joins import salted_join
from lanemart.scratch import materialize

_CHUNK_BYTES = 2 << 20
# Row thresholds at which a task merges its buffered counts, and flushes the merged result.
_MERGE_AT, _KEEP_UP_TO = 1_500_000, 750_000
# Size of a broadcast row in bytes, excluding the text of its key.
_ROW_BYTES = 24


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts: ``of`` returns the flattened keys and each text's offsets."""

    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


def count_keys(docs: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the documents with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(["key", "count"])

    def to_columns(counts: pa.Table) -> Iterator[Columns]:
        return ({"key": batch[0], "count": batch[1]} for batch in counts.to_batches())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            buffer.append(
                pa.table(
                    _value_counts(extractor.of(chunk["text"])[0]),
                    names=["key", "count"],
                )
            )
            if sum(map(len, buffer)) > _MERGE_AT:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _KEEP_UP_TO:
                    yield from to_columns(buffer.pop())
        if buffer:
            yield from to_columns(merge_counts(buffer))

    partial_counts = map_partitions(
        docs.select(sanitize_text()),
        count_partition,
        f"key {extractor.sql_type}, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_over_keys(
    docs: DataFrame,
    extractor: KeyExtractor,
    lookup: DataFrame,
    fill_missing: Callable[[DataFrame], DataFrame],
    max_broadcast_bytes: int,
) -> DataFrame:
    """Sum the lookup table's values over all keys of each distinct ``document``.

    ``lookup`` has one row per ``key``, with its corpus ``count`` and any value columns.
    ``fill_missing`` adds those value columns to a DataFrame of distinct keys not in ``lookup``.
    """
    value_cols = [name for name in lookup.columns if name not in ("key", "count")]
    frequent = (
        _most_frequent(lookup, max_broadcast_bytes).select("key", *value_cols).toArrow()
    )
    # Deduplicate texts before the lookup, as duplicates would turn their rare keys into hot keys.
    partial_sums = materialize(_sum_frequent_keys(docs, extractor, frequent))
    tail = materialize(partial_sums.select("copy", "rest").dropDuplicates(["copy"]))
    tail = tail.select("copy", inline("rest"))

    missing_keys = materialize(
        tail.select("key").distinct().join(lookup, "key", "left_anti")
    )
    full_lookup = lookup.select("key", *value_cols).unionByName(
        fill_missing(missing_keys).select("key", *value_cols)
    )
    tail_sums = (
        tail.join(full_lookup, "key")
        .groupBy("copy")
        .agg(
            *(
                F.sum(col(name) * col("uses")).alias(f"rest_{name}")
                for name in value_cols
            )
        )
    )
    sums = salted_join(partial_sums.drop("rest"), tail_sums, ["copy"], "left")
    totals = (
        F.max(col(name) + zero_if_null(f"rest_{name}")).alias(name)
        for name in value_cols
    )
    return sums.groupBy("document").agg(*totals)


def _value_counts(keys: pa.Array) -> list:
    """Return the distinct keys and their counts. Sorting integers is twice as fast as hashing."""
    if pa.types.is_integer(keys.type):
        return list(np.unique(keys.to_numpy(), return_counts=True))
    return pc.value_counts(keys).flatten()


def _most_frequent(lookup: DataFrame, max_bytes: int) -> DataFrame:
    """Return the rows of the top count buckets (four per doubling) that fit in ``max_bytes``."""
    bucket_col = floor(4 * log2("count"))
    size_bytes = F.sum(octet_length(col("key").cast("string")) + _ROW_BYTES)
    for bucket, bucket_bytes in sorted(
        lookup.groupBy(bucket_col).agg(size_bytes).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return lookup.filter(bucket_col > bucket)
    return lookup


def _sum_frequent_keys(
    docs: DataFrame, extractor: KeyExtractor, frequent: pa.Table
) -> DataFrame:
    """Sum each document's values for the keys in ``frequent``; collect other keys in ``rest``."""
    value_cols = frequent.column_names[1:]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent.combine_chunks()
    )

    def sum_chunk(chunk: pa.RecordBatch) -> Columns:
        all_keys, offsets = extractor.of(chunk["text"])
        encoded = all_keys.dictionary_encode()
        distinct_keys = encoded.dictionary
        codes = encoded.indices.to_numpy()
        lookup_codes = (
            pc.index_in(broadcast_lookup.value["key"], distinct_keys)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(lookup_codes >= 0)
        sums = {}
        for name in value_cols:
            values_by_code = np.zeros(len(distinct_keys))
            values_by_code[lookup_codes[matched]] = broadcast_lookup.value[
                name
            ].to_numpy()[matched]
            sums[name] = reduce_rows(values_by_code[codes], offsets)

        is_tail = np.ones(len(distinct_keys), bool)
        is_tail[lookup_codes[matched]] = False
        positions = np.flatnonzero(is_tail[codes])
        rows = np.searchsorted(offsets, positions, side="right") - 1
        pairs, counts = np.unique(rows << 32 | codes[positions], return_counts=True)
        tail = pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1)),
            pa.StructArray.from_arrays(
                [distinct_keys.take(pairs & 0xFFFFFFFF), counts], ["key", "uses"]
            ),
        )
        return {
            "document": chunk["document"],
            "copy": chunk["copy"],
            "rest": tail,
            **sums,
        }

    return map_chunks(
        docs.select(document_key().alias("document"), sanitize_text()).withColumn(
            "copy", unhex(md5("text"))
        ),
        sum_chunk,
        f"document {DOCUMENT_KEY_TYPE}, copy binary, "
        f"rest array<struct<key: {extractor.sql_type}, uses: long>>, "
        + ", ".join(f"{name} double" for name in value_cols),
        _CHUNK_BYTES,
    )
