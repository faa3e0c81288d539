"""Nearest neighbour search by inner product, as a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks by id, so duplicate vectors do not cause
skew. Each tile (a query block paired with a candidate block) is multiplied in quantised form. The
quantisation errors give a lower and upper bound on every product. Only pairs whose upper bound
reaches the query's k-th best lower bound are rescored in double precision, and a heap per query
merges the tiles. The bounds are conservative, so the result matches a brute-force search.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from lanemart.llm.arrays import sizes_to_offsets, concat_ranges
from lanemart.llm.tasks import Columns, map_partitions, prepare_workers
from lanemart.scratch import materialize

_INT8_MAX = 127
# float32 represents every integer up to this value exactly.
_FLOAT32_MAX_EXACT_INT = 1 << 24
# Limit on the products, or vector components of unpruned pairs, a task holds in memory at once.
_MAX_CHUNK_ELEMENTS = 1 << 20
# Widens the bounds to cover double-precision rounding error.
_EPSILON = 1e-9
_ROWS_PER_BATCH = 10_000


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, *, k: int = 20, block_rows: int = 8_192
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query's own id is excluded.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. The remaining rows are deduplicated by id, keeping the lexicographically
    greatest vector. Vectors of different dimensions are never compared.
    """
    prepare_workers(queries.sparkSession)
    queries, candidates = materialize(_clean_vectors(queries)), materialize(
        _clean_vectors(candidates)
    )
    n_query_blocks, n_candidate_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    tile_keys = ["down", "across", "dimensions"]
    left = queries.withColumn("down", _block_id(n_query_blocks)).withColumn(
        "across", _explode_block_ids(n_candidate_blocks)
    )
    right = candidates.withColumn("across", _block_id(n_candidate_blocks))
    right = right.withColumn("down", _explode_block_ids(n_query_blocks))
    shortlists = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            "query_id long, vec_ids array<long>, scores array<double>",
        )
    )
    return map_partitions(
        shortlists.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _batch_rows(_merge_top_k(batches, k)),
        "query_id long, rank int, vec_id long, score double",
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales`` times int8 ``codes``, with code and error L2 norms.

    Norms are in units of each vector's own scale.
    """

    codes: np.ndarray
    scales: np.ndarray
    code_norms: np.ndarray
    error_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Quantise each non-zero row so that its largest-magnitude component is 127 or -127."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _INT8_MAX
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1)
        return cls(
            codes.astype(np.int8), max_abs / _INT8_MAX, norms, errors + _EPSILON * norms
        )

    def product_bounds(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true inner products, using Cauchy-Schwarz."""
        # NumPy has no fast integer matmul, but these sums are exact in a wide enough float type.
        fits_float32 = self.codes.shape[1] * _INT8_MAX**2 <= _FLOAT32_MAX_EXACT_INT
        products = np.matmul(
            self.codes, other.codes.T, dtype=np.float32 if fits_float32 else np.float64
        )
        margins = np.outer(self.code_norms + self.error_norms, other.error_norms)
        margins += np.outer(self.error_norms, other.code_norms)
        scales = np.outer(self.scales, other.scales)
        return (products - margins) * scales, (products + margins) * scales


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` within one candidate block, by descending score."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if query_block.num_rows and candidate_block.num_rows:
        (query_ids, queries), (vec_ids, vectors) = _to_ids_and_matrix(
            query_block
        ), _to_ids_and_matrix(candidate_block)
        quantised = QuantisedVectors.of(vectors)
        for query_slice in _row_slices(len(queries), len(vectors)):
            lower, upper = QuantisedVectors.of(queries[query_slice]).product_bounds(
                quantised
            )
            rows, columns = _prune_candidates(
                lower, upper, query_ids[query_slice, None] != vec_ids, k
            )
            rows += query_slice.start
            scores = np.empty(len(rows))
            for pairs in _row_slices(len(rows), vectors.shape[1]):
                scores[pairs] = (queries[rows[pairs]] * vectors[columns[pairs]]).sum(
                    axis=1
                )
            top_k = np.lexsort((vec_ids[columns], -scores, rows))[
                concat_ranges(0, np.bincount(rows)) < k
            ]
            results.append((rows[top_k], vec_ids[columns[top_k]], scores[top_k]))
    rows, vec_ids, scores = map(np.concatenate, zip(*results))
    offsets = pa.array(
        sizes_to_offsets(np.bincount(rows, minlength=query_block.num_rows)), pa.int32()
    )
    return pa.table(
        {
            "query_id": query_block["vec_id"],
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids),
            "scores": pa.ListArray.from_arrays(offsets, scores),
        }
    )


def _to_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        block.num_rows, -1
    )


def _row_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    chunk_rows = max(_MAX_CHUNK_ELEMENTS // n_cols, 1)
    return (slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows))


def _prune_candidates(
    lower: np.ndarray, upper: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed pairs whose upper bound reaches their row's k-th largest lower bound."""
    kth_index = max(lower.shape[1] - k, 0)
    thresholds = np.partition(np.where(allowed, lower, -np.inf), kth_index, axis=1)[
        :, kth_index
    ]
    return np.nonzero(allowed & (upper >= thresholds[:, None]))


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge shortlists, already sorted by query, into ranked rows using one heap at a time."""
    shortlists = (row for batch in batches for row in batch.to_pylist())
    for query_id, query_shortlists in groupby(shortlists, itemgetter("query_id")):
        heap: list[tuple[float, int]] = []
        for shortlist in query_shortlists:
            for score, vec_id in zip(shortlist["scores"], shortlist["vec_ids"]):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
                else:
                    break
        for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
            yield query_id, rank, -negated_id, score


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield dict(zip(("query_id", "rank", "vec_id", "score"), zip(*batch)))
