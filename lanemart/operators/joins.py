"""Join utilities that handle skewed keys."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lanemart.functions.logic import all_of, total

# Estimated memory overhead per field, on top of its length as a string.
_BYTES_PER_FIELD = 16
_SKIP_SIZE_CHECK_FACTOR = 16
_SIZE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


@dataclass(frozen=True)
class Lookup:
    """A lookup table and whether it is small enough to broadcast.

    Small tables use a broadcast join. All others use `salted_join`.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, max_bytes: int | None = None) -> Self:
        """Measure ``table`` against ``max_bytes``, by default the session's broadcast threshold.

        If its input files are many times that size, the table is treated as large without a scan.
        """
        threshold = (
            _get_broadcast_threshold(table.sparkSession)
            if max_bytes is None
            else max_bytes
        )
        should_measure = (
            threshold > 0
            and _estimate_input_bytes(table) <= threshold * _SKIP_SIZE_CHECK_FACTOR
        )
        return cls(
            table, is_small=should_measure and _size_in_bytes(table) <= threshold
        )

    def narrowed(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a transformed lookup. ``transform_fn`` may filter or rename but not enlarge it."""
        return replace(self, table=transform_fn(self.table))

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to the lookup table on the shared ``keys``. Null keys never match."""
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting each hot key of ``df`` to spread it across many tasks.

    A key is hot if it has more rows than the average shuffle partition. There are therefore
    fewer hot keys than partitions, regardless of data size, and only their rows in
    ``lookup_df`` are replicated. ``df`` is read twice, so it should be cheap to read.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(struct(*keys).alias("_key")).count()
    skew_ratio = col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.withColumn("_shares", skew_ratio).filter("_shares > 1")
    # Salt buckets hash to tasks at random; several per partition's worth of rows balances the load.
    hot_keys = broadcast(
        hot_keys.select("_key", ceil(col("_shares") * 8).alias("_slices"))
    )

    def add_bucket_count(side_df: DataFrame) -> DataFrame:
        joined = side_df.withColumn("_key", struct(*keys)).join(
            hot_keys, "_key", "left"
        )
        return joined.select(
            *side_df.columns, coalesce("_slices", lit(1)).alias("_slices")
        )

    # Hashing the partition id spreads exact duplicates, and is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), "_slices")
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    left = add_bucket_count(df).withColumn("_salt", salt).drop("_slices")
    right = add_bucket_count(lookup_df).withColumn("_salt", all_salts).drop("_slices")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``other``, treating nulls as equal."""
    other_keys = other.select(*(col(key).alias(f"_{key}") for key in keys))
    join_condition = all_of(col(key).eqNullSafe(col(f"_{key}")) for key in keys)
    return df.join(other_keys, join_condition, "left_anti")


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the plan's total input size from Spark's statistics. Unknown sizes count as 0."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)


def _size_in_bytes(df: DataFrame) -> int:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    return df.agg(total(row_bytes)).first()[0]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * _SIZE_UNITS[unit]
