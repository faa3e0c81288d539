"""Strategies for merging a micro-batch into the existing rows of the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanemart.operators.joins import null_safe_anti_join

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(key_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function that inserts new rows and replaces those matching on ``key_cols``."""
    return lambda existing_df, updates_df: null_safe_anti_join(
        existing_df, updates_df, key_cols
    ).unionByName(updates_df)


def aggregate_idempotently(
    key_cols: Sequence[str], agg_exprs: Sequence[Column], batch_id: int
) -> MergeFunction:
    """Return a merge function that applies ``agg_exprs`` to existing and new rows by ``key_cols``.

    Each row stores the ID of the last batch applied to it, so replays are not double-counted.
    """

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unapplied_df = null_safe_anti_join(
            updates_df, existing_df.filter(col("batch_id") >= batch_id), key_cols
        )
        combined_df = existing_df.unionByName(
            unapplied_df.withColumn("batch_id", lit(batch_id))
        )
        return combined_df.groupBy(*key_cols).agg(
            *agg_exprs, F.max("batch_id").alias("batch_id")
        )

    return merge
