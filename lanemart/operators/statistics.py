"""Exact order statistics for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from lanemart.functions.numbers import integer_quotient


def exact_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, band_width: int = 1 << 16
) -> DataFrame:
    """Compute the exact ``median`` of each group with non-null ``keys``.

    ``counts_df`` has one row per group and integer value in ``value_col``, with its ``count``.
    Spark's built-in median holds all of a group's distinct values in one task's memory. This
    function first bins the values into bands and sorts only the one or two bands that contain the
    middle values.
    """
    band = integer_quotient(col(value_col), band_width)
    counts_df = counts_df.dropna(subset=[*keys, value_col]).withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(group_window)
    bands_df = (
        counts_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "below": F.sum("count").over(group_window.orderBy("band"))
                - col("count"),
                "low_middle": integer_quotient(group_size + 1, 2),
                "high_middle": integer_quotient(group_size + 2, 2),
            }
        )
    )
    contains_median_rank = expr("below < high_middle AND below + count >= low_middle")
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        counts_df.join(
            bands_df.filter(contains_median_rank).drop("count"), [*keys, "band"]
        )
        .withColumn("below", col("below") + running_count - col("count"))
        .filter(contains_median_rank)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
