"""Run the same job for multiple feeds."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from lanemart.feeds import Feed
from lanemart.operators.frames import union_labelled
from lanemart.session import run_each


def run_for_each_feed(
    spark: SparkSession, job: Callable[[Feed], DataFrame], feeds: Collection[Feed]
) -> DataFrame:
    """Run ``job`` for all ``feeds`` concurrently and union the results with a ``feed`` column."""
    names = (feed.name for feed in feeds)
    return union_labelled(
        "feed", dict(zip(names, run_each(spark, job, feeds), strict=True))
    )
