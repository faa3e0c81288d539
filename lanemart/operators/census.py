"""Profile the order feeds in one scan for the statistics a full load needs to build the facts."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from lanemart.feeds import Feed
from lanemart.operators.facts import order_keys
from lanemart.operators.frames import union_labelled
from lanemart.operators.screening import is_valid_line, build_malformed_line_struct
from lanemart.operators.slices import DaySize, hash_bucket
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize


@dataclass(frozen=True)
class LineCounts:
    """Line counts by feed and day. Each line with a malformed value gets its own row."""

    counts: DataFrame
    # Daily counts of each feed's valid lines, as `compute_day_sizes` would compute them.
    day_sizes: Mapping[Feed, list[DaySize]]

    @classmethod
    def of(cls, lines: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES) -> Self:
        """Count the raw ``lines`` of each order feed."""
        flagged = {
            feed.name: _flag_lines(df, feed, rules) for feed, df in lines.items()
        }
        keys = ("feed", "order_date", "malformed")
        counts = materialize(
            union_labelled("feed", flagged)
            .groupBy(*keys, "bucket")
            .agg(count("*").alias("line_count"), count_if("is_kept").alias("kept"))
            .groupBy(*keys)
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("kept").alias("kept"),
                F.max("kept").alias("fullest"),
            )
        )
        # A day's malformed lines are all added to its largest bucket, giving a safe upper bound.
        by_day = counts.filter("kept > 0").groupBy("feed", "order_date")
        sizes = {feed.name: [] for feed in lines}
        for name, *size in by_day.agg(F.sum("kept"), F.sum("fullest")).collect():
            sizes[name].append(DaySize(*size))
        return cls(counts, {feed: sizes[feed.name] for feed in lines})

    def line_counts(self, feed: Feed) -> DataFrame:
        """Return partial ``line_count`` rows that sum to the feed's total per ``order_date``."""
        return self._of_feed(feed).select("order_date", "line_count")

    def malformed_lines(self, feed: Feed) -> DataFrame:
        """Return the feed's malformed lines in the format `find_malformed_values` expects."""
        return self._of_feed(feed).filter("malformed IS NOT NULL").select("malformed.*")

    def _of_feed(self, feed: Feed) -> DataFrame:
        return self.counts.filter(col("feed") == feed.name)


def _flag_lines(lines: DataFrame, feed: Feed, rules: Rules) -> DataFrame:
    return lines.withColumn("order_date", when(feed.has_day(), feed.day())).select(
        "order_date",
        hash_bucket(order_keys(feed)).alias("bucket"),
        is_valid_line(feed, rules).alias("is_kept"),
        # A unique row ID prevents duplicate malformed lines from being grouped together.
        build_malformed_line_struct(
            feed, monotonically_increasing_id().alias("position")
        ).alias("malformed"),
    )
