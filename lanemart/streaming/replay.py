"""Backfill a stream's tables by replaying historical feeds."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise, product
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanemart import files
from lanemart.feeds import Feed
from lanemart.session import run_each
from lanemart.sources.source import Source
from lanemart.streaming.runner import Landing

_TimeRange = tuple[datetime | None, datetime | None]
# Each row group is read by a single task, so a few large files would leave most cores idle.
_LINES_PER_FILE = 100_000


def replay(
    source: Source,
    feeds: Collection[Feed],
    landing: Landing,
    start_query: Callable[[Landing], StreamingQuery],
    stops: Sequence[datetime],
) -> None:
    """Copy ``feeds`` unchanged to the landing zone in arrival order, and run a stream over them.

    At each timestamp in ``stops``, which must be ascending, the stream processes the available
    data, stops and restarts from its checkpoint. Lines with no arrival time are replayed last.
    Afterwards, the stream can resume with new files in the same ``landing``.
    """
    spark = source.spark
    time_ranges = list(pairwise([None, *stops, None]))
    dir_names = {time_range: uuid4().hex for time_range in time_ranges}

    # Spark ignores directories prefixed with an underscore, so all ranges can be written up front.
    def write_hidden_dir(feed_and_range: tuple[Feed, _TimeRange]) -> None:
        feed, time_range = feed_and_range
        writer = _read_lines_landed_in_range(source, feed, time_range).write.options(
            maxRecordsPerFile=_LINES_PER_FILE
        )
        writer.parquet(f"{landing.path(feed)}/_{dir_names[time_range]}")

    run_each(spark, write_hidden_dir, product(feeds, time_ranges))
    for dir_name in dir_names.values():
        for feed_dir in map(landing.path, feeds):
            files.rename(spark, f"{feed_dir}/_{dir_name}", f"{feed_dir}/{dir_name}")
        start_query(replace(landing, interval=None)).awaitTermination()


def _read_lines_landed_in_range(
    source: Source, feed: Feed, time_range: _TimeRange
) -> DataFrame:
    lines_df, (start_time, end_time) = source.lines(feed), time_range
    if start_time is not None:
        lines_df = lines_df.filter(feed.landed_since(start_time))
    if end_time is not None:
        lines_df = lines_df.filter(feed.landed_before(end_time))
    return lines_df
