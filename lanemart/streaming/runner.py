"""Read landing zone files as streams and start streaming queries that write to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanemart.feeds import Feed
from lanemart.scratch import temporary_copy
from lanemart.sources.warehouse import Warehouse
from lanemart.tables import Table


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files, with one subdirectory per feed, such as ``b2c_lines``.

    ``interval`` sets a processing-time trigger, such as ``"5 minutes"``. If unset, a stream processes
    the available files and stops. A backlog is split into micro-batches of ``batch_bytes``.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    batch_bytes: int = 64 << 30

    def path(self, feed: Feed) -> str:
        """Return the landing directory for ``feed``."""
        return f"{self.folder}/{feed.source_table}"

    def lines(self, feed: Feed) -> DataFrame:
        """Read the raw lines of ``feed`` as a streaming DataFrame with the declared schema."""
        # Raise maxFileAge: by default Spark ignores files over a week older than the newest file.
        reader = self.spark.readStream.options(
            maxFileAge="36500d",
            maxBytesPerTrigger=self.batch_bytes,
            recursiveFileLookup=True,
        )
        return reader.schema(feed.schema).parquet(self.path(feed))

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        table: Table,
        apply_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``apply_batch`` with each micro-batch and its batch ID.

        Each micro-batch is materialized once, so repeated reads do not recompute it. The checkpoint
        is stored in the same warehouse as ``table``, since the two are only valid together.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_copy(self.spark, batch_df) as materialized_df:
                apply_batch(materialized_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table.name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
