"""Data source for the raw feeds and postal sheets."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanemart.feeds import POSTAL_SHEET_SCHEMA, Feed
from lanemart.operators.frames import conform_to_schema

POSTAL_SHEET = "postal_codes"


@dataclass(frozen=True)
class Source:
    """A directory with one Parquet table per feed, such as ``b2c_lines.parquet``.

    Every table is read with its declared schema. ``table_names`` redirects individual tables to the
    Spark catalog, and ``elsewhere`` overrides feeds with DataFrames from other sources, such as a
    database. If ``as_of`` is set, feeds are filtered to lines that landed before that timestamp.
    """

    spark: SparkSession
    folder: str | None = None
    elsewhere: Mapping[Feed, DataFrame] = field(default_factory=dict)
    as_of: datetime | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)

    def lines(self, feed: Feed) -> DataFrame:
        """Read the raw lines of ``feed``."""
        if feed in self.elsewhere:
            lines_df = conform_to_schema(self.elsewhere[feed], feed.schema)
        else:
            lines_df = self._read(feed.source_table, feed.schema)
        return (
            lines_df
            if self.as_of is None
            else lines_df.filter(feed.landed_before(self.as_of))
        )

    def postal_sheet(self) -> DataFrame:
        """Read the manually maintained postal sheet without validating it."""
        return self._read(POSTAL_SHEET, POSTAL_SHEET_SCHEMA)

    def correction_sheet(self) -> DataFrame:
        """Read the corrections to the postal sheet without validating them."""
        return self._read("postal_updates", POSTAL_SHEET_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        if table_name in self.table_names:
            return conform_to_schema(
                self.spark.table(self.table_names[table_name]), schema
            )
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
