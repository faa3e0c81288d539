"""Streaming jobs that maintain the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lanemart import tables
from lanemart.errors import ConfigurationError
from lanemart.feeds import B2C, LOGISTICS
from lanemart.operators.calendars import list_days
from lanemart.operators.facts import clean_shipment_lines, transform
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.plans.compaction import compact_days
from lanemart.plans.incremental import refresh_days
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.sources.warehouse import Warehouse
from lanemart.streaming.runner import Landing

_MAX_EXTRA_FILES = 16


def start_refresh(
    landing: Landing, warehouse: Warehouse, postal: Lookup, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that refreshes the B2C fact table and district marts, with no lateness limit.

    Each micro-batch appends its lines to a date-partitioned table, tagged with the batch ID, so a
    replay adds only missing rows. The affected dates are then recomputed from all lines received
    for them. The stream must therefore consume the feed from the beginning, and rejects a fact
    table with dates it never received. Partitions with many small files are compacted.
    """
    received_table = tables.RECEIVED_B2C_LINES
    if warehouse.day_folders(tables.B2C_FACT) - warehouse.day_folders(received_table):
        raise ConfigurationError(
            f"{warehouse.root} has fact days that this stream never received"
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = list_days(batch_df)
        compact_days(warehouse, received_table, days=days, spare_files=_MAX_EXTRA_FILES)
        existing_df = warehouse.read_days(received_table, days).filter(
            col("batch_id") == batch_id
        )
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id))
        warehouse.append(
            received_table,
            tagged_df if existing_df.isEmpty() else tagged_df.exceptAll(existing_df),
        )
        refresh_days(
            warehouse.read_days(received_table, days),
            B2C,
            postal,
            warehouse,
            days,
            rules,
        )

    input_cols = [name for name in received_table.columns if name != "batch_id"]
    lines_df = filter_valid_lines(landing.lines(B2C), B2C, rules).select(*input_cols)
    return landing.start(lines_df, warehouse, received_table, apply_batch)


def start_logistics_fact(
    landing: Landing, warehouse: Warehouse, postal: Lookup, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that appends shipment lines to the logistics fact, deduplicated per date."""
    key_cols = tables.get_extracted_schema(LOGISTICS).fieldNames()

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        fact_df = transform(batch_df.distinct(), LOGISTICS, postal)
        warehouse.append_new(tables.LOGISTICS_FACT, fact_df, key_cols)

    lines_df = clean_shipment_lines(landing.lines(LOGISTICS), rules).select(*key_cols)
    return landing.start(lines_df, warehouse, tables.LOGISTICS_FACT, apply_batch)
