"""Jobs that maintain compact tables about the sellers in the catalog feed."""

from pyspark.sql import DataFrame

from lanemart import tables
from lanemart.operators.sellers import build_location_history
from lanemart.sources.warehouse import Warehouse


def merge_location_history(roster_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the roster's new listing days into the stored location history, and return it.

    Pass complete days in chronological order. Days already in a seller's history are ignored.
    """
    table = tables.SELLER_LOCATION_HISTORY
    warehouse.update(
        table, lambda history_df: build_location_history(roster_df, history_df)
    )
    return warehouse.read(table)
