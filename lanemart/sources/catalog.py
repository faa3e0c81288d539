"""Register warehouse tables in the Spark catalog."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lanemart import files
from lanemart.sources.warehouse import Warehouse
from lanemart.tables import Table


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema backed by the warehouse at the schema's location."""

    spark: SparkSession
    name: str

    def create(self, folder: str | None = None) -> Warehouse:
        """Create the schema if it does not exist, in ``folder`` or at the default location."""
        location_clause = (
            f"LOCATION {_quote_sql_string(files.qualify_path(self.spark, folder))}"
            if folder
            else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_sql_string(self.name)}) {location_clause}"
        )
        return Warehouse(
            self.spark, unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        )

    def register(self, warehouse: Warehouse, table: Table) -> None:
        """Register ``table`` in the catalog if needed, and refresh its partition metadata."""
        identifier = f"IDENTIFIER({_quote_sql_string(f'{self.name}.{table.name}')})"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier} ({table.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(warehouse.path(table))}"
        )
        self.spark.sql(
            f"REPAIR TABLE {identifier}"
            if table.partition_by
            else f"REFRESH TABLE {identifier}"
        )

    def read(self, table: Table) -> DataFrame:
        """Read a registered table with its columns in their declared order."""
        return self.spark.table(f"{self.name}.{table.name}").select(*table.columns)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
