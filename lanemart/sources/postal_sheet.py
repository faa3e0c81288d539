"""File I/O for postal sheets stored as Parquet or as CSV with a header row.

Values round-trip through CSV, preserving whitespace, quotes and line breaks. Nulls are written as
unquoted empty fields, and empty strings as quoted ones.
"""

from pyspark.sql import DataFrame, SparkSession

from lanemart.feeds import POSTAL_SHEET_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_postal_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a postal sheet as CSV if ``path`` ends in ``.csv``, otherwise as Parquet."""
    if path.lower().rstrip("/").endswith(".csv"):
        return read_postal_csv(spark, path)
    return spark.read.schema(POSTAL_SHEET_SCHEMA).parquet(path)


def read_postal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a postal sheet from CSV. The header must be ``pincode,district,state,state_code``."""
    # The default nullValue is the empty string, which would turn quoted empty strings into nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0"
    )
    return reader.schema(POSTAL_SHEET_SCHEMA).csv(path, mode="FAILFAST")


def write_postal_csv(postal: DataFrame, path: str) -> None:
    """Write the postal table to ``path`` as CSV, overwriting any existing output."""
    columns = POSTAL_SHEET_SCHEMA.fieldNames()
    postal.select(*columns).write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)
