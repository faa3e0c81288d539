"""Read and write the data file for the dashboard's summary page.

Each line is one JSON array, ``[transactions, domain, "yyyy-MM-dd", transactions]``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, to_json

_RECORD_FIELDS = ("transactions", "domain_name", "month_text", "transactions")


def write_summary(totals_df: DataFrame, path: str) -> None:
    """Write the summary export to ``path``, overwriting any existing output."""
    # Cast to variant so that one array can hold both numbers and strings.
    record = to_json(array(*(col(name).cast("variant") for name in _RECORD_FIELDS)))
    totals_df.select(record).write.mode("overwrite").text(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the export at ``path`` as ``domain_name``, ``month_text`` and ``transactions``."""
    record = from_json("value", "array<string>")
    return spark.read.text(path).select(
        record[1].alias("domain_name"),
        record[2].alias("month_text"),
        record[0].cast("long").alias("transactions"),
    )
