"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from lanemart.functions.logic import total


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` by name and cast them to its types.

    Unparseable dates and timestamps become null. An unparseable number fails the job,
    since a silent null would change published totals.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        *(
            f.name if source_types.get(f.name.lower()) == f.dataType else _cast_field(f)
            for f in schema
        )
    )


def _cast_field(field: StructField) -> Column:
    value = col(field.name)
    cast_value = value.try_cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        error_message = concat(
            lit(f"{field.name} is not a number: "), value.cast("string")
        )
        cast_value = coalesce(
            cast_value, when(value.isNotNull(), raise_error(error_message))
        )
    return cast_value.alias(field.name)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` like `union_all`, with each one's label in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column by ``keys`` across ``dfs``, using 0 for missing measures.

    Acts as a null-safe full outer join of any number of DataFrames in a single shuffle.
    """
    unioned = union_all(dfs)
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def sort_nulls_last(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ``df`` in the dashboard's order: ascending by ``keys``, nulls last."""
    return df.orderBy(*map(asc_nulls_last, keys))
