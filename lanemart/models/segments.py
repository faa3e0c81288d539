"""Cluster delivery districts by their mix of ordered categories.

Category labels are free text, so cardinality can be high. Districts are never cross joined with
all labels: feature vectors are sparse, and distances are summed over each district's own rows.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from lanemart.functions.numbers import ratio
from lanemart.operators.marts import ORDERS
from lanemart.scratch import materialize
from lanemart.session import run_each

_DISTRICT_KEYS = ("delivery_state_code", "delivery_district")
# Label indices are interleaved across this many hash buckets to avoid a single-task global sort.
_SERIES = 64


def segment_districts(
    category_mart: DataFrame,
    num_segments: int = 4,
    min_orders: int = 10,
    restarts: int = 5,
) -> DataFrame:
    """Return the ``segment`` and centroid ``distance`` of each district with at least ``min_orders``.

    K-means can converge to a poor local optimum, so the best of ``restarts`` runs is used.
    """
    shares = materialize(category_shares(category_mart, min_orders))
    assignments = materialize(
        _assign_segments(
            materialize(build_sparse_features(shares)), num_segments, restarts
        )
    )
    shares = shares.join(assignments, list(_DISTRICT_KEYS))
    centroids = (
        shares.join(assignments.groupBy("segment").count(), "segment")
        .groupBy("segment", "category")
        .agg((F.sum("share") / F.max("count")).alias("mean"))
    )
    centroid_stats = centroids.groupBy("segment").agg(
        count("*").alias("labels"), F.sum(col("mean") ** 2).alias("squares")
    )
    # A category absent from a district has a share of zero, so it contributes its squared mean.
    absent_terms = when(
        count("*") < F.max("labels"), F.max("squares") - F.sum(col("mean") ** 2)
    )
    squared_distance = F.sum((col("share") - col("mean")) ** 2) + greatest(
        absent_terms, lit(0.0)
    )
    top_category = F.min(struct((-col("orders")).alias("rarity"), "category"))[
        "category"
    ]
    return (
        shares.join(centroids.join(centroid_stats, "segment"), ["segment", "category"])
        .groupBy(*_DISTRICT_KEYS, "order_count")
        .agg(
            top_category.alias("top_category"),
            F.max("segment").alias("segment"),
            sqrt(squared_distance).alias("distance"),
        )
    )


def category_shares(category_mart: DataFrame, min_orders: int) -> DataFrame:
    """Compute ``orders`` per district and category, and their ``share`` of the district total."""
    return (
        category_mart.dropna(subset=_DISTRICT_KEYS)
        .groupBy(*_DISTRICT_KEYS, "category")
        .agg(F.sum(ORDERS).alias("orders"))
        .withColumn(
            "order_count", F.sum("orders").over(Window.partitionBy(*_DISTRICT_KEYS))
        )
        .filter(col("order_count") >= min_orders)
        .withColumn("share", ratio("orders", "order_count"))
    )


def build_sparse_features(shares: DataFrame) -> DataFrame:
    """Encode each district's `category_shares` as a sparse ``features`` vector."""
    bucket = pmod(F.hash("category"), lit(_SERIES))
    position = row_number().over(Window.partitionBy(bucket).orderBy("category")) - 1
    labels = (
        shares.select("category")
        .distinct()
        .withColumn("index", position * _SERIES + bucket)
    )
    size = (labels.agg(F.max("index")).first()[0] or 0) + 1

    entries = sort_array(collect_list(when(col("share") > 0, struct("index", "share"))))
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector = struct(*(lit(value).alias(name) for name, value in fields.items()))
    schema = StructType().add("features", VectorUDT())
    features = from_json(to_json(struct(vector.alias("features"))), schema)["features"]
    return (
        shares.join(labels, "category")
        .groupBy(*_DISTRICT_KEYS)
        .agg(features.alias("features"))
    )


def _assign_segments(
    features_df: DataFrame, num_segments: int, restarts: int
) -> DataFrame:
    if features_df.select("features").distinct().count() < 2:
        return features_df.select(*_DISTRICT_KEYS, lit(0).alias("segment"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        kmeans = KMeans(k=num_segments, seed=seed, initSteps=num_segments, solver="row")
        return kmeans.setPredictionCol("segment").fit(features_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    best_model = min(
        run_each(features_df.sparkSession, fit, range(restarts)), key=selection_key
    )
    return best_model.transform(features_df).select(*_DISTRICT_KEYS, "segment")
