"""Folds and bounded samples of labelled documents, for training and evaluating classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from lanemart.llm.tasks import sanitize_text


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` is ``fold``. A null id is in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_ids`` labelled ids.

    Ids are sampled by hash, so the result does not depend on how the tables are partitioned.
    Null ids and labels other than 0 and 1 are ignored, and an id with both labels counts as 1.
    """
    sampled_labels = (
        labels.filter(col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
