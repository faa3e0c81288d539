"""Table-level queries for the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit
from lanemart.llm.labels import in_fold
from lanemart.llm.language_model import ppm_scores, train_ppm, unigram_scores
from lanemart.llm.main_text import extract_main_text, fit_token_weights
from lanemart.llm.neighbours import nearest_neighbours
from lanemart.llm.tasks import join_document_results
from lanemart.llm.toxicity import fit_toxicity_model, score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` items, with ``text`` as ``question`` and an optional ``answer``."""
    items = read_table(spark, data_dir, "benchmark")
    answer = col("answer") if "answer" in items.columns else lit(None)
    return items.select(
        "item_id", col("text").alias("question"), answer.alias("answer")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter is ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the PPM and unigram models.

    A seventh of the documents is ``held_out`` from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    scores = unigram_scores(docs, train_docs), ppm_scores(docs, train_ppm(train_docs))
    return join_document_results(docs, *scores).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
