import numpy as np
import pyarrow as pa
import pytest
from lanemart.llm.labels import labelled_sample
from tests.llm.corpus import documents, make_labels_df, generate_prose


def make_sample_text(doc_id: int) -> str:
    """Return clean prose for even IDs and deliberately corrupted text for odd IDs."""
    text = generate_prose(doc_id, 40 + doc_id % 90)
    corrupted_texts = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.split()[0] * 3 + " a" * 60,
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 2 else text


def test_sample_size_is_capped_and_conflicting_labels_resolve_to_positive(spark):
    docs_df = documents(spark, ((doc_id, "text") for doc_id in range(50)))
    labels_df = make_labels_df(
        spark, "y", [(doc_id, y) for doc_id in range(500) for y in (0, 1)]
    )
    assert [
        row.label for row in labelled_sample(docs_df, labels_df, "y", 20).collect()
    ] == [1] * 20
