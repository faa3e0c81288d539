import random

import pyarrow as pa
import pytest

from lanemart.llm.toxicity import compressed_lengths, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_labels_df,
    generate_prose,
)

# Synthetic insults for testing.
INSULTS = ["grobnik", "zarfwit", "plonkster", "crudge", "snivelpox"]


def make_sample_text(doc_id: int) -> str:
    """Generate prose. Every fourth document gets two insults, plus one per fifty words."""
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, 30 + doc_id % 7 * 40).split()
    if doc_id % 4 == 0:
        for _ in range(2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    duplicated_text = f"{make_sample_text(20)} bystander"
    rows += [
        (doc_id, replace_random_words(duplicated_text, doc_id, 1))
        for doc_id in range(1_000, 1_200)
    ]
    labels += [(doc_id, 1) for doc_id in range(1_000, 1_200)]
    labels += [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, "fold", "label")
    return fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", labels))


def test_window_compresses_best_with_matching_dictionary():
    windows = pa.array(["grobnik", "grobnikery", "meadow"])
    toxic_lengths = compressed_lengths(windows, b" zarfwit grobnik crudge ")
    clean_lengths = compressed_lengths(windows, b" river meadow stone ")
    assert toxic_lengths[0] < toxic_lengths[1] < clean_lengths[1]
    assert toxic_lengths[0] == clean_lengths[2] < toxic_lengths[2]


def test_classifies_held_out_documents_accurately(spark, model):
    holdout_df = documents(
        spark, ((doc_id, make_sample_text(doc_id)) for doc_id in range(400, 700))
    )
    rows = score_toxicity(holdout_df, model).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 297


def test_near_duplicates_do_not_add_neutral_words_to_toxic_dictionary(model):
    toxic_words = set(model.dictionaries.toxic.decode().split())
    assert toxic_words >= set(INSULTS)
    assert "bystander" not in toxic_words


def test_detects_toxic_passage_at_end_of_long_text(model):
    long_text = generate_prose(5, 20_000)
    toxic_passage = " ".join(
        f"{generate_prose(seed, 8)} {insult.upper()}!"
        for seed, insult in enumerate(INSULTS)
    )
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} {toxic_passage}"])
    )
    assert clean_score < 0.3 <= toxic_score


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    rows = score_toxicity(
        documents(spark, EDGE_CASE_ROWS, "score", "window"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.3 and row.window == "own" for row in rows)


def test_untrained_model_scores_half_and_empty_input_returns_no_rows(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_labels_df(spark, "toxic", [])
    )
    assert untrained_model.probabilities(pa.array(["", "some words"])).tolist() == [
        0.5,
        0.5,
    ]
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
