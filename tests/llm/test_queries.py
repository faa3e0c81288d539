"""End-to-end tests of the corpus queries on sample data, checked against reference computations."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from lanemart.llm import queries
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def table(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [(queries.toxicity_scores, "toxic", 2, 4)],
)
def test_classifiers_beat_majority_baseline_on_held_out_fold(
    spark, folder, table, query, label, fold, folds
):
    scores = query(spark, folder).toPandas()
    fold_ids = scores.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert sorted(scores.doc_id) == sorted(table("documents").doc_id)
    assert (scores.held_out == (fold_ids == fold)).all()
    holdout = scores[scores.held_out].merge(table("labels"))
    baseline_error = min(holdout[label].mean(), 1 - holdout[label].mean())
    assert (holdout.predicted != holdout[label]).mean() < baseline_error / 2


def test_nearest_vectors_have_full_recall(spark, folder, table):
    vectors = table("embeddings")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    actual = (
        queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").toPandas()
    )
    assert actual.groupby("query_id").vec_id.agg(list).to_dict() == {
        ids[row]: ids[np.lexsort((ids, -dot_products[row]))[:20]].tolist()
        for row in np.flatnonzero(ids % 20 == 0)
    }


def test_page_texts_match_article_element_blocks(spark, folder, table):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", page_html.split("<article>")[1].split("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in table("pages").itertuples()
    }
    rows = queries.page_texts(spark, folder).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
