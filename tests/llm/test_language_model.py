from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from lanemart.llm.language_model import (
    ALPHABET_SIZE,
    BEFORE_TEXT,
    END_OF_TEXT,
    ppm_scores,
    train_ppm,
    unigram_scores,
)
from lanemart.llm.tasks import join_document_results
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

TRAINING_ROWS = [(doc_id, generate_prose(doc_id, 60)) for doc_id in range(30)] + [
    (30, None),
    (0, generate_prose(0, 60)),
]
SCORING_ROWS = [
    *TRAINING_ROWS[:5],
    (40, generate_prose(40, 60)),
    (41, "\0Quartz ÄÖ BA ba"),
    *EDGE_CASE_ROWS,
]


class ReferencePpm:
    """Byte-level reference implementation of PPM (escape method C) with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.probability = cache(self._probability)
        for text in texts:
            for context, symbol in self._steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def score(self, text):
        return sum(log10(self.probability(*step)) for step in self._steps(text))

    def _steps(self, text):
        data = (
            bytes([BEFORE_TEXT] * self.order)
            + (text or "").encode()
            + bytes([END_OF_TEXT])
        )
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def _probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                denominator = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (ALPHABET_SIZE - len(excluded))


@pytest.mark.parametrize("context", [b" ba", b"zza", b"zzz"])
def test_reference_probabilities_sum_to_one(context):
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], 3)
    assert sum(
        reference.probability(context, symbol) for symbol in range(ALPHABET_SIZE)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, max_broadcast_bytes", [(4, 1 << 24), (2, 3_000), (0, 0)]
)
def test_ppm_scores_match_reference_across_broadcast_limits(
    spark, order, max_broadcast_bytes
):
    trie = train_ppm(documents(spark, TRAINING_ROWS, "key", "count"), order=order)
    docs_df = documents(spark, SCORING_ROWS, "score", "document")
    scores_df = ppm_scores(docs_df, trie, max_broadcast_bytes=max_broadcast_bytes)
    rows = join_document_results(docs_df, scores_df).collect()
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], order)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(SCORING_ROWS)
    for row in rows:
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)
        num_symbols = len((row.text or "").encode()) + 1
        assert row.bits_per_byte == pytest.approx(-row.score / log10(2) / num_symbols)
        assert row.document == "own"


def test_unigram_scores_match_reference_counts(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    docs_df = documents(spark, SCORING_ROWS, "n_tokens")
    training_df = documents(spark, TRAINING_ROWS)
    scores_df = unigram_scores(docs_df, training_df, max_broadcast_bytes=1_000)
    rows = join_document_results(docs_df, scores_df).collect()
    assert len(rows) == len(SCORING_ROWS)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / denominator) for n in token_counts), rel=1e-9
        )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ab c")])
    trie = train_ppm(empty_df)
    assert ppm_scores(docs_df, trie).first().score == pytest.approx(
        -5 * log10(ALPHABET_SIZE)
    )
    assert unigram_scores(docs_df, empty_df).first()[1:] == (3, 0, 0, 0.0)
    assert ppm_scores(empty_df, trie).collect() == []
