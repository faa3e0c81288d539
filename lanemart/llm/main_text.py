"""Main text extraction from web pages, by selecting the token span with the highest total score.

The method is maximum subsequence segmentation (Pasternack and Roth, 2009). A word's score is the
probability that a word of its class is content. A tag is penalised in proportion to the probability
that a tag of its class is not. Spark estimates those probabilities from labelled pages, and one
scan of each page then finds its best span. Boilerplate evident from the markup, such as menus,
adverts and comments, is filtered out first, so it is dropped even from the middle of an article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanemart.llm.markup import PROSE_TAGS
from lanemart.llm.page_features import TokenFeature, PageOutline
from lanemart.llm.tasks import (
    Columns,
    map_partitions,
    text_chunks,
    make_text_udf,
    sanitize_text,
)

# Penalty for a tag that is certainly not content, measured in content words.
_TAG_COST = 3.25
# Strength of each class's prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 20


@dataclass(frozen=True)
class TokenWeights:
    """The content token count and total token count for each token class."""

    counts: Mapping[TokenFeature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: TokenFeature) -> float:
        """Return the score of one token: always positive for a word, and negative for a tag."""
        prior = 0.99 if feature.in_core else 0.01
        if not (feature.in_core or feature.is_marked) and feature.name in PROSE_TAGS:
            prior = 0.1
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + prior * _PRIOR_TOKENS) / (
            total_count + _PRIOR_TOKENS
        )
        return probability if feature.is_word else _TAG_COST * (probability - 1)


def fit_token_weights(pages: DataFrame, *, label: str | None = None) -> TokenWeights:
    """Count tokens by class, inside and outside the main text, over all labelled ``pages``.

    Column ``label`` holds a page's main text, one block per line. If it is null or omitted, labels
    come from the page's article landmark, and pages without one are skipped. Pages with a landmark
    are counted a second time with it ignored, to learn the weights for pages that have none.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = Counter()
        for chunk in text_chunks(batches):
            for html, main_text in zip(
                chunk["text"].to_pylist(), chunk["label"].to_pylist()
            ):
                _update_token_counts(PageOutline(html), main_text, counts)
        rows = [
            (*feature, is_content, count)
            for (feature, is_content), count in counts.items()
        ]
        if rows:
            yield dict(zip((*TokenFeature._fields, "is_content", "tokens"), zip(*rows)))

    label_col = col(label) if label else lit(None)
    partial_counts = map_partitions(
        pages.select(
            sanitize_text("html").alias("text"), label_col.cast("string").alias("label")
        ),
        count_partition,
        "is_word boolean, name string, is_marked boolean, in_core boolean, is_content boolean, "
        "tokens long",
    )
    content_count = F.sum(col("tokens") * col("is_content").cast("int"))
    totals = (
        partial_counts.groupBy(*TokenFeature._fields)
        .agg(content_count, F.sum("tokens"))
        .collect()
    )
    return TokenWeights({TokenFeature(*row[:-2]): row[-2:] for row in totals})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, one block per line.

    Null, empty and boilerplate-only pages give an empty string. Malformed markup is parsed on a
    best-effort basis. Ties between spans go to the first. Duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text blocks in a page's highest-scoring token span."""
    outline = PageOutline(html)
    scores = (
        weights.weight(feature) * (token.words or 1)
        for token, feature in zip(outline.tokens, outline.features())
    )
    return "\n".join(
        token.text for token in outline.tokens[find_max_subarray(scores)] if token.words
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the largest sum; empty if no score is positive."""
    best_span, best_total = slice(0, 0), 0.0
    start, total = 0, 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total > best_total:
            best_span, best_total = slice(start, end), total
        elif total <= 0:
            start, total = end, 0.0
    return best_span


def _update_token_counts(
    outline: PageOutline, main_text: str | None, counts: Counter
) -> None:
    if main_text is not None:
        lines = {" ".join(line.split()) for line in main_text.splitlines()} - {""}
        matches = [
            index for index, token in enumerate(outline.tokens) if token.text in lines
        ]
        content_span = range(matches[0], matches[-1] + 1) if matches else ()
        labels = [index in content_span for index in range(len(outline.tokens))]
    elif outline.marked_core:
        labels = outline.within(outline.marked_core)
    else:
        return
    for use_landmarks in (True, False) if outline.marked_core else (False,):
        for token, feature, is_content in zip(
            outline.tokens, outline.features(use_landmarks), labels
        ):
            counts[feature, is_content] += token.words or 1
