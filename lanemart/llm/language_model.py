"""Document scoring with prediction by partial matching (PPM) and a unigram baseline.

PPM predicts each byte from the longest preceding context seen in training. If the byte never
followed that context, it applies an escape probability and backs off to the next shorter context,
excluding the bytes that the longer one ruled out. Escapes are estimated by Moffat's method C. The
model is pretrained: Spark builds its trie as a table from all training text, without pruning.

A trie path is encoded as an integer: a leading 1 bit, then its bytes. Two bytes that UTF-8 never
uses serve as start padding and end-of-text marker, so the probabilities of all texts sum to one.

Scores have one row per ``document`` key. Use `lanemart.llm.tasks.join_document_results` to join
them back to every document row, including duplicate rows and rows with a null id.
"""

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from lanemart.llm.arrays import sizes_to_offsets, concat_ranges
from lanemart.llm.frequencies import KeyExtractor, count_keys, sum_over_keys
from lanemart.llm.words import TokenizedTexts, utf8_bytes
from lanemart.operators.joins import salted_join
from lanemart.scratch import materialize

BEFORE_TEXT, END_OF_TEXT = 0xFF, 0xFE
# Every byte can be predicted except the BEFORE_TEXT padding.
ALPHABET_SIZE = 255
_MAX_CONTEXT_ORDER = 6
_MAX_BROADCAST_BYTES = 24 << 20


@dataclass(frozen=True)
class ContextTrie:
    """A PPM trie. ``nodes`` has one row per training ``path`` of up to ``order`` + 1 bytes.

    ``count`` is how often the path's last byte followed its prefix. As a context, a path was
    followed ``total`` times by ``distinct`` different bytes, which account for ``excluded`` of the
    next shorter context's total.
    """

    nodes: DataFrame
    order: int


def train_ppm(docs: DataFrame, *, order: int = 4) -> ContextTrie:
    """Build the trie of all contexts of up to ``order`` bytes. Duplicate rows are all counted."""
    if not 0 <= order <= _MAX_CONTEXT_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_CONTEXT_ORDER}")
    suffixes = (
        struct(_path_suffix(col("key"), size).alias("path"), lit(size).alias("size"))
        for size in range(1, order + 2)
    )
    paths = materialize(
        count_keys(docs, _byte_path_extractor(order))
        .select(inline(array(*suffixes)), "count")
        .groupBy("path", "size")
        .agg(F.sum("count").alias("count"))
    )
    # At most 256 paths share a suffix or a context, so neither shuffle has a hot key.
    suffix_counts = paths.select(
        col("path").alias("ending"), col("count").alias("ending_count")
    )
    contexts = (
        paths.withColumn("ending", _path_suffix(col("path"), col("size") - 1))
        .join(suffix_counts, "ending", "left")
        .groupBy(shiftright("path", 8).alias("path"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("distinct"),
            F.sum("ending_count").alias("excluded"),
        )
    )
    return ContextTrie(
        materialize(paths.drop("size").join(contexts, "path", "full")), order
    )


def ppm_scores(
    docs: DataFrame,
    trie: ContextTrie,
    *,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each ``document``'s ``score`` (log10 probability of its text) and ``bits_per_byte``.

    The end-of-text marker counts as a byte, so a null or empty text is scored on that marker alone.
    An empty trie gives every byte the same probability. ``max_broadcast_bytes`` affects only
    performance, not the result.
    """
    max_order_nodes = trie.nodes.filter(col("path") >= 1 << 8 * (trie.order + 1))
    contexts = trie.nodes.selectExpr("path AS context", "total + distinct AS mass")
    seen = max_order_nodes.selectExpr(
        "path AS key", "count", "shiftright(path, 8) AS context"
    )
    seen = seen.join(contexts, "context").selectExpr(
        "key", "count", "log10(count / mass) AS score"
    )
    sums = sum_over_keys(
        docs,
        _byte_path_extractor(trie.order),
        materialize(seen).withColumn("bytes", lit(1)),
        lambda unseen: _score_with_backoff(unseen, trie).withColumn("bytes", lit(1)),
        max_broadcast_bytes,
    )
    bits_per_byte = -col("score") / log10(2) / col("bytes")
    return sums.select("document", "score", bits_per_byte.alias("bits_per_byte"))


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    *,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each ``document``'s ``base_score`` under an add-one unigram model of ``train_docs``.

    Texts are ASCII-lowercased and split on ASCII whitespace, and one end token is appended.
    The other output columns are ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``. Without training documents the vocabulary is empty and every score is 0.
    """
    extractor = KeyExtractor(_tokenize_lowercase, "string")
    counts = materialize(count_keys(train_docs, extractor))
    n_end_tokens = train_docs.count()
    n_words, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)
    denominator = train_tokens + vocab_size + 1

    def add_value_columns(keys: DataFrame, count: Column) -> DataFrame:
        is_known = (count > 0).cast("int")
        return keys.withColumns(
            {"words": lit(1), "known": is_known, "log": F.log10(count + 1)}
        )

    sums = sum_over_keys(
        docs,
        extractor,
        add_value_columns(counts, col("count")),
        lambda unseen: add_value_columns(unseen, lit(0)),
        max_broadcast_bytes,
    )
    n_tokens = col("words").cast("long") + 1
    return sums.select(
        "document",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log") + log10(n_end_tokens + 1) - n_tokens * log10(denominator)).alias(
            "base_score"
        ),
    )


def _score_with_backoff(keys: DataFrame, trie: ContextTrie) -> DataFrame:
    """Compute the ``score`` of each ``key``'s last byte, backing off from the longest context."""
    orders = range(trie.order + 1)
    key = col("key")
    node_paths = {
        f"context_{order}": _path_suffix(shiftright(key, 8), order) for order in orders
    }
    node_paths |= {f"symbol_{order}": _path_suffix(key, order + 1) for order in orders}
    lookups = keys.select(
        "key", posexplode(array(*node_paths.values())).alias("visit", "path")
    )

    def get_node_stat(stat: str, node: str) -> Column:
        value = when(col("visit") == list(node_paths).index(node), col(stat))
        return coalesce(F.max(value), lit(0))

    # Fall back to a uniform distribution over the bytes never seen in training.
    probability = 1 / (ALPHABET_SIZE - get_node_stat("distinct", "context_0"))
    for order in orders:
        count = get_node_stat("count", f"symbol_{order}")
        escapes = get_node_stat("distinct", f"context_{order}")
        excluded = (
            get_node_stat("excluded", f"context_{order + 1}")
            if order < trie.order
            else 0
        )
        denominator = get_node_stat("total", f"context_{order}") - excluded + escapes
        backoff_probability = probability * when(
            escapes > 0, escapes / denominator
        ).otherwise(1)
        probability = when(count > 0, count / denominator).otherwise(
            backoff_probability
        )
    # Salt the join: every key looks up the root and the short contexts, making them hot keys.
    node_stats = salted_join(lookups, trie.nodes, ["path"], "left")
    return node_stats.groupBy("key").agg(F.log10(probability).alias("score"))


def _path_suffix(path: Column, size: Column | int) -> Column:
    """Return the last ``size`` bytes of ``path``, encoded as a path."""
    marker = call_function("shiftleft", lit(1).cast("long"), lit(8) * size)
    return path.bitwiseAND(marker - 1).bitwiseOR(marker)


def _byte_path_extractor(order: int) -> KeyExtractor:
    return KeyExtractor(partial(_extract_byte_paths, order=order), "long")


def _extract_byte_paths(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Encode each byte and end-of-text marker, together with its context, as a trie path."""
    data, offsets = utf8_bytes(texts)
    separator = np.array([END_OF_TEXT, *[BEFORE_TEXT] * order], np.uint8)
    padded = np.insert(
        data, np.repeat(offsets[1:], order + 1), np.tile(separator, len(texts))
    )
    padded = np.concatenate([np.full(7, BEFORE_TEXT, np.uint8), padded])
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))

    is_predicted = np.ones(len(windows), bool)
    padding_starts = offsets[1:] + np.arange(len(texts)) * (order + 1) + 1
    is_predicted[concat_ranges(padding_starts, np.full(len(texts), order))] = False
    paths = windows.astype(np.int64)[is_predicted]
    marker = 1 << 8 * (order + 1)
    paths &= marker - 1
    paths |= marker
    return pa.array(paths), sizes_to_offsets(np.diff(offsets) + 1)


def _tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    return words.strings(), words.offsets
