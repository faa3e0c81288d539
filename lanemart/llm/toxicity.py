"""Compression-based toxicity classifier over sliding windows of words.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary (non-toxic) documents.
Every window of a text is compressed with both. A window is flagged if it compresses well with the
toxic dictionary and clearly worse with the ordinary one. Those two thresholds, and the logistic
regression that maps a document's window counts to a probability, are calibrated out of fold.

Toxic text is mostly ordinary text, so dictionaries of each class's most frequent strings would be
nearly identical. The toxic dictionary is therefore built from discriminative windows only. Windows
are narrow for the same reason: in a wide window, noise outweighs the bytes saved on a single slur.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
)

from lanemart.llm.arrays import (
    GOLDEN_GAMMA,
    sigmoid,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
)
from lanemart.llm.labels import labelled_sample
from lanemart.llm.tasks import Columns, map_chunks, make_text_udf, sanitize_text
from lanemart.llm.words import TokenizedTexts, shingle_hashes, utf8_bytes
from lanemart.scratch import materialize

_DICTIONARY_BYTES = 1 << 16
_FOLDS = 4
_CHUNK_BYTES = 2 << 20
# Zstandard stores very short inputs uncompressed. This suffix ensures every window is compressed.
_DICTIONARY_PADDING = "\x01" * 32
# A window is discriminative if it occurs in at least this many toxic documents, and at most this
# share of the documents containing it are ordinary.
_MIN_TOXIC_DOCUMENTS, _MAX_ORDINARY_SHARE = 3, 0.2
# Threshold grid searched during calibration, in bytes: the maximum excess over the length of a
# full match in the toxic dictionary, and the minimum saving relative to the ordinary dictionary.
_THRESHOLDS = [
    (excess, saving) for excess in (0, 1, 2, 4) for saving in (1, 2, 3, 4, 6)
]
_NUM_MINHASHES = 4
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary dictionaries, and their window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(
        self, texts: pa.Array, thresholds: list[tuple[int, int]]
    ) -> np.ndarray:
        """Compute log1p window-count features for each text and threshold pair.

        The three features count flagged windows, distinct flagged windows and all windows.
        """
        windows, codes, text_ids = _extract_windows(texts, self.window_words)
        toxic_lengths = compressed_lengths(windows, self.toxic)
        excess = toxic_lengths - _full_match_length()
        candidates = np.flatnonzero(excess <= max(limit for limit, _ in thresholds))
        saving = np.zeros(len(windows), np.int64)
        saving[candidates] = (
            compressed_lengths(windows.take(candidates), self.ordinary)
            - toxic_lengths[candidates]
        )

        has_saving = saving[codes] > 0
        pairs, occurrences = np.unique(
            text_ids[has_saving] << 32 | codes[has_saving], return_counts=True
        )
        pair_text_ids = pairs >> 32
        pair_codes = pairs & 0xFFFFFFFF
        counts = np.empty((len(texts), len(thresholds), 3))
        counts[:, :, 2] = np.bincount(text_ids, minlength=len(texts))[:, None]
        for i, (max_excess, min_saving) in enumerate(thresholds):
            is_flagged = (excess[pair_codes] <= max_excess) & (
                saving[pair_codes] >= min_saving
            )
            counts[:, i, 0] = np.bincount(
                pair_text_ids, occurrences * is_flagged, len(texts)
            )
            counts[:, i, 1] = np.bincount(pair_text_ids, is_flagged, len(texts))
        return np.log1p(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, calibrated ``thresholds`` and a logistic ``curve`` (intercept, three weights)."""

    dictionaries: CompressionDictionaries
    thresholds: tuple[int, int]
    curve: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = self.dictionaries.evidence(texts, [self.thresholds])[:, 0]
        return sigmoid(self.curve[0] + features @ self.curve[1:])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a model to the 0/1 ``label_col`` of ``labels``, using at most ``max_rows`` documents.

    Exact and near duplicates in the sample count once. With no labelled documents every score is
    0.5, and with only one class every score is biased towards that class.
    """
    sample = _drop_near_duplicates(labelled_sample(docs, labels, label_col, max_rows))
    sample = sample.withColumn("fold", pmod(F.hash("doc_id"), lit(_FOLDS)))
    window_counts = _WindowCounts.collect(sample, window_words)
    features, targets = _out_of_fold_features(
        sample, [window_counts.train(fold) for fold in range(_FOLDS)]
    )
    fits = [
        _fit_logistic_regression(features[:, i], targets)
        for i in range(len(_THRESHOLDS))
    ]
    best_index = int(np.argmin([loss for _, loss in fits]))
    return ToxicityModel(
        window_counts.train(), _THRESHOLDS[best_index], fits[best_index][0]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.3
) -> DataFrame:
    """Add the toxicity probability ``score`` and the ``predicted`` label (1 if toxic) to ``docs``.

    Each row is scored from its text alone, in one pass with no shuffle, so duplicate rows get the
    same score. A null or empty text is scored as a text with no windows.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.probabilities(texts)),
        "double",
        _CHUNK_BYTES,
    )
    scored = docs.withColumn("score", score_udf(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return each window's size in bytes when space-delimited, padded and compressed separately."""
    if not len(windows):
        return np.zeros(0, np.int64)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", windows, _DICTIONARY_PADDING, " ")
    )
    segments = np.column_stack([offsets[:-1], np.diff(offsets)]).astype(np.uint64)
    inputs = zstandard.BufferWithSegments(data, segments.tobytes())
    frames = _build_compressor(dictionary).multi_compress_to_buffer(inputs)
    return np.fromiter(map(len, frames), np.int64, len(windows))


@lru_cache(maxsize=2 * _FOLDS + 2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad so that all match offsets are similar in size, and cost the same in any dictionary.
    content = content.rjust(_DICTIONARY_BYTES - 256, b"\0") + bytes(_DICTIONARY_BYTES)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@lru_cache(maxsize=1)
def _full_match_length() -> int:
    """Return the compressed length of a window that has a full match in the dictionary."""
    return int(
        compressed_lengths(pa.array(["window"]), b" one window among others ")[0]
    )


def _extract_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct ``width``-word windows, and each occurrence's window index and text index."""
    words = TokenizedTexts.normalised(texts)
    tokens = words.strings()
    counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    windows = pc.binary_join_element_wise(
        *(tokens.take(starts + i) for i in range(width)), " "
    )
    encoded = windows.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), parent_indices(counts)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Within each label, keep one text per id and drop ids sharing a MinHash with a smaller id.

    Otherwise every rare word in a heavily duplicated toxic document would look toxic.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_hashes(TokenizedTexts.normalised(texts), 5)
        salts = np.arange(_NUM_MINHASHES, dtype=np.uint64) * GOLDEN_GAMMA
        minhashes = [
            reduce_rows(mix64(shingles + salt), offsets, np.minimum) for salt in salts
        ]
        return pa.array(
            list(np.column_stack(minhashes).view(np.int64)), pa.list_(pa.int64())
        )

    minhash_udf = make_text_udf(sample.sparkSession, compute_minhashes, "array<long>")
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = materialize(sample.withColumn("marks", minhash_udf("text")))
    doc_hashes = sample.select("doc_id", "label", explode("marks").alias("mark"))
    bucket_min_ids = doc_hashes.groupBy("mark", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(col("count") == _NUM_MINHASHES)
    )
    return sample.join(broadcast(canonical_ids), "doc_id", "left_semi").drop("marks")


@dataclass(frozen=True)
class _WindowCounts:
    """Candidate dictionary ``windows`` and their document frequencies by label and fold."""

    windows: list[str]
    documents: np.ndarray
    window_words: int

    @classmethod
    def collect(cls, sample: DataFrame, window_words: int) -> Self:
        count_cols = [
            f"{label}_{fold}"
            for label in ("ordinary", "toxic")
            for fold in range(_FOLDS)
        ]

        def count_documents(chunk: pa.RecordBatch) -> Columns:
            windows, codes, text_ids = _extract_windows(chunk["text"], window_words)
            pairs = pc.unique(pa.array(text_ids << 32 | codes)).to_numpy()
            group_ids = (chunk["label"].to_numpy() * _FOLDS + chunk["fold"].to_numpy())[
                pairs >> 32
            ]
            flat_indices = group_ids * len(windows) + (pairs & 0xFFFFFFFF)
            counts = np.bincount(flat_indices, minlength=len(count_cols) * len(windows))
            return {
                "window": windows,
                **dict(zip(count_cols, np.split(counts, len(count_cols)))),
            }

        schema = ", ".join(["window string", *(f"{name} long" for name in count_cols)])
        doc_freqs = map_chunks(sample, count_documents, schema, _CHUNK_BYTES)
        doc_freqs = doc_freqs.groupBy("window").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        ordinary_freq, toxic_freq = (
            expr("+".join(cols)) for cols in (count_cols[:_FOLDS], count_cols[_FOLDS:])
        )
        # Longer tokens are not real words, and would displace many dictionary entries.
        doc_freqs = materialize(
            doc_freqs.filter(octet_length("window") <= 64 * window_words)
        )

        # Filter loosely: a window may qualify with one fold held out but not on the full sample.
        is_likely_toxic = (toxic_freq >= _MIN_TOXIC_DOCUMENTS) & (
            toxic_freq > ordinary_freq
        )
        max_windows = _DICTIONARY_BYTES // 4
        candidates = (
            doc_freqs.filter(is_likely_toxic)
            .orderBy(desc(toxic_freq), "window")
            .limit(max_windows)
        ).union(
            doc_freqs.filter(~is_likely_toxic)
            .orderBy(desc(ordinary_freq), "window")
            .limit(max_windows)
        )
        table = candidates.toArrow().sort_by("window")
        counts = np.array([table[name].to_numpy() for name in count_cols]).reshape(
            2, _FOLDS, len(table)
        )
        return cls(table["window"].to_pylist(), counts, window_words)

    def train(self, held_out_fold: int | None = None) -> CompressionDictionaries:
        """Build both dictionaries from all folds, excluding ``held_out_fold`` if given."""
        ordinary_freq, toxic_freq = self.documents[
            :, np.arange(_FOLDS) != held_out_fold
        ].sum(axis=1)
        is_discriminative = ordinary_freq <= _MAX_ORDINARY_SHARE * (
            ordinary_freq + toxic_freq
        )
        # In a large sample, many rare windows occur in a few toxic documents by chance.
        min_freq = max(_MIN_TOXIC_DOCUMENTS, np.sqrt(toxic_freq.max(initial=0)) / 5)
        return CompressionDictionaries(
            self._content(toxic_freq * (is_discriminative & (toxic_freq >= min_freq))),
            self._content(ordinary_freq * ~is_discriminative),
            self.window_words,
        )

    def _content(self, scores: np.ndarray) -> bytes:
        ranked_indices = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        content = " ".join(["", *(self.windows[i] for i in ranked_indices), ""])
        return content.encode()[: _DICTIONARY_BYTES - 256]


def _out_of_fold_features(
    sample: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's features and label, using dictionaries trained without its fold."""

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        features = np.empty((len(chunk), len(_THRESHOLDS), 3))
        for fold, dictionaries in enumerate(fold_dictionaries):
            fold_mask = chunk["fold"].to_numpy() == fold
            features[fold_mask] = dictionaries.evidence(
                chunk["text"].filter(fold_mask), _THRESHOLDS
            )
        offsets = sizes_to_offsets(np.full(len(chunk), features[0].size))
        feature_lists = pa.ListArray.from_arrays(offsets, features.ravel())
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "evidence": feature_lists,
        }

    schema = "doc_id long, label int, evidence array<double>"
    table = (
        map_chunks(sample, extract_features, schema, _CHUNK_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["evidence"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(_THRESHOLDS), 3), table["label"].to_numpy()


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression by damped Newton steps; return weights and loss."""
    inputs = np.column_stack([np.ones(len(targets)), features])

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - _L2_PENALTY * weights
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - loss(weights) < 1e-9:
            return weights, previous_loss
