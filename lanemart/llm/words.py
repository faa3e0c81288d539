"""Vectorised tokenisation, word hashing and shingling for a chunk of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanemart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array by splitting the UTF-8 bytes ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class TokenizedTexts:
    """The byte ranges of the words in ``data``, and the ``offsets`` of each text's words."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace, without normalisation."""
        data, text_offsets = utf8_bytes(texts)
        return cls._runs(data, ~is_space(data), text_offsets)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercase alphanumeric words."""
        data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
        in_word = (
            (data >= 0x80) | (data - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10)
        )
        # Treat U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F as non-ASCII punctuation.
        two_byte_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(data - np.uint8(0xE2) < 2)
        in_word[two_byte_starts[:, None] + np.arange(2)] = False
        in_word[
            three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
        ] = False
        return cls._runs(data, in_word, text_offsets)

    @classmethod
    def _runs(
        cls, data: np.ndarray, in_word: np.ndarray, text_offsets: np.ndarray
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data,
            in_word,
            starts,
            ends - starts + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as a flat Arrow string array."""
        return strings_from_offsets(
            self.data[self.in_word], sizes_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]

        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = long_word_ids[parent_indices(n_tail_blocks)]
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = uint64_view[self.starts[word_ids] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_ids] - byte_offsets, 8)
        ]
        tail_blocks = mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_ids] += reduce_rows(
            tail_blocks, sizes_to_offsets(n_tail_blocks)
        )
        return mix64(hashes)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive word hashes, indexed by start position."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return hashes


def shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, and the per-text offsets.

    A text with fewer words, including an empty text, is zero-padded to a single shingle.
    """
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.diff(padded_offsets) - width + 1
    return ngram_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ], sizes_to_offsets(counts)
