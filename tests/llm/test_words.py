import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanemart.llm.tasks import chunk_slices
from lanemart.llm.words import TokenizedTexts, shingle_hashes

TEXTS = st.lists(st.text("ab A\n\t.é 🙂", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokens_and_hashes_match_whitespace_split(texts):
    tokens = TokenizedTexts.between_spaces(pa.array(["sliced off", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    expected_flat = [token for text_tokens in expected for token in text_tokens]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert tokens.strings().to_pylist() == expected_flat
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(expected_flat, hashes)))
        == len(set(expected_flat))
        == len(set(hashes))
    )


def test_normalisation_lowercases_and_strips_punctuation():
    tokens = TokenizedTexts.normalised(pa.array(["“Été”—it’s 42, «ok»。", "", "X"]))
    assert tokens.strings().to_pylist() == ["été", "it", "s", "42", "ok", "x"]
    assert tokens.counts.tolist() == [5, 0, 1]


def test_shingles_respect_text_boundaries_and_short_texts_yield_one_shingle():
    hashes, offsets = shingle_hashes(
        TokenizedTexts.between_spaces(pa.array(["a b c d", "b c d", "a b", ""])), 3
    )
    assert offsets.tolist() == [0, 2, 3, 4, 5]
    assert hashes[1] == hashes[2]
    assert len(set(hashes.tolist())) == 4


def test_chunks_cover_all_rows_and_stay_bounded_for_empty_texts():
    texts = pa.array(["x" * 5_000, *[""] * 100])
    chunks = list(chunk_slices(texts, 2_048))
    assert [row for chunk in chunks for row in range(101)[chunk]] == list(range(101))
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 4
