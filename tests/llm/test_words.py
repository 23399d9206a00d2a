"""The NumPy kernels match pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.arrays import (
    Lockstep,
    from_blobs,
    lengths_to_offsets,
    segment_sums,
    to_blobs,
)
from cartlake.llm.runtime import slice_by_bytes
from cartlake.llm.words import TokenizedTexts, alphanumeric

TEXTS = st.lists(
    st.none() | st.text("aAbz9@[`{é漢\0\x1f  \t\n\x0b.", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(texts, pa.string())
    words_by_pattern = {
        rb"[^\x20\x09-\x0D]+": TokenizedTexts(array, lower=True),
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+": TokenizedTexts(
            array, lower=True, word_bytes=alphanumeric
        ),
    }
    for pattern, words in words_by_pattern.items():
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        actual = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts, words.ends)
        ]
        assert words.counts.tolist() == list(map(len, expected))
        assert actual == [word for doc_words in expected for word in doc_words]


@given(
    st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=40), st.integers(1, 4)
)
@settings(deadline=None)
def test_hashes_are_equal_iff_phrases_are_equal(tokens, length):
    tokens = tokens * 2
    starts = np.arange(max(len(tokens) - length + 1, 0))
    hashes = (
        TokenizedTexts(pa.array([" ".join(tokens)]))
        .phrase_hashes(starts, length)
        .tolist()
    )
    phrases = [tuple(tokens[start : start + length]) for start in starts]
    assert len(set(hashes)) == len(set(phrases)) == len(set(zip(hashes, phrases)))


def test_removing_spans_preserves_case_and_line_breaks():
    words = TokenizedTexts(
        pa.array(["skip", "  One two,  three\nFour five "]), lower=True
    )
    assert words.without(1, []) == b"  One two,  three\nFour five "
    assert words.without(1, [(1, 2)]) == b"  One three\nFour five "
    assert words.without(1, [(2, 3), (1, 2)]) == b"  One\nFour five "
    assert words.without(1, [(0, 1), (3, 5)]) == b"two,  three"
    assert words.without(1, [(0, 5)]) == b""


@given(st.lists(st.integers(0, 5), max_size=8), st.booleans())
@settings(deadline=None)
def test_sequences_round_trip_through_blobs_and_advance_in_lockstep(lengths, backward):
    offsets = lengths_to_offsets(lengths)
    values = np.arange(offsets[-1])
    unpacked, unpacked_offsets = from_blobs(to_blobs(values, offsets), values.dtype)
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
    assert segment_sums(np.ones(len(values), bool), offsets).tolist() == lengths

    lockstep = Lockstep.of(offsets, backward)
    assert sorted(lockstep.order) == values.tolist()
    for prev_step, step in zip(lockstep.steps, lockstep.steps[1:]):
        indices = lockstep.order[step]
        assert (
            indices - lockstep.order[prev_step][: len(indices)]
            == (-1 if backward else 1)
        ).all()


def test_slice_by_bytes_covers_all_values_without_splitting_any():
    values = pa.array(["abcd", None, "abcdefghijkl", "a", "b"])
    assert list(slice_by_bytes(values, 5)) == [slice(0, 3), slice(3, 5)]
