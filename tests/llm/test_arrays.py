"""Tests for sort-based hash factorization and reading packed arrays from Arrow buffers."""

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.arrays import from_blobs, factorize, to_blobs

# Many of these hashes differ only in their low-order bits.
HASHES = st.builds(
    lambda high, low: (high << 62) + low, st.integers(-2, 1), st.integers(0, 5)
)


@given(st.lists(HASHES))
@settings(deadline=None)
def test_factorize_assigns_codes_in_first_occurrence_order(values):
    hashes = np.array(values, np.int64)
    codes, first_indices = factorize(hashes)
    assert codes.tolist() == pd.factorize(hashes)[0].tolist()
    assert first_indices.tolist() == [
        values.index(value) for value in dict.fromkeys(values)
    ]


def test_from_blobs_reads_sliced_and_chunked_arrays():
    blobs = to_blobs(np.arange(6), np.array([0, 1, 1, 4, 6]))
    cases = [
        (blobs[1:3], [1, 2, 3], [0, 0, 3]),
        (blobs[1:2], [], [0, 0]),
        (pa.chunked_array([blobs[3:], blobs[:1]]), [4, 5, 0], [0, 2, 3]),
        (pa.chunked_array([], pa.binary()), [], [0]),
    ]
    for array, *expected in cases:
        assert [actual.tolist() for actual in from_blobs(array, np.int64)] == expected
