"""The batched search for shared runs matches a brute-force search of each pair."""

from itertools import count, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import runs
from cartlake.llm.words import TokenizedTexts, mix64

SPAN, REACH, DRIFT = 6, 8, 2
STEPS = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 4]), st.integers(1, 4)), max_size=25
)


def stretch(steps):
    starts = np.cumsum([step for step, _ in steps], dtype=int) - 1
    return dict(zip(starts.tolist(), (seed for _, seed in steps)))


def side(stretches):
    rows = [
        (pair_id, *seed)
        for pair_id, segment in enumerate(stretches)
        for seed in segment.items()
    ]
    pair_ids, starts, seeds = np.array(rows, np.int64).reshape(-1, 3).T
    return runs.PairSide(pair_ids, starts, mix64(seeds.astype(np.uint64)))


def repeats(seeds, start):
    return next(step for step in count() if seeds.get(start + step) != seeds[start])


def find_reference_runs(target, source):
    matches = [(i, j) for i, j in product(target, source) if target[i] == source[j]]
    for i, j in matches:
        if (i - 1, j - 1) in matches:
            continue
        within_repeats = target[i] in (target.get(i - 1), source.get(j - 1))
        if within_repeats and repeats(target, i) != repeats(source, j):
            continue
        length = next(step for step in count() if (i + step, j + step) not in matches)
        nearby_starts = [
            start
            for start, source_start in matches
            if -REACH <= start - i < length + REACH
            and abs(source_start - start - j + i) <= DRIFT
        ]
        if max(nearby_starts) - min(nearby_starts) >= SPAN:
            yield i, j, length


@given(
    st.lists(st.tuples(STEPS, STEPS), min_size=1, max_size=4),
    st.sampled_from([5, 2**17]),
)
@settings(deadline=None, max_examples=200)
def test_batched_runs_match_per_pair_reference(step_pairs, chunk_size):
    pairs = [(stretch(target), stretch(source)) for target, source in step_pairs]
    with patch.object(runs, "_LOT", chunk_size):
        chunks = list(
            runs.find_shared_runs(*map(side, zip(*pairs)), SPAN, REACH, DRIFT)
        )
    actual = [run for columns in chunks for run in zip(*columns)]
    expected = [
        (pair_id, *run)
        for pair_id, pair in enumerate(pairs)
        for run in find_reference_runs(*pair)
    ]
    assert sorted(actual) == expected
    assert [run[0] for run in actual] == [run[0] for run in expected]


@given(st.lists(st.text("ab ", max_size=20), min_size=1, max_size=3), st.integers(1, 7))
@settings(deadline=None)
def test_window_hashes_match_phrase_hashes(texts, length):
    words = TokenizedTexts(pa.array(texts))
    starts = np.arange(len(words) + 1 - length)
    assert (
        words.window_hashes(length).tolist()
        == words.phrase_hashes(starts, length).tolist()
    )
