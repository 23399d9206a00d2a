"""Find runs of consecutive seeds shared by two text spans, vectorized over a batch of pairs."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cartlake.llm.arrays import (
    segment_indices,
    factorize,
    lengths_to_offsets,
    run_starts,
)
from cartlake.llm.words import combine_hashes

# Approximate number of seeds compared per chunk.
_LOT = 2**17


class PairSide(NamedTuple):
    """Pair ids, starts and hashes of the seeds on one side of each pair, sorted by (pair, start)."""

    pairs: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


class _SharedSeeds:
    """Seeds on one side that also occur on the other, with an integer code per (pair, hash)."""

    def __init__(self, side: PairSide, codes: np.ndarray, other_codes: np.ndarray):
        in_other = np.zeros(len(codes) + len(other_codes), bool)
        in_other[other_codes] = True
        shared_idx = np.flatnonzero(in_other[codes])
        self.pairs = side.pairs[shared_idx]
        self.starts = side.starts[shared_idx]
        self.codes = codes[shared_idx]
        self.places = (self.pairs << 32) + self.starts
        is_consecutive = np.diff(self.places, prepend=-2) == 1
        self.before = np.where(is_consecutive, np.roll(self.codes, 1), -1)
        self.in_a_row = _remaining_run_lengths(is_consecutive)
        self.repeats = _remaining_run_lengths(self.before == self.codes)


def find_shared_runs(
    text_side: PairSide,
    source_side: PairSide,
    min_span: int,
    reach: int,
    max_drift: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each run's pair id, start, source start and seed count, in chunks sorted by pair.

    A run is kept if the start positions of the shared seeds within ``reach`` of it, and within
    ``max_drift`` of its diagonal, span at least ``min_span`` words.
    """
    keys = [
        combine_hashes(side.pairs, side.hashes.view(np.uint64))
        for side in (text_side, source_side)
    ]
    codes = np.split(factorize(np.concatenate(keys))[0], [len(text_side.pairs)])
    text = _SharedSeeds(text_side, *codes)
    source = _SharedSeeds(source_side, *codes[::-1])
    source_keys = np.append(
        np.sort((source.codes << 32) + source.starts), np.iinfo(np.int64).max
    )

    def compute_run_lengths(text_idx: np.ndarray, source_idx: np.ndarray) -> np.ndarray:
        def is_mismatch(run: np.ndarray, step: np.ndarray) -> np.ndarray:
            return (
                text.codes[text_idx[run] + step] != source.codes[source_idx[run] + step]
            )

        return _first_passing_step(
            is_mismatch,
            np.minimum(text.in_a_row[text_idx], source.in_a_row[source_idx]),
        )

    def find_outermost_match(
        outer_idx: np.ndarray, inner_idx: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        direction = np.sign(inner_idx - outer_idx)

        def matches_near_diagonal(run: np.ndarray, step: np.ndarray) -> np.ndarray:
            text_idx = outer_idx[run] + direction[run] * step
            expected = (
                (text.codes[text_idx] << 32) + text.starts[text_idx] + diagonal[run]
            )
            return (
                source_keys[np.searchsorted(source_keys, expected - max_drift)]
                <= expected + max_drift
            )

        return text.starts[
            outer_idx
            + direction
            * _first_passing_step(matches_near_diagonal, np.abs(inner_idx - outer_idx))
        ]

    for text_idx, source_idx in _find_run_starts(text, source):
        lengths, diagonal = (
            compute_run_lengths(text_idx, source_idx),
            source.starts[source_idx] - text.starts[text_idx],
        )
        low = np.searchsorted(text.places, text.places[text_idx] - reach)
        high = np.searchsorted(text.places, text.places[text_idx] + lengths + reach)
        keep = (
            find_outermost_match(high - 1, text_idx + lengths - 1, diagonal)
            - find_outermost_match(low, text_idx, diagonal)
            >= min_span
        )
        yield text.pairs[text_idx[keep]], text.starts[text_idx[keep]], source.starts[
            source_idx[keep]
        ], lengths[keep]


def _find_run_starts(
    text: _SharedSeeds, source: _SharedSeeds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of text and source indices of seed matches that do not extend a previous match.

    If both sides repeat a single word, every offset matches. The best alignment then lines up
    either the starts or the ends of the repetitions, so only those two offsets are emitted.
    """
    source_keys = (source.codes << 32) + source.before + 1
    order = np.argsort(source_keys)
    source_keys = source_keys[order]
    text_keys = (text.codes << 32) + text.before + 1
    code_offsets = lengths_to_offsets(np.bincount(source.codes))
    group_starts = code_offsets[text.codes]
    skip_starts = np.searchsorted(source_keys, text_keys)
    skip_counts = (np.searchsorted(source_keys, text_keys, "right") - skip_starts) * (
        text.before >= 0
    )
    match_counts = code_offsets[text.codes + 1] - group_starts - skip_counts
    seed_idx = np.flatnonzero(match_counts)
    chunk_starts = np.flatnonzero(
        run_starts(lengths_to_offsets(match_counts[seed_idx])[:-1] // _LOT)
    )
    for start, end in pairwise([*chunk_starts, len(seed_idx)]):
        segment_ids, positions = segment_indices(match_counts[seed_idx[start:end]])
        text_idx = seed_idx[start + segment_ids]
        positions += group_starts[text_idx]
        source_idx = order[
            positions + skip_counts[text_idx] * (positions >= skip_starts[text_idx])
        ]
        is_repeat = (text.before[text_idx] == text.codes[text_idx]) | (
            source.before[source_idx] == text.codes[text_idx]
        )
        keep = ~is_repeat | (text.repeats[text_idx] == source.repeats[source_idx])
        yield text_idx[keep], source_idx[keep]


def _remaining_run_lengths(continues_run: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position to the end of its run, inclusive."""
    bounds = np.append(np.flatnonzero(~continues_run), len(continues_run))
    return bounds[1:].repeat(np.diff(bounds)) - np.arange(len(continues_run))


def _first_passing_step(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Return each search's first step below its limit satisfying ``predicate``, else the limit."""
    result = limits.copy()
    active = np.flatnonzero(limits)
    offset = 0
    while len(active):
        stride = max(1, min(2 * offset + 2, _LOT // len(active)))
        steps = np.minimum(np.arange(offset, offset + stride), limits[active, None] - 1)
        passed = predicate(active[:, None], steps)
        finished = passed.any(1)
        result[active[finished]] = offset + passed[finished].argmax(1)
        offset += stride
        active = active[~finished & (limits[active] > offset)]
    return result
