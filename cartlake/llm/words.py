"""Vectorized word tokenization and hashing on the UTF-8 bytes of a batch of texts.

No Python object is allocated per word. Words, lines and n-grams are compared by 64-bit hashes that
depend only on their bytes.
"""

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import segment_indices, lengths_to_offsets, segment_sums

type Span = tuple[int, int]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64))
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer. Distinct inputs never collide."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a composite hash for each (group ID, hash) pair."""
    return hashes + group_ids.astype(np.uint64) * _GOLDEN_GAMMA


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating ASCII whitespace as the delimiter."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating non-alphanumeric ASCII characters as delimiters."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


class RangeHashes:
    """Polynomial rolling hashes of ranges of 64-bit values, in constant time per range."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(np.full(len(values), _GOLDEN_GAMMA_INVERSE))

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + length] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. Null texts count as empty.

    Attributes:
        data: The bytes of all texts, each followed by a newline; ASCII-lowercased if ``lower``.
        bounds: The start offset of each text in ``data``, followed by the end offset of the last.
        starts, ends: The byte offsets of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        lower: bool = False,
        word_bytes: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.bounds = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        self._original = np.frombuffer(lines.buffers()[2], np.uint8, self.bounds[-1])
        self._padded = np.concatenate(
            (self._original, np.zeros(_CHUNK_BYTES, np.uint8))
        )
        self.data = self._padded[:-_CHUNK_BYTES]
        if lower:
            self.data += between(self.data, "A", "Z") * np.uint8(0x20)
        word_bounds = np.flatnonzero(np.diff(word_bytes(self.data), prepend=False))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.byte_hashes(self.starts, self.ends)

    def hashes_of(self, text_id: int) -> np.ndarray:
        return self.hashes[self.offsets[text_id] : self.offsets[text_id + 1]]

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word."""
        return self.byte_hashes(
            self.starts, np.minimum(self.ends, self.starts + prefix_length)
        )

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges of ``data``, reading eight bytes at a time."""
        lengths = ends - starts
        hashes = mix64(
            self._chunks(starts, lengths) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
        )
        long_ranges = np.flatnonzero(lengths > _CHUNK_BYTES)
        tail_chunk_counts = (lengths[long_ranges] - 1) // _CHUNK_BYTES
        rows, chunk_indices = segment_indices(tail_chunk_counts)
        offsets = _CHUNK_BYTES * (chunk_indices + 1)
        chunks = self._chunks(
            starts[long_ranges][rows] + offsets, lengths[long_ranges][rows] - offsets
        )
        chunk_hashes = mix64(combine_hashes(offsets, mix64(chunks))).view(np.int64)
        tail_sums = segment_sums(
            chunk_hashes, lengths_to_offsets(tail_chunk_counts)
        ).view(np.uint64)
        hashes[long_ranges] = mix64(hashes[long_ranges] + tail_sums)
        return hashes

    def phrase_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the ``length``-word n-gram at each index in ``starts``, in constant time each."""
        return self._phrases.of(starts, length)

    def window_hashes(self, length: int) -> np.ndarray:
        """Return ``phrase_hashes`` at every word, even across texts. Intended for short n-grams."""
        n_windows = max(0, len(self) + 1 - length)
        sums = np.zeros(n_windows, np.uint64)
        for offset in reversed(range(length)):
            sums *= _GOLDEN_GAMMA
            sums += self.hashes[offset : offset + n_windows]
        return mix64(sums)

    def excerpt(self, text_id: int, start: int, end: int) -> bytes:
        """Return a text's original bytes from word ``start`` up to, but excluding, word ``end``."""
        offset = self.offsets[text_id]
        byte_start = self.starts[offset + start] if start else self.bounds[text_id]
        byte_end = (
            self.starts[offset + end]
            if end < self.counts[text_id]
            else self.bounds[text_id + 1] - 1
        )
        return self._original[byte_start:byte_end].tobytes()

    def without(self, text_id: int, spans: Iterable[Span]) -> bytes:
        """Return a text with the given word spans removed, without merging separate lines."""
        fragments, position = [], 0
        for start, end in merge_spans(spans):
            if start > position:
                fragment = self.excerpt(text_id, position, start)
                ends_line = b"\n" in self.excerpt(text_id, end - 1, end)
                fragments.append(fragment.rstrip() + b"\n" if ends_line else fragment)
            position = end
        if position and position == self.counts[text_id]:
            return b"".join(fragments).rstrip()
        return b"".join(
            [*fragments, self.excerpt(text_id, position, self.counts[text_id])]
        )

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self.data) + 1, "<u8", self._padded, strides=(1,)
        )
        return unaligned_view[starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]

    @cached_property
    def _phrases(self) -> RangeHashes:
        return RangeHashes(self.hashes)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
