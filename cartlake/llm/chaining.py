"""Collinear chaining and alignment of exact matches between two word sequences.

Chaining with a sum-of-gaps cost follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple
genome comparison" (2005). Gaps are aligned with Myers's bit-vector algorithm, and chain ends are
extended with Ukkonen's furthest-reaching diagonals.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from operator import add
from typing import NamedTuple

import numpy as np

# A sequence of word hashes.
type Text = Sequence[int]
# How far an alignment extends past a match: (text words, source words, edits).
type Extension = tuple[int, int, int]
# Callback for each wavefront. Receives the furthest text offset per diagonal, lowest one first.
type Watcher = Callable[[Sequence[int]], None]

# Penalty for each word a chain skips in either text. A matched word scores 1.
GAP_COST = 0.2

# Extending past the outermost matches costs _EDIT_COST per edit, and stops once the score falls
# _X_DROP below the best so far.
_EDIT_COST = 3
_X_DROP = 12
# A gap stays in the passage if its edit distance is within this limit or fraction of its length.
_GAP_EDIT_LIMIT = 5
_GAP_EDIT_RATIO = 0.4
# Number of diagonals at which NumPy becomes faster than a Python loop.
_WIDE_WAVEFRONT_THRESHOLD = 40
# Words to check past an end. This is usually enough to rule out an extension.
_LOOK_AHEAD = 24
# Maximum number of cached extensions, and of scanned lengths tracked per prefix.
_CACHE_SIZE = 2**16
_CACHE_BUCKET_SIZE = 128


class Match(NamedTuple):
    """An exact ``length``-word match at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned word ranges that differ by ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, pos: int, entry: tuple[float, int]) -> None:
        nodes, pos = self._best, pos + 1
        while pos < len(nodes) and nodes[pos] < entry:
            nodes[pos] = entry
            pos += pos & -pos

    def best_before(self, pos: int) -> tuple[float, int]:
        nodes, best = self._best, self._best[0]
        while pos:
            if nodes[pos] > best:
                best = nodes[pos]
            pos &= pos - 1
        return best


def collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition the matches into chains that advance in both texts, highest score first.

    Sweeps along the text and inserts each match into the tree once its end has been passed, keyed
    by its end position in the source. The gap cost separates into one term per match, so a single
    prefix query finds the best predecessor. Runs in O(n log n) overall.
    """
    matches = sorted(matches)
    if len(matches) == 1:
        return [matches]
    ends = [start + length for start, _, length in matches]
    source_ends = [source_start + length for _, source_start, length in matches]
    sorted_source_ends = sorted(source_ends)
    tree = PrefixMaxTree(len(matches))
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                ends[index] + source_ends[index]
            )
            tree.offer(
                bisect_left(sorted_source_ends, source_ends[index]),
                (adjusted_score, index),
            )
        adjusted_score, index = tree.best_before(
            bisect_right(sorted_source_ends, source_start)
        )
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


class ExtensionCache:
    """A cache of extensions, keyed by a 64-bit hash of the words scanned to compute them.

    Two texts with a repeated phrase match at every pair of its occurrences, but the words after
    each match are mostly the same. Caching makes the work scale with occurrences instead of pairs.
    """

    def __init__(self):
        self._lengths, self._found = defaultdict(list), {}

    def across_edits(self, text: Text, source: Text, give_up: int) -> Extension:
        text_arr = np.asarray(text)
        source_arr = np.asarray(source)
        min_len = min(len(text), len(source))

        def hash_prefixes(text_len: int, source_len: int) -> int:
            return hash(
                (
                    give_up,
                    text_arr[:text_len].tobytes(),
                    source_arr[:source_len].tobytes(),
                )
            )

        prefix_hash = hash_prefixes(_LOOK_AHEAD, _LOOK_AHEAD)
        for limit in (min_len, None):
            for scanned in self._lengths.get((prefix_hash, limit), ()):
                if best := self._found.get((hash_prefixes(*scanned), scanned, limit)):
                    return best
        wavefronts = deque(maxlen=1)
        best, dropped_off = _extend_with_edits(text, source, give_up, wavefronts.append)
        if len(self._found) >= _CACHE_SIZE:
            self._lengths, self._found = defaultdict(list), {}
        # Without an X-drop, the shorter input's length ended the search, so it is part of the key.
        scanned = _scanned_lengths(wavefronts[0])
        limit = None if dropped_off else min_len
        self._found[hash_prefixes(*scanned), scanned, limit] = best
        if scanned not in (bucket := self._lengths[prefix_hash, limit]):
            bucket[:] = [scanned, *bucket][:_CACHE_BUCKET_SIZE]
        return best


def align(
    chain: Sequence[Match],
    text: Text,
    source: Text,
    min_words: int,
    min_identity: float,
    cache: ExtensionCache | None = None,
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet ``min_words`` and ``min_identity``.

    Gaps are aligned word by word and both ends are extended. If a gap contains unrelated words or
    the overall identity is too low, the chain is split at the gap with the most edits.
    """
    gaps = [
        _gap_edits(
            text[start + length : right[0]], source[source_start + length : right[1]]
        )
        for (start, source_start, length), right in pairwise(chain)
    ]
    extend = partial(_extension, known=cache) if cache else _extension
    left_exts, right_exts = {}, {}
    stack = [(0, len(chain) - 1)] if chain else []
    while stack:
        first, last = stack.pop()
        (start, source_start, _), (end, source_end, length) = chain[first], chain[last]
        end = end + length
        source_end = source_end + length
        edits = sum(gaps[first:last])
        for x_drop in (_X_DROP, 0) if edits < math.inf else ():
            if not (left := left_exts.get((first, x_drop))):
                flank = text[max(0, start - 2 * source_start) : start]
                source_flank = source[:source_start]
                left = left_exts[first, x_drop] = extend(
                    flank[::-1], source_flank[::-1], x_drop
                )
            if not (right := right_exts.get((last, x_drop))):
                flank = text[end : end + 2 * (len(source) - source_end)]
                source_flank = source[source_end:]
                right = right_exts[last, x_drop] = extend(flank, source_flank, x_drop)
            passage = Passage(
                start - left[0],
                end + right[0],
                source_start - left[1],
                source_end + right[1],
                edits + left[2] + right[2],
            )
            if _sequence_identity(passage) >= min_identity:
                if passage.end - passage.start >= min_words:
                    yield passage
                break
        else:
            split = max(range(first, last), key=gaps.__getitem__)
            stack += [(split + 1, last), (first, split)]


def _sequence_identity(passage: Passage) -> float:
    length = max(passage.end - passage.start, passage.source_end - passage.source_start)
    return (length - passage.edits) / length


def _gap_edits(text: Text, source: Text) -> float:
    """Return the edit distance, or infinity if it exceeds the limit for a gap."""
    max_edits = max(_GAP_EDIT_LIMIT, int(_GAP_EDIT_RATIO * max(len(text), len(source))))
    if abs(len(text) - len(source)) > max_edits:
        return math.inf
    num_shared = sum(map(set(source).__contains__, text))
    if len(text) - num_shared > max_edits:
        return math.inf
    edits = _edit_distance(text, source) if num_shared else max(len(text), len(source))
    return edits if edits <= max_edits else math.inf


def _edit_distance(text: Text, source: Text) -> int:
    """Compute the Levenshtein distance, storing each DP column as bit vectors of +1/-1 deltas."""
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(text):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(text)) - 1
    v_plus, v_minus = full_mask, 0
    for word in source:
        equal = word_masks.get(word, 0) | v_minus
        d_zero = (((equal & v_plus) + v_plus) ^ v_plus) | equal
        h_plus = (v_minus | ~(d_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & d_zero) << 1
        v_plus = (h_minus | ~(d_zero | h_plus)) & full_mask
        v_minus = h_plus & d_zero & full_mask
    return len(source) + v_plus.bit_count() - v_minus.bit_count()


def _extension(
    text: Text, source: Text, give_up: int, known: ExtensionCache | None = None
) -> Extension:
    """Return the best prefix alignment of the inputs, with ``give_up`` as the X-drop threshold."""
    matched, min_len = 0, min(len(text), len(source))
    while matched < min_len and text[matched] == source[matched]:
        matched += 1
    window = slice(matched, matched + _LOOK_AHEAD)
    if (
        not give_up
        or matched == min_len
        or _will_drop_off(text[window], source[window], give_up)
    ):
        return matched, matched, 0
    if known:
        return known.across_edits(text, source, give_up)
    return _extend_with_edits(text, source, give_up)[0]


def _extend_with_edits(
    text: Text, source: Text, give_up: int, watch: Watcher | None = None
) -> tuple[Extension, bool]:
    """Return the best extension and whether the search hit the X-drop threshold."""
    best_score = -1
    min_len = min(len(text), len(source))
    for edits, (aligned, diag) in enumerate(_wavefronts(text, source, watch)):
        score = aligned - _EDIT_COST * edits
        if score > best_score:
            best_score = score
            best = (aligned - min(diag, 0), aligned + max(diag, 0), edits)
        dropped_off = score <= best_score - give_up
        if dropped_off or min_len - _EDIT_COST * (edits + 1) <= best_score:
            break
    return best, dropped_off


def _scanned_lengths(wavefront: Sequence[int]) -> tuple[int, int]:
    """Return the number of words scanned in each input. End of input counts as a word."""
    offsets = np.asarray(wavefront).tolist()
    return max(offsets) + 1, max(map(add, offsets, count(-(len(offsets) // 2)))) + 1


def _will_drop_off(text: Text, source: Text, give_up: int) -> bool:
    """Check whether the X-drop is hit within these words, with no match run offsetting an edit."""
    in_source = bytes(map(set(source).__contains__, text))
    num_shared = in_source.count(1)
    edits = math.ceil((give_up + num_shared) / (_EDIT_COST - 1))
    return edits + num_shared < _LOOK_AHEAD and b"\1" * _EDIT_COST not in in_source


def _wavefronts(
    text: Text, source: Text, watch: Watcher | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the maximum number of aligned word pairs and its diagonal for 0, 1, 2, ... edits.

    The caller must stop before the edit count exceeds the length of either input.
    """
    text_len, source_len = len(text), len(source)
    # Furthest text offset on each diagonal, padded with -1 for diagonals not yet reached.
    offsets, min_diag = [-1, -1, -1], 0
    while len(offsets) < _WIDE_WAVEFRONT_THRESHOLD:
        next_offsets = [-1, -1]
        max_aligned = -1
        best_diag = 0
        for diag, pos, same, above in zip(
            count(min_diag), offsets, offsets[1:], offsets[2:]
        ):
            if same >= pos:
                pos = same + 1
            if above >= pos:
                pos = above + 1
            stop = text_len if text_len + diag < source_len else source_len - diag
            if pos > stop:
                pos = stop
            while pos < stop and text[pos] == source[pos + diag]:
                pos += 1
            next_offsets.append(pos)
            aligned = pos + diag if diag < 0 else pos
            if aligned >= max_aligned:
                max_aligned, best_diag = aligned, diag
        if watch:
            watch(next_offsets[2:])
        yield max_aligned, best_diag
        offsets = [*next_offsets, -1, -1]
        min_diag = min_diag - 1
    yield from _wide_wavefronts(text, source, np.array(offsets), watch)


def _wide_wavefronts(
    text: Text, source: Text, offsets: np.ndarray, watch: Watcher | None
) -> Iterator[tuple[int, int]]:
    text_arr = np.append(text, -1)
    source_arr = np.append(source, -2)
    # Diagonals are stored in descending order, so argmax breaks ties towards the highest one.
    edits = len(offsets) // 2 - 1
    middle = min(len(text), len(source)) + 1
    diags = np.arange(middle, -middle - 1, -1)
    stops = np.minimum(len(text), len(source) - diags)
    unaligned = np.minimum(diags, 0)
    furthest = np.full(len(diags), -1)
    furthest[middle - edits - 1 : middle + edits + 2] = offsets[::-1]
    for low, high in zip(count(middle - edits, -1), count(middle + edits + 1)):
        front = furthest[low:high]
        advanced = np.maximum(front, furthest[low - 1 : high - 1])
        advanced += 1
        np.minimum(
            np.maximum(advanced, furthest[low + 1 : high + 1]),
            stops[low:high],
            out=front,
        )
        for index in (
            (text_arr[front] == source_arr[front + diags[low:high]])
            .nonzero()[0]
            .tolist()
        ):
            pos = front.item(index)
            stop = stops.item(low + index)
            diag = middle - low - index
            while pos < stop and text[pos] == source[pos + diag]:
                pos += 1
            front[index] = pos
        aligned = front + unaligned[low:high]
        best = int(aligned.argmax())
        if watch:
            watch(front[::-1])
        yield aligned.item(best), middle - low - best
