"""A generalized suffix automaton over tokenized benchmark items, stored as flat NumPy arrays.

The automaton accepts exactly the n-grams that occur in at least one item (Blumer et al., 1985).
While scanning a text, it tracks the longest matching n-gram that ends at each word.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from cartlake.llm.arrays import segment_indices, lengths_to_offsets

_NONE = -1
_LANE_WORDS = 128


class SuffixAutomaton:
    """Matches the *windows* of benchmark items: their word n-grams, with n set per item.

    Attributes:
        window_lengths: The length of each distinct window.
    """

    def __init__(self, items: Sequence[np.ndarray], window_lengths: Sequence[int]):
        """Build the automaton from each item's word hashes. Needs at least one item, none empty."""
        word_ids, vocabulary = pd.factorize(np.concatenate(items))
        offsets = lengths_to_offsets([len(item) for item in items])
        encoded_items = [part.tolist() for part in np.split(word_ids, offsets[1:-1])]
        graph = _Graph()
        for item in encoded_items:
            graph.add(item)

        self._vocabulary = pd.Index(vocabulary)
        self._longest_item = max(map(len, encoded_items))
        self._lengths = np.array(graph.lengths)
        self._links = np.array(graph.links)
        edges = (
            (state, *edge)
            for state, out in enumerate(graph.moves)
            for edge in out.items()
        )
        sources, edge_labels, self._targets = np.fromiter(edges, (np.int64, 3)).T
        self._moves = pd.Index(self._key(sources, edge_labels))
        self._entries = self._follow(
            np.zeros(len(vocabulary), int), np.arange(len(vocabulary))
        )
        self._index_windows(graph, encoded_items, window_lengths)

    def scan(
        self, hashes: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of a text batch.

        Earlier context is irrelevant after a bigram that occurs in no item. The runs between such
        bigrams are therefore independent, and are scanned together in vectorized steps.
        """
        word_ids = self._vocabulary.get_indexer(hashes)
        in_vocab = word_ids != _NONE
        states = np.where(in_vocab, self._entries[word_ids], 0)
        lengths = in_vocab.astype(np.int64)
        bigrams = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (text_ids[:-1] == text_ids[1:])
        )
        extends_match = np.zeros(len(word_ids) + 1, bool)
        extends_match[bigrams + 1] = (
            self._follow(states[bigrams], word_ids[bigrams + 1]) != _NONE
        )
        run_bounds = np.flatnonzero(np.diff(extends_match)) + 1

        # Split long runs into lanes, overlapping by the longest item's length to recover context.
        lane_width = max(_LANE_WORDS, self._longest_item)
        run, lane = segment_indices(
            -(-(run_bounds[1::2] - run_bounds[0::2]) // lane_width)
        )
        start = run_bounds[0::2][run] + lane * lane_width
        stop = np.minimum(start + lane_width, run_bounds[1::2][run])
        pos = np.where(lane > 0, start - self._longest_item, start)
        state, length = states[pos - 1], lengths[pos - 1]
        while len(pos):
            target = self._follow(state, word_ids[pos])
            matched = target != _NONE
            state = np.where(matched, target, self._links[state])
            length = np.where(matched, length + 1, self._lengths[state])
            write_mask = matched & (pos >= start)
            states[pos[write_mask]], lengths[pos[write_mask]] = (
                state[write_mask],
                length[write_mask],
            )
            pos = pos + matched
            active = pos < stop
            pos, state, length, start, stop = (
                a[active] for a in (pos, state, length, start, stop)
            )
        return states, lengths

    def windows_at(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and window ID of every match, given the output of ``scan``."""
        positions = np.arange(len(states))
        windows = self._longest_window[states]
        matches = [(positions[:0], windows[:0])]
        while (active := windows != _NONE).any():
            positions = positions[active]
            windows = windows[active]
            is_match = self.window_lengths[windows] <= lengths[positions]
            matches.append((positions[is_match], windows[is_match]))
            windows = self._shorter_window[windows]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def items_with(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``windows`` and the item ID for each item containing a window."""
        starts = self._item_offsets[windows]
        window_indices, rank = segment_indices(self._item_offsets[windows + 1] - starts)
        return window_indices, self._items[starts[window_indices] + rank]

    def _key(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return states * len(self._vocabulary) + word_ids

    def _follow(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        transitions = self._moves.get_indexer(self._key(states, word_ids))
        return np.where(transitions == _NONE, _NONE, self._targets[transitions])

    def _index_windows(
        self, graph: "_Graph", items: list[list[int]], sizes: Sequence[int]
    ) -> None:
        """Build the window-to-items inverted index and link each window to its suffix windows."""
        postings = defaultdict(set)
        for item_id, (item, size) in enumerate(zip(items, sizes, strict=True)):
            state = 0
            for words_read, word in enumerate(item, 1):
                state = graph.moves[state][word]
                while graph.lengths[graph.links[state]] >= size:
                    state = graph.links[state]
                if words_read >= size:
                    postings[state, size].add(item_id)

        windows = sorted(postings)
        windows_by_state = defaultdict(list)
        for window, (state, _) in enumerate(windows):
            windows_by_state[state].append(window)
        longest = [_NONE] * len(graph.links)
        shorter = [_NONE] * len(windows)
        for state in np.argsort(self._lengths)[1:].tolist():
            longest[state] = longest[graph.links[state]]
            for window in windows_by_state.get(state, ()):
                shorter[window], longest[state] = longest[state], window

        self.window_lengths = np.array([size for _, size in windows])
        self._longest_window, self._shorter_window = np.array(longest), np.array(
            shorter
        )
        self._item_offsets = lengths_to_offsets(
            [len(postings[window]) for window in windows]
        )
        self._items = np.array(
            [item for window in windows for item in postings[window]]
        )


class _Graph:
    """The mutable form of the automaton, used during construction.

    A state represents the n-grams that share a set of end positions. It stores the length of the
    longest one, and a suffix link to the state of the longest suffix that also ends elsewhere.
    """

    def __init__(self) -> None:
        self.lengths = [0]
        self.links = [_NONE]
        self.moves = [{}]

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.moves[last]:
                last = self._exact_successor(last, word)
                continue
            state = last
            last = self._new_state(self.lengths[last] + 1, 0, {})
            while state != _NONE and word not in self.moves[state]:
                self.moves[state][word] = last
                state = self.links[state]
            if state != _NONE:
                self.links[last] = self._exact_successor(state, word)

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is ``state``'s plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], {**self.moves[target]}
        )
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.lengths) - 1
