"""Benchmark decontamination: remove passages that overlap test items from training texts.

Texts and items are normalised the same way: A-Z are lowercased, and every non-alphanumeric ASCII
character is a word separator. The texts stream through a suffix automaton built from the items and
are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import range_mask, run_starts
from cartlake.llm.runtime import Columns, with_arrow_columns, stage, unique_column_name
from cartlake.llm.suffix_automaton import SuffixAutomaton
from cartlake.llm.words import TokenizedTexts, alphanumeric, merge_spans

_SPANS_TYPE = "array<struct<start int, end int>>"
_MATCH_COLUMNS = ("spans", "item_ids", "longest_match")


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for removing a match with a benchmark item.

    Attributes:
        match_words: Matches of at least this many words are removed.
        item_coverage: Shorter matches are also removed if they cover this fraction of their item.
        automaton_bytes: Approximate bytes of item text per automaton, which bounds the data
            collected and broadcast. A larger benchmark takes several passes over the texts.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "a match needs a word, and the coverage must lie in (0, 1]"
            )

    def window_words(self, item_words: int) -> int:
        return min(
            self.match_words, math.ceil(Fraction(str(self.item_coverage)) * item_words)
        )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Remove overlaps with ``benchmark`` (item_id, text) from the ``text`` column of ``docs``.

    Adds ``n_words`` (before removal), ``n_hit`` (words removed), the removed ``spans``, the matched
    ``item_ids`` as sorted strings, and ``longest_match``, which includes matches below the limits.
    Existing columns with these names are replaced.

    Every row is returned and processed independently, so ids may be null or duplicated. Texts with
    no hits, including null and empty ones, are unchanged. Items without words match nothing,
    duplicate items are listed once, and items with a null id are removed from the text but not
    listed. An empty benchmark leaves all texts unchanged.
    """
    edited = unique_column_name(docs, "edited")
    output_schema = (
        f"{edited} binary, n_words bigint, n_hit bigint, "
        f"spans {_SPANS_TYPE}, item_ids array<string>, longest_match bigint"
    )
    prior_matches = [
        F.array().cast(_SPANS_TYPE),
        F.array().cast("array<string>"),
        F.lit(0),
    ]
    for chunk_id, items in enumerate(
        _chunk_benchmark(benchmark, limits.automaton_bytes)
    ):
        if chunk_id:
            # Materialise the previous pass so a task never holds all automata in memory at once.
            docs = stage(docs.drop(edited))
            prior_matches = _MATCH_COLUMNS
        index = docs.sparkSession.sparkContext.broadcast(_build_index(items, limits))
        docs = with_arrow_columns(
            docs,
            partial(_remove_overlaps, index, edited),
            ["text", *prior_matches],
            output_schema,
        )
    return docs.withColumn(
        "text", F.coalesce(F.col(edited).cast("string"), "text")
    ).drop(edited)


def _chunk_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more chunks of about ``chunk_bytes`` bytes."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    num_chunks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / chunk_bytes
    )
    for chunk_id in range(num_chunks):
        yield items.filter(
            F.pmod(F.xxhash64(*items.columns), num_chunks) == chunk_id
        ).distinct().toArrow()


def _build_index(
    items: pa.Table, limits: OverlapLimits
) -> tuple[SuffixAutomaton | None, list]:
    """Build a suffix automaton over the items that contain words, and return it with their ids."""
    words = TokenizedTexts(
        items["text"].combine_chunks(), lower=True, word_bytes=alphanumeric
    )
    rows = np.flatnonzero(words.counts)
    if not len(rows):
        return None, []
    window_sizes = [limits.window_words(count) for count in words.counts[rows].tolist()]
    automaton = SuffixAutomaton([words.hashes_of(row) for row in rows], window_sizes)
    return automaton, items["item_id"].take(rows).to_pylist()


def _remove_overlaps(
    index: Broadcast, edited: str, texts: pa.Array, *so_far: pa.Array
) -> Columns:
    """Merge one automaton's matches with those of earlier passes and remove all matched spans."""
    automaton, ids = index.value
    words = TokenizedTexts(texts, lower=True, word_bytes=alphanumeric)
    spans, item_ids, longest = (column.to_pylist() for column in so_far)
    spans, longest = [
        [tuple(span.values()) for span in row_spans] for row_spans in spans
    ], np.array(longest)
    if automaton:
        states, lengths = automaton.scan(words.hashes, words.owners)
        np.maximum.at(longest, words.owners, lengths)
        last_positions, windows = automaton.windows_at(states, lengths)
        ends = last_positions + 1
        hits = np.flatnonzero(
            range_mask(ends - automaton.window_lengths[windows], ends, len(words))
        )
        for row, start, end in _find_hit_spans(words, hits):
            spans[row].append((start, end))
        rows, windows = np.unique([words.owners[last_positions], windows], axis=1)
        window_indices, items = automaton.items_with(windows)
        for row, item in np.unique([rows[window_indices], items], axis=1).T.tolist():
            item_ids[row].append(ids[item])
    spans = list(map(merge_spans, spans))
    return {
        edited: [
            words.without(row, row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ],
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in row_spans) for row_spans in spans],
        "spans": spans,
        "item_ids": [sorted(set(matched_ids) - {None}) for matched_ids in item_ids],
        "longest_match": longest,
    }


def _find_hit_spans(words: TokenizedTexts, hits: np.ndarray) -> list[list[int]]:
    """Return [row, start, end] for each run of consecutive word positions in ``hits``."""
    first = np.flatnonzero(run_starts(hits - np.arange(len(hits)), words.owners[hits]))
    rows = words.owners[hits[first]]
    starts = hits[first] - words.offsets[rows]
    return np.column_stack(
        [rows, starts, starts + np.diff(first, append=len(hits))]
    ).tolist()
