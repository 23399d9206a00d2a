"""Tests for benchmark decontamination, including a brute-force check of the suffix automaton."""

import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cartlake.llm.decontamination import OverlapLimits, decontaminate
from cartlake.llm.suffix_automaton import SuffixAutomaton
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import (
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = st.lists(
    st.text("abc", min_size=1, max_size=9), min_size=1, max_size=5
)

# Synthetic benchmark items.
QUESTION = generate_words(random.Random(7), 20)
BENCHMARK = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:])),
    (11, "Tiny, item!"),
    (12, " ".join(f"long{n}" for n in range(149_985, 150_000))),
    (None, "nameless item"),
    (13, "?!"),
    (14, None),
]


def codes(text):
    return np.array(list(map(ord, text)), np.uint64)


@given(
    BENCHMARK_ITEMS,
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=3),
    st.integers(1, 5),
)
@example(["abab", "bba"], ["ab" * 200 + "b" + "ab" * 150], 3)
@settings(deadline=None, max_examples=300)
def test_longest_matches_and_windows_agree_with_brute_force(items, texts, window_size):
    window_sizes = [min(window_size, len(item)) for item in items]
    automaton = SuffixAutomaton(list(map(codes, items)), window_sizes)
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    states, lengths = automaton.scan(codes("".join(texts)), text_indices)

    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    expected_lengths = [
        max(
            n
            for n in range(min(len(p), 9) + 1)
            if any(p[len(p) - n :] in item for item in items)
        )
        for p in prefixes
    ]
    assert lengths.tolist() == expected_lengths
    ends, windows = automaton.windows_at(states, lengths)
    window_indices, item_indices = automaton.items_with(windows)
    assert set(zip(ends[window_indices].tolist(), item_indices.tolist())) == {
        (end, item_index)
        for end, prefix in enumerate(prefixes)
        for item_index, item in enumerate(items)
        if len(prefix) >= window_sizes[item_index]
        and prefix[-window_sizes[item_index] :] in item
    }


@pytest.mark.parametrize(
    "automaton_bytes", [2**20, 200], ids=["one pass", "several passes"]
)
def test_removes_overlaps_and_preserves_edge_case_rows(spark, automaton_bytes):
    texts = [
        "Before: " + ", ".join(QUESTION[:10]).upper() + ". After",
        "Nine " + " ".join(QUESTION[:9]) + " stay",
        " ".join(QUESTION),
        "A tiny-item and a nameless item here",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(10)]),
        "spans",
        "n_hit",
    )
    benchmark = create_local_df(spark, BENCHMARK, "item_id bigint, text string")
    rows = collect_records(
        decontaminate(docs, benchmark, OverlapLimits(automaton_bytes=automaton_bytes))
    )
    rows_by_id = index_by_key(rows)
    columns = ("text", "n_hit", "item_ids", "longest_match")
    assert [[rows_by_id[doc_id][name] for name in columns] for doc_id in range(4)] == [
        ["Before: After", 10, ["9"], 10],
        [texts[1], 0, [], 9],
        ["", 20, ["10", "9"], 20],
        ["A and a here", 4, ["11"], 2],
    ]
    assert len(rows) == len(texts) + len(make_edge_case_rows(0))
    assert all(
        rows_by_id[doc_id]["text"] == text
        for doc_id, text in make_edge_case_rows(10)[:5]
    )
    assert rows_by_id[15]["spans"] == [{"start": 149_985, "end": 150_000}]
    assert {row["edited"] for row in rows} == {"mine"}


def test_removes_short_match_that_meets_item_coverage_threshold(spark):
    docs = make_documents_df(
        spark, [(n, " ".join(["keep", *QUESTION[:n]])) for n in (5, 6)]
    )
    benchmark = create_local_df(spark, BENCHMARK[:1], "item_id bigint, text string")
    decontaminated = decontaminate(docs, benchmark, OverlapLimits(item_coverage=0.3))
    assert [row["n_hit"] for row in collect_records(decontaminated)] == [0, 6]
    assert [
        row["n_hit"] for row in collect_records(decontaminate(docs, benchmark.limit(0)))
    ] == [0, 0]
