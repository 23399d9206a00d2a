"""Incrementally updated token counts match a full re-encoding of the edited text."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.llm.token_counts import (
    CountTree,
    SegmentEncoder,
    apply_edits,
    count_tokens,
)
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    with_conflicting_columns,
)

EDITS_SCHEMA = "edits array<struct<start int, length int, replacement string>>"
TEXT_FRAGMENTS = [
    "the",
    "in",
    "g",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "12",
    "é",
    "🙂",
    ".",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return SegmentEncoder.load(spark)


@pytest.fixture(scope="module", params=[1, 7])
def fine_encoder(request, encoder):
    return replace(encoder, segment_chars=request.param)


def count_reference_tokens(encoder, text):
    return len(encoder.encoding.encode_ordinary(text or ""))


@given(TEXT, st.lists(st.tuples(st.floats(0, 1), st.integers(0, 12), TEXT), max_size=8))
@settings(deadline=None, max_examples=300)
def test_count_tree_stays_consistent_across_edits(fine_encoder, text, edits):
    tree = CountTree.over(*fine_encoder.measure(text))
    for relative_start, length, replacement in edits:
        start = round(relative_start * len(text))
        end = min(start + length, len(text))
        text = text[:start] + replacement + text[end:]
        tree.edit(fine_encoder, text, start, end)
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            count_reference_tokens(fine_encoder, text),
        )
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[i] == sums[2 * i] + sums[2 * i + 1]
                for i in range(1, len(sums) // 2)
            )


def test_count_tokens_handles_edge_case_rows(spark, encoder):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(0)), "n_tokens"
    )
    rows = collect_records(count_tokens(docs_df, encoder))
    assert len(rows) == len(make_edge_case_rows(0))
    assert all(
        row["n_tokens"] == count_reference_tokens(encoder, row["text"]) for row in rows
    )
    assert {row["annotation"] for row in rows} == {"mine"}
    assert count_tokens(docs_df.limit(0), encoder).isEmpty()


def test_apply_edits_updates_stored_trees_incrementally(spark, encoder):
    cases = [
        (
            LONG_TEXT,
            [(9, 3, "x"), (0, 0, "A ")],
            "A " + LONG_TEXT[:9] + "x" + LONG_TEXT[12:],
        ),
        (None, [(0, 4, None)], None),
        (None, [(3, 0, "new")], "new"),
        ("left alone", None, "left alone"),
        (
            "clip me",
            [None, (None, 1, "?"), (-2, 3, ""), (4, 99, "it"), (0, None, "f")],
            "flip it",
        ),
        ("all gone", [(0, 8, "")], ""),
        ("lost its tree", [(0, 4, "found")], "found its tree"),
    ]
    rows = [(doc_id, text, edits) for doc_id, (text, edits, _) in enumerate(cases)]
    docs_df = create_local_df(
        spark, rows, f"doc_id bigint, text string, {EDITS_SCHEMA}"
    )
    stored_df = materialize(count_tokens(docs_df, encoder))
    stored_df = stored_df.withColumn(
        "char_sums", F.when(F.col("doc_id") < 6, F.col("char_sums"))
    )
    edited = index_by_key(collect_records(apply_edits(stored_df, encoder)))
    for doc_id, (_, _, expected) in enumerate(cases):
        assert edited[doc_id]["text"] == expected
        assert edited[doc_id]["n_tokens"] == count_reference_tokens(encoder, expected)
    assert edited[0]["n_encoded_chars"] < 3 * encoder.segment_chars
    assert edited[3]["n_encoded_chars"] == 0
