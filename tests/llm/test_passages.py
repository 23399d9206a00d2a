"""Exact and near-duplicate passages are removed; first occurrences and other text are kept."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.chaining import GAP_COST, Match, align, collinear_chains
from cartlake.llm.passages import remove_repeated_passages
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.scratch import get_scratch_root
from tests.llm.support import (
    LONG_TEXT,
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

RNG = random.Random(5)
EXACT, FUZZY, MOSAIC, SHORT, FIRST_HALF, SECOND_HALF, OWN = (
    generate_words(RNG, size) for size in (50, 120, 60, 49, 200, 200, 30)
)
EDITED_PASSAGE = [
    *FUZZY[:25],
    "swapped",
    *FUZZY[26:55],
    "put",
    "in",
    *FUZZY[55:90],
    *FUZZY[93:],
]
INJECTED_PASSAGES = {
    1: EXACT + generate_words(RNG, 300) + FUZZY + generate_words(RNG, 20) + SHORT,
    2: MOSAIC[:40],
    3: MOSAIC[20:],
    4: MOSAIC,
    5: FIRST_HALF + generate_words(RNG, 30) + SECOND_HALF,
    6: ["echo"] * 400,
    10: [word.upper() for word in EXACT],
    11: EDITED_PASSAGE,
    12: MOSAIC,
    13: SHORT,
    14: FIRST_HALF + OWN + SECOND_HALF,
    15: EXACT + generate_words(RNG, 40) + EXACT,
    16: ["echo"] * 300,
    17: SECOND_HALF + FIRST_HALF,
}
TEXTS = {
    doc_id: generate_words(RNG, 20) + words + generate_words(RNG, 20)
    for doc_id, words in INJECTED_PASSAGES.items()
}
# Documents built from slices of a shared word pool, with random offsets and lengths.
WORD_POOL = generate_words(RNG, 600)
TEXTS |= {
    100
    + i: [
        word
        for start in RNG.sample(range(600), 3)
        for word in WORD_POOL[start : start + RNG.randrange(20, 110)]
        + generate_words(RNG, 15)
    ]
    for i in range(60)
}
# Single-word runs at different offsets, each shorter than the minimum passage length.
TEXTS |= {
    30 + i: generate_words(RNG, i) + ["ding"] * (27 + 2 * i) + ["dong"] * 25
    for i in range(4)
}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def chain_score(chain):
    gaps = (
        b.start - a.end + b.source_start - a.source_end
        for a, b in zip(chain, chain[1:])
    )
    return sum(match.length for match in chain) - GAP_COST * sum(gaps)


@pytest.fixture(scope="module")
def rows(spark):
    text_rows = [(doc_id, " ".join(words)) for doc_id, words in TEXTS.items()]
    edge_case_rows = [
        text_rows[6],
        (None, " ".join(EXACT)),
        (300, f"again {LONG_TEXT}"),
        *make_edge_case_rows(200),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, text_rows + edge_case_rows),
        "evidence",
        "version",
        "passages",
    )
    return collect_records(remove_repeated_passages(docs_df))


@given(
    st.lists(
        st.builds(Match, *[st.integers(0, 60)] * 2, st.integers(1, 12)), min_size=1
    )
)
@settings(deadline=None)
def test_first_chain_is_optimal_and_chains_cover_all_matches(matches):
    best_chains = {}
    for match in sorted(matches):
        predecessors = (
            c
            for m, c in best_chains.items()
            if m.end <= match.start and m.source_end <= match[1]
        )
        best_chains[match] = max(
            ([*chain, match] for chain in ([], *predecessors)), key=chain_score
        )
    chains = collinear_chains(matches)
    assert chain_score(chains[0]) == pytest.approx(
        max(map(chain_score, best_chains.values()))
    )
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


def test_align_extends_seed_across_edits_within_identity_threshold():
    source = list(range(100))
    text = [-1, -2, *source[10:30], -3, *source[31:60], *source[62:90], -4]
    seed = [Match(text.index(40), 40, 7)]
    assert list(align(seed, text, source, 50, 0.8)) == [(2, len(text) - 1, 10, 90, 3)]
    assert list(align(seed, text, source, 20, 1.0)) == [(23, 52, 31, 60, 0)]
    assert list(align(seed, text, source, 50, 1.0)) == []


def test_removes_only_later_occurrences(rows):
    rows_by_id = index_by_key(rows)
    removed_counts = {
        doc_id: rows_by_id[doc_id]["n_removed"]
        for doc_id in INJECTED_PASSAGES
        if rows_by_id[doc_id]["n_removed"]
    }
    assert removed_counts == {
        10: 50,
        11: len(EDITED_PASSAGE),
        12: 60,
        14: 400,
        15: 100,
        16: 300,
        17: 400,
    }
    assert rows_by_id[14]["text"].split() == TEXTS[14][:20] + OWN + TEXTS[14][-20:]
    assert all(
        rows_by_id[doc_id]["text"] == " ".join(TEXTS[doc_id])
        for doc_id in INJECTED_PASSAGES.keys() - removed_counts
    )
    assert [(p["source_id"], p["edits"]) for p in rows_by_id[11]["passages"]] == [
        (1, 6)
    ]


def test_passages_are_within_reported_edit_distance(rows):
    lowercased = {
        doc_id: list(map(str.lower, words)) for doc_id, words in TEXTS.items()
    }
    for row in (row for row in rows if row["doc_id"] in TEXTS):
        assert len(row["text"].split()) == row["n_words"] - row["n_removed"]
        for passage in row["passages"]:
            duplicate = lowercased[row["doc_id"]][passage["start"] : passage["end"]]
            source = lowercased[passage["source_id"]][
                passage["source_start"] : passage["source_end"]
            ]
            assert passage["source_id"] < row["doc_id"] and len(duplicate) >= 50
            max_length = max(len(duplicate), len(source))
            assert (
                edit_distance(duplicate, source) <= passage["edits"] <= 0.2 * max_length
            )


def test_removes_all_exact_duplicates_found_by_brute_force(rows):
    rows_by_id = index_by_key(rows)
    seen = set()
    missed = []
    for doc_id, words in sorted(TEXTS.items()):
        windows = [
            tuple(map(str.lower, words[i : i + 50])) for i in range(len(words) - 49)
        ]
        expected = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        removed = {
            i
            for p in rows_by_id[doc_id]["passages"]
            for i in range(p["start"], p["end"])
        }
        missed += [(doc_id, len(expected - removed))] * bool(expected - removed)
        seen.update(windows)
    assert missed == []


def test_deduplication_handles_edge_case_rows(rows):
    rows_by_id = index_by_key(rows)
    assert len(rows) == len(TEXTS) + 3 + len(make_edge_case_rows(0))
    assert [row["n_removed"] for row in rows if row["doc_id"] == 10] == [50, 50]
    assert [row["n_removed"] for row in rows if row["doc_id"] is None] == [0, 0]
    assert all(
        rows_by_id[doc_id]["text"] == text
        for doc_id, text in make_edge_case_rows(200)[:6]
    )
    assert (rows_by_id[300]["text"], rows_by_id[300]["n_removed"]) == ("again", 150_000)
    assert {(row["evidence"], row["version"]) for row in rows} == {("mine", "mine")}


def get_removed_word_positions(spark, texts):
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    return {
        row["doc_id"]: {i for p in row["passages"] for i in range(p["start"], p["end"])}
        for row in collect_records(remove_repeated_passages(docs_df))
        if row["n_removed"]
    }


def test_removes_exact_duplicates_with_high_frequency_prefix(spark):
    rng = random.Random(6)
    prefix = generate_words(rng, 49)
    texts = [
        [f"before{i}", *prefix, f"after{i}", *generate_words(rng, 9)]
        for i in range(2040)
    ]
    texts += [
        [f"again{i}", *words[1:53], f"end{i}"] for i, words in enumerate(texts[2000:])
    ]
    assert get_removed_word_positions(spark, texts) == dict.fromkeys(
        range(2040, 2080), set(range(1, 53))
    )


@pytest.mark.parametrize("holders", [1, 300])
def test_removes_near_duplicate_despite_earlier_partial_matches(spark, holders):
    edited = [*MOSAIC[:30], "swapped", *MOSAIC[31:]]
    parts = [MOSAIC[:40], MOSAIC[20:]] * holders + [MOSAIC, edited]
    texts = [[f"before{i}", *words, f"after{i}"] for i, words in enumerate(parts)]
    windows = [
        words[i : i + 50] for words in texts[:-1] for i in range(len(words) - 49)
    ]
    expected = set()
    for start in range(len(texts[-1]) - 49):
        target = texts[-1][start : start + 50]
        candidates = (w for w in windows if (w[0], w[-1]) == (target[0], target[-1]))
        if any(edit_distance(target, window) <= 10 for window in candidates):
            expected.update(range(start, start + 50))
    assert len(expected) == 60
    assert get_removed_word_positions(spark, texts) == {len(texts) - 1: expected}


def test_removes_evenly_edited_passages_down_to_min_identity(spark):
    rng = random.Random(7)
    edit_intervals = [4, 5, 6, 8, 10] * 10
    sources = [
        generate_words(rng, 60 // interval * interval + 3)
        for interval in edit_intervals
    ]
    copies = [
        [f"x{source_id}" if i % interval == 3 else word for i, word in enumerate(words)]
        for source_id, (interval, words) in enumerate(zip(edit_intervals, sources))
    ]
    expected = {
        50 + i: set(range(len(words)))
        for i, words in enumerate(copies)
        if edit_intervals[i] > 4
    }
    assert get_removed_word_positions(spark, sources + copies) == expected


def test_common_seed_search_leaves_only_evidence_table_on_disk(spark):
    # Each 4-gram appears in twenty documents, so all seeds of the passage are common.
    fragments = [
        [*MOSAIC[i : i + 4], f"x{i}-{copy}"] for i in range(57) for copy in range(20)
    ]
    edited = [
        f"y{i}" if i % 5 == 4 and i < 55 else word for i, word in enumerate(MOSAIC)
    ]
    fs = HadoopFileSystem(spark)
    scratch_root = get_scratch_root(spark)
    existing_dirs = set(fs.children(scratch_root))
    assert get_removed_word_positions(spark, [*fragments, MOSAIC, edited]) == {
        len(fragments) + 1: set(range(60))
    }
    new_dirs = [
        f"{scratch_root}/{name}"
        for name in set(fs.children(scratch_root)) - existing_dirs
    ]
    paths = [
        f"{directory}/{name}"
        for directory in new_dirs
        for name in fs.children(directory)
    ]
    table_columns = [
        spark.read.parquet(path).columns for path in paths if not path.endswith(".zip")
    ]
    assert table_columns == [["doc_id", "version", "chains", "pages", "known"]]
