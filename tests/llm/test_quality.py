"""Text statistics match a Python reference, and boosted trees respect monotonic constraints."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.boosting import fit_forest
from cartlake.llm.quality import (
    REPORTED_STATS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import (
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "b ",
    "é",
    "#",
    "<|",
    "\n",
    "\r\n",
    "\t",
    "a b\n",
    "a longer line of words\n",
]


def compute_reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=200)
def test_statistics_match_python_reference(texts):
    stats = text_statistics(pa.array(texts, pa.string()))
    rows = list(zip(*(stats[name].tolist() for name in REPORTED_STATS)))
    assert rows == [compute_reference_statistics(text or "") for text in texts]


def test_forest_is_accurate_and_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(20 * features[:, 0])
        - features[:, 1]
        + 0.3 * np.sin(20 * features[:, 1])
    )
    labels = (signal + 2 * abs(features[:, 2] - 0.5) > 0.5).astype(int)
    unconstrained, constrained = (
        fit_forest(features[:5000], labels[:5000], constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.predict(features[5000:]) > 0.5) == labels[5000:]) > 0.9
    )
    assert np.mean((constrained.predict(features[5000:]) > 0.5) == labels[5000:]) > 0.78

    def min_score_change(forest, feature_idx, direction):
        perturbed = features + 0.05 * direction * (np.arange(3) == feature_idx)
        return (forest.predict(perturbed) - forest.predict(features)).min()

    for feature_idx, direction in ((0, 1), (1, -1)):
        assert (
            min_score_change(unconstrained, feature_idx, direction)
            < 0
            <= min_score_change(constrained, feature_idx, direction)
        )


def test_model_rejects_junk_missed_by_base_rules_and_handles_edge_cases(spark):
    rng = random.Random(3)
    # Odd IDs are synthetic low-quality documents with symbols appended to their words.
    texts = [
        ("### " if doc_id % 2 else " ").join(generate_words(rng, 80))
        for doc_id in range(100)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(100)]),
        "kept",
        "features",
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)]
    labels += [(0, 1), (60, None), (None, 0), (999, 0), (100, 0)]
    model = fit_quality_model(
        docs_df, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    rows = collect_records(score_quality(docs_df, model))
    rows_by_id = index_by_key(rows)
    assert len(rows) == 100 + len(make_edge_case_rows(0))
    assert all(
        rows_by_id[doc_id]["kept"] == (doc_id % 2 == 0) for doc_id in range(60, 100)
    )
    assert not any(rows_by_id[doc_id]["base_failed"] for doc_id in (*range(100), 105))
    assert all(
        rows_by_id[doc_id]["base_failed"] and not rows_by_id[doc_id]["kept"]
        for doc_id in (100, 101, 102, None)
    )
    assert (rows_by_id[100]["n_words"], rows_by_id[105]["n_words"]) == (0, 150_000)


def test_only_base_rules_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["again"] * 50,
        unique_words + ["again"] * 51,
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    model = fit_quality_model(
        docs_df, create_local_df(spark, [], "doc_id bigint, quality int")
    )
    rows = collect_records(score_quality(docs_df, model))
    assert [row["kept"] for row in rows] == [False, True, True, False]
