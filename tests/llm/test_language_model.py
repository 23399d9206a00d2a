"""Tests that HMM recursions match path enumeration and that the model learns word order."""

import math
import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.hmm import HiddenMarkovModel
from cartlake.llm.language_model import LanguageModelConfig, score_texts
from tests.llm.support import (
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    with_conflicting_columns,
)

NUM_STATES = 3
HMM = HiddenMarkovModel.random(np.array([1.0, 2.0, 3.0, 4.0]), NUM_STATES, seed=1)
SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3], [], [1, 0, 3, 3, 2]]
PACKED_SEQUENCES = np.array(
    [symbol for seq in SEQUENCES for symbol in seq]
), lengths_to_offsets([2, 1, 5, 0, 5])
SMALL_MODEL = LanguageModelConfig(states=6, iterations=2, word_symbols=30)


def enumerate_state_paths(symbols):
    """Yield every hidden state path and its joint probability with ``symbols``."""
    for path in product(range(NUM_STATES), repeat=len(symbols)):
        transition_prob = math.prod(
            HMM.moves[transition] for transition in pairwise(path)
        )
        yield path, HMM.start[path[0]] * transition_prob * math.prod(
            HMM.emissions[symbols, path]
        )


def make_corpus():
    """Build synthetic sentences with a fixed word order (shuffled from ID 140), plus edge cases."""
    rng, rows = random.Random(8), []
    for doc_id in range(160):
        words = [
            f"{word_class}{rng.randrange(8)}"
            for word_class in ("who", "does", "it") * 20
        ]
        words.append(f"rare{rng.randrange(100)}")
        doc_words = rng.sample(words, len(words)) if doc_id >= 140 else words
        rows.append((doc_id, " ".join(doc_words)))
    return rows + make_edge_case_rows(200)


@pytest.fixture(scope="module")
def scored(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_corpus()), "held_out", "symbols", "token", "score"
    )
    return collect_records(score_texts(docs, F.col("doc_id") < 120, SMALL_MODEL))


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(seq))) if seq else 0
        for seq in SEQUENCES
    ]
    assert HMM.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((1 + NUM_STATES + len(HMM.emissions), NUM_STATES))
    for symbols in filter(None, SEQUENCES):
        likelihood = sum(
            probability for _, probability in enumerate_state_paths(symbols)
        )
        for path, probability in enumerate_state_paths(symbols):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(1 + NUM_STATES + s for s in symbols),
            ]
            np.add.at(expected, (row_indices, [*path, *path]), probability / likelihood)
    assert HMM.expected_counts(*PACKED_SEQUENCES) == pytest.approx(expected, abs=1e-5)


def test_held_out_text_scores_above_baseline_and_shuffled_text(scored):
    rows_by_id = index_by_key(scored)
    ordered, shuffled = (
        [rows_by_id[n] for n in ids] for ids in (range(120, 140), range(140, 160))
    )
    assert all(
        row["held_out"] and row["score"] > row["base_score"] + 15 for row in ordered
    )
    assert min(row["score"] for row in ordered) > max(row["score"] for row in shuffled)


def test_edge_case_rows_get_finite_scores(scored):
    rows_by_id = index_by_key(scored)
    assert len(scored) == len(make_corpus())
    assert all(
        -math.inf < row["score"] < 0 and row["train_tokens"] == 120 * 62
        for row in scored
    )
    assert {
        (rows_by_id[n]["n_tokens"], rows_by_id[n]["score"]) for n in (200, 201, 202)
    } == {(1, rows_by_id[200]["score"])}
    assert (rows_by_id[205]["n_tokens"], rows_by_id[205]["n_known"]) == (150_001, 1)
    assert rows_by_id[None]["held_out"]


def test_scores_are_independent_of_broadcast_threshold_and_partitioning(spark, scored):
    docs = make_documents_df(spark, make_corpus()[:160]).repartition(5)
    rescored = score_texts(
        docs, F.col("doc_id") < 120, replace(SMALL_MODEL, broadcast_words=30)
    )
    expected_by_id = index_by_key(scored)
    assert all(
        row == pytest.approx(expected_by_id[row["doc_id"]], rel=1e-4)
        for row in collect_records(rescored)
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = collect_records(
        score_texts(make_documents_df(spark, [(1, "two words")]), False, SMALL_MODEL)
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and -math.inf < row["score"] < 0
