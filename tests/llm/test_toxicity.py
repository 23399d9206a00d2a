"""Positive-unlabelled learning detects toxic texts from a few labelled positives."""

import random

import numpy as np
import pytest

from cartlake.llm.toxicity import fit_toxicity_model, non_negative_risk, score_toxicity
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import (
    index_by_key,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

# Synthetic insults, injected into one in five texts.
INSULTS = ["grumbnik", "snarfhead", "Blorp!", "zurgling", "zurgled"]


def make_corpus(size):
    rng = random.Random(10)
    for doc_id in range(size):
        words = generate_words(rng, rng.randrange(40, 200), vocabulary=800)
        if doc_id % 5 == 0:
            words += rng.choices(INSULTS, k=2 + len(words) // 60)
        yield doc_id, " ".join(words)


def test_risk_estimates_fully_supervised_loss():
    toxic = np.array([2.0, -1.0])
    non_toxic = np.array([-3.0, 0.5, -2.0, -1.0, -4.0, 1.0])
    logits = np.concatenate([toxic, toxic, non_toxic])
    is_labelled = np.arange(len(logits)) < 2
    risk, gradient = non_negative_risk(logits, is_labelled, prior=0.25)
    supervised_loss = (
        np.logaddexp(0, -toxic).sum() + (2 / (1 + np.exp(-non_toxic))).sum()
    )
    assert risk == pytest.approx(supervised_loss / 8)
    perturbation = 1e-7 * np.random.default_rng(0).normal(size=len(logits))
    risk_delta = non_negative_risk(logits + perturbation, is_labelled, 0.25)[0] - risk
    assert risk_delta == pytest.approx(gradient @ perturbation, rel=1e-4)


def test_risk_stays_non_negative_when_overfitting():
    is_labelled = np.array([True, False, False])
    risk, gradient = non_negative_risk(
        np.array([9.0, -9.0, -9.0]), is_labelled, prior=0.3
    )
    assert 0 < risk < 1e-3 and not gradient[~is_labelled].any()


def test_detects_unlabelled_and_unseen_toxic_texts(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_corpus(1000), *make_edge_case_rows(-10)]),
        "score",
        "toxic",
    )
    positives_df = create_local_df(
        spark, zip([*range(0, 800, 15), 0, None, 5000]), "doc_id bigint"
    )
    model = fit_toxicity_model(docs_df.filter("doc_id < 800"), positives_df, prior=0.2)
    rows = collect_records(score_toxicity(docs_df, model))
    rows_by_id = index_by_key(rows)
    for ids in (range(800), range(800, 1000)):
        assert (
            np.mean(
                [rows_by_id[doc_id]["predicted"] == (doc_id % 5 == 0) for doc_id in ids]
            )
            >= 0.99
        )
    assert len(rows) == 1000 + len(make_edge_case_rows(0))
    assert (
        0
        < rows_by_id[-10]["score"]
        == rows_by_id[-9]["score"]
        == min(row["score"] for row in rows)
    )
    assert not any(
        rows_by_id[doc_id]["predicted"] for doc_id, _ in make_edge_case_rows(-10)
    )


def test_scores_stay_low_without_labelled_positives(spark):
    docs_df = make_documents_df(spark, make_corpus(20))
    model = fit_toxicity_model(docs_df, docs_df.limit(0), prior=0.2)
    assert all(
        row["score"] < 0.05 for row in collect_records(score_toxicity(docs_df, model))
    )
