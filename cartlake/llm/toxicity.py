"""A toxicity classifier trained with positive-unlabeled (PU) learning.

Moderation labels toxic texts but rarely non-toxic ones. Unlabeled text is a mixture of both with a
known toxic fraction, the class *prior*, so the loss on non-toxic texts can be estimated as the loss
on unlabeled texts minus the toxic texts' contribution. Clamping that estimate at zero prevents
overfitting (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
NeurIPS 2017).

The model is linear in the densities of selected *terms*: words and word prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.learning import Adam, sigmoid
from cartlake.llm.runtime import (
    Columns,
    with_arrow_columns,
    map_batches,
    seeded_sample,
    seeded_sample_predicate,
    slice_by_bytes,
    stage,
)
from cartlake.llm.words import TokenizedTexts, alphanumeric, combine_hashes
from cartlake.operators.rows import union_all

_STEM_BYTES = (4, 5)
# Smoothing added to each text's word count, so that a single word cannot dominate a short text.
_PADDING_WORDS = 30
# Minimum term purity, on a scale from the term's base rate (0) to that of a toxic-only term (1).
_MIN_PURITY = 0.4
_INITIAL_BIAS = -4.0
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and hyperparameters for training.

    Attributes:
        max_toxic, max_unlabelled: The sizes of the seeded training samples.
        max_terms: The maximum number of terms used as features.
        min_evidence: The minimum log-likelihood ratio for a term being more common in toxic texts.
        sparsity: The L1 penalty, divided by each term's ratio and by the number of toxic examples.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 25_000
    max_terms: int = 2_000
    min_evidence: float = 1.0
    sparsity: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a non-negative weight per term hash and a bias (the baseline logit)."""

    terms: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = _term_density_matrix(texts, self.terms)
        return sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text), labeling rows with a doc_id in ``positives`` toxic.

    ``prior`` is the fraction of toxic texts in ``docs``. Features come from the text only. Null IDs
    never match, and duplicate rows count once. With no positive examples, all scores are near 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be a share")
    docs = docs.select("doc_id", "text")
    toxic_ids = seeded_sample(
        positives.select("doc_id").distinct(), config.max_toxic, config.seed
    )
    fraction = config.max_unlabelled / max(docs.count(), 1)
    docs_by_label = {
        True: docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi"),
        False: docs.where(
            seeded_sample_predicate(F.struct("doc_id", "text"), fraction, config.seed)
        ),
    }
    sample = union_all(
        df.withColumn("toxic", F.lit(label)) for label, df in docs_by_label.items()
    )
    sample = stage(sample.distinct())
    terms, evidence = _select_discriminative_terms(sample, prior, config)

    def featurize(texts: pa.Array) -> Columns:
        rows, columns, values = _term_density_matrix(texts, terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array) for array in (columns, values)
        )
        return dict(zip(("columns", "values"), list_arrays, strict=True))

    features = with_arrow_columns(
        sample, featurize, ["text"], "columns array<int>, values array<double>"
    )
    max_examples = config.max_toxic + config.max_unlabelled
    examples = seeded_sample(features.drop("text"), max_examples, config.seed).toArrow()
    return ToxicityModel(
        terms, *_minimize_risk(examples, prior, config.sparsity / evidence)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a 0-1 ``score`` for each full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts get the model's minimum score. Rows are scored independently and without
    a shuffle, so IDs may be null or duplicated. Existing columns with these names are overwritten.
    Empty input gives empty output.
    """
    scored = with_arrow_columns(
        docs, lambda texts: {"score": model.scores(texts)}, ["text"], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def non_negative_risk(
    logits: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Estimate the loss on a fully labeled corpus and its gradient with respect to the logits.

    Positives (toxic texts) use the logistic loss. Negatives use twice their score: their risk is
    a difference of two estimates, where an unbounded loss would amplify the sampling error.
    """
    positive_weights = prior * is_toxic / max(is_toxic.sum(), 1)
    negative_weights = ~is_toxic / max((~is_toxic).sum(), 1) - positive_weights
    scores = sigmoid(logits)
    negative_risk = 2 * negative_weights @ scores
    negative_grads = 2 * negative_weights * scores * (1 - scores) * (negative_risk > 0)
    risk = positive_weights @ np.logaddexp(0, -logits) + max(negative_risk, 0)
    return risk, positive_weights * (scores - 1) + negative_grads


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = TokenizedTexts(texts, lower=True, word_bytes=alphanumeric)
    text_ids, hashes = [words.owners], [words.hashes]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        text_ids.append(words.owners[long_words])
        hashes.append(
            words.byte_hashes(words.starts[long_words], words.starts[long_words] + size)
        )
    return np.concatenate(text_ids), np.concatenate(hashes).view(np.int64), words.counts


def _term_density_matrix(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term densities (tanh of occurrences per 100 words) as COO rows, columns and values."""
    text_ids, hashes, word_counts = _extract_terms(texts)
    term_ids = terms.get_indexer(hashes)
    cells, term_counts = np.unique(
        (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    rows = cells >> 32
    return rows, cells & 0xFFFFFFFF, _term_density(term_counts, word_counts[rows])


def _term_density(term_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.tanh(100 * term_counts / (word_counts + _PADDING_WORDS))


def _select_discriminative_terms(
    sample: DataFrame, prior: float, config: ToxicityTrainingConfig
) -> tuple[pd.Index, np.ndarray]:
    """Return the terms most overrepresented in toxic texts and their log-likelihood ratios."""

    def sum_term_densities(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_by_bytes(batch["text"]):
            text_ids, hashes, word_counts = _extract_terms(batch["text"][chunk])
            _, first_indices, term_counts = np.unique(
                combine_hashes(text_ids, hashes.view(np.uint64)),
                return_index=True,
                return_counts=True,
            )
            densities = _term_density(term_counts, word_counts[text_ids[first_indices]])
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                text_ids[first_indices]
            ]
            term_ids, terms = pd.factorize(hashes[first_indices])
            by_label = {
                "toxic": densities * is_toxic,
                "unlabelled": densities * ~is_toxic,
            }
            yield {"term": terms} | {
                name: np.bincount(term_ids, v) for name, v in by_label.items()
            }

    label_counts = dict(sample.groupBy("toxic").count().collect())
    observed = F.sum("toxic")
    # Floor the expectation: the corpus includes toxic texts even if the sample missed their terms.
    expected = (
        F.sum("unlabelled") * label_counts.get(True, 0) / label_counts.get(False, 1)
    )
    expected = F.greatest(expected, prior * observed)
    evidence = observed * F.log(F.try_divide(observed, expected)) - observed + expected
    is_pure = prior * (observed - expected) > _MIN_PURITY * (1 - prior) * expected
    top_terms = (
        map_batches(
            sample, sum_term_densities, "term bigint, toxic double, unlabelled double"
        )
        .groupBy("term")
        .agg(F.when(is_pure, F.round(evidence, 6)).alias("evidence"))
        .where(F.col("evidence") > config.min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(config.max_terms)
        .toArrow()
    )
    return pd.Index(top_terms["term"].to_numpy()), top_terms["evidence"].to_numpy()


def _minimize_risk(
    examples: pa.Table, prior: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    is_toxic = examples["toxic"].to_numpy()
    rows = pc.list_parent_indices(examples["columns"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    weights = np.zeros(len(penalties))
    bias = np.array([_INITIAL_BIAS])
    optimizer = Adam([weights, bias])
    penalties = penalties / max(is_toxic.sum(), 1)
    for step in range(_TRAINING_STEPS):
        logits = bias + np.bincount(rows, values * weights[columns], len(is_toxic))
        _, logit_grads = non_negative_risk(logits, is_toxic, prior)
        weight_grads = (
            np.bincount(columns, values * logit_grads[rows], len(weights)) + penalties
        )
        optimizer.step(
            [weight_grads, logit_grads.sum()],
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
