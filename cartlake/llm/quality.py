"""Score document quality with two heuristic rules and boosted trees over text statistics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import range_mask, segment_sums
from cartlake.llm.boosting import Forest, fit_forest
from cartlake.llm.learning import deduplicate_labels
from cartlake.llm.runtime import Columns, with_arrow_columns, seeded_sample, stage
from cartlake.llm.words import TokenizedTexts, between, combine_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
REPORTED_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is (numerator, denominator, monotonic constraint). The constraint makes the score
# non-decreasing (1), non-increasing (-1) or unconstrained (0) in that feature.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_marks", "word_chars", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_letter_words", "n_words", 1),
    ("n_sentences", "n_words", 0),
    ("n_words", "n_lines", 0),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count, enforced regardless of score.
        max_repeat_percent: Maximum percentage of words in repeated n-grams, regardless of score.
        min_score: Minimum predicted probability of good quality for documents passing both rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> Forest:
    """Train on ``labels.quality`` (1 is good) with a seeded sample of up to ``max_examples`` rows.

    Null labels and labels with no matching document are ignored. If none remain, all scores are 0.5.
    """
    sampled_labels = F.broadcast(
        seeded_sample(deduplicate_labels(labels, "quality"), max_examples, seed)
    )
    examples = with_arrow_columns(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        lambda texts: {"features": list(_build_features(text_statistics(texts)))},
        ["text"],
        "features array<double>",
    )
    # The join can fan out when an id has multiple texts, so apply the limit again.
    sample = seeded_sample(
        stage(examples.drop("text").distinct()), max_examples, seed
    ).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features,
        sample["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
    )


def score_quality(
    docs: DataFrame, model: Forest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``REPORTED_STATS`` of ``text``, plus ``base_failed``, ``kept`` and ``quality_score``.

    Null and empty texts have no words and fail the heuristic rules. Thresholds are inclusive.
    Rows are scored independently without a shuffle, so ids may be null or duplicated. Existing
    columns with these names are replaced, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        stats = text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
        )
        fails_rules = (stats["n_words"] < rules.min_words) | is_repetitive
        score = model.predict(_build_features(stats))
        passes_filter = ~fails_rules & (score >= rules.min_score)
        return stats | {
            "base_failed": fails_rules,
            "kept": passes_filter,
            "quality_score": score,
        }

    stats_schema = ", ".join(f"{name} bigint" for name in REPORTED_STATS)
    score_schema = "base_failed boolean, kept boolean, quality_score double"
    return with_arrow_columns(
        docs, score_batch, ["text"], f"{stats_schema}, {score_schema}"
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text counts. Words are split on ASCII whitespace and are case-sensitive.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in trigrams that repeat within the text.
    """
    words = TokenizedTexts(texts)
    data = words.data
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_letter = is_upper | between(data, "a", "z") | (data >= 0x80)
    punct_positions = np.flatnonzero(between(data, "!", "~") & ~is_letter & ~is_digit)

    def count_per_text(byte_positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(byte_positions, words.bounds))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets)

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = line_starts[has_words]
    line_ends = line_ends[has_words]
    line_text_ids = np.searchsorted(words.bounds, line_starts, side="right")
    line_hashes = pd.Index(
        combine_hashes(line_text_ids, words.byte_hashes(line_starts, line_ends))
    )

    ngram_starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    ngram_hashes = pd.Index(
        combine_hashes(
            words.owners[ngram_starts], words.phrase_hashes(ngram_starts, REPEAT_WINDOW)
        )
    )
    repeat_starts = ngram_starts[ngram_hashes.duplicated(keep=False)]

    continuation_bytes = count_per_text(np.flatnonzero((data & 0xC0) == 0x80))
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.ends - words.starts) - continuation_bytes,
        "n_symbols": count_per_text(
            punct_positions[np.isin(data[punct_positions], list(SYMBOLS.encode()))]
        ),
        "n_capitals": count_per_text(np.flatnonzero(is_upper)),
        "n_digits": count_per_text(np.flatnonzero(is_digit)),
        "n_marks": count_per_text(punct_positions),
        "n_lines": count_per_text(line_starts),
        "n_dup_lines": count_per_text(line_starts[line_hashes.duplicated()]),
        "n_repeat_words": sum_per_text(
            range_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
        ),
        "n_distinct_words": sum_per_text(
            ~pd.Index(combine_hashes(words.owners, words.hashes)).duplicated()
        ),
        "n_letter_words": sum_per_text(is_letter[words.starts]),
        "n_sentences": sum_per_text(np.isin(data[words.ends - 1], list(b".!?"))),
    }


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
