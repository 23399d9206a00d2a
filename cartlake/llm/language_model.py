"""Score texts with a hidden Markov language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. States emit
*symbols*. Frequent tokens get dedicated symbols; the rest are hashed by their leading bytes into
buckets (*families*), and a token's probability is that of its family times its smoothed share of
it. The model thus covers the full vocabulary, which stays distributed, with fixed-size matrices.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import from_blobs, lengths_to_offsets, segment_sums, to_blobs
from cartlake.llm.hmm import HiddenMarkovModel
from cartlake.llm.runtime import (
    Columns,
    with_arrow_columns,
    map_batches,
    seeded_sample,
    seeded_sample_predicate,
    slice_by_bytes,
    stage,
)
from cartlake.llm.words import TokenizedTexts

_END_SYMBOL = 0
_NUM_FAMILIES = 2048
_FAMILY_BYTES = 3
_SYMBOL_DTYPE = np.uint16
_SEQUENCE_BYTES = 3 * 2**20

# Sample size for fitting the initial model: number of chunks and tokens per chunk.
_INIT_CHUNKS = 2000
_INIT_TOKENS = 64
_INIT_ITERATIONS = 40


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    Attributes:
        states: Number of hidden states.
        iterations: Baum-Welch passes over all training texts. Training warm-starts from a model
            fitted on a small seeded sample, avoiding the many passes a random start needs.
        word_symbols: Maximum number of tokens with a dedicated symbol.
        min_symbol_count: Minimum count for a token to get a dedicated symbol.
        broadcast_words: Maximum number of tokens whose counts are broadcast. The rest are joined.
            Does not affect scores.
        smoothing: Additive smoothing applied to every count, including that of unknown tokens.
    """

    states: int = 12
    iterations: int = 3
    word_symbols: int = 16_384
    min_symbol_count: int = 10
    broadcast_words: int = 500_000
    smoothing: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            < self.word_symbols
            <= min(self.broadcast_words, 2**16 - _NUM_FAMILIES)
        ):
            raise ValueError(
                "word_symbols must fit into 16 bits and into broadcast_words"
            )
        if self.states < 1 or self.smoothing <= 0:
            raise ValueError("the model needs a state and positive smoothing")


@dataclass(frozen=True)
class _Lexicon:
    """The subset of the vocabulary that is broadcast to tasks.

    Attributes:
        tokens, counts: The most frequent tokens; the first ``own_symbols`` have dedicated symbols.
        masses: Each symbol's count, smoothed for all its tokens. Family symbols come first.
        total, distinct: Total and distinct number of training tokens.
    """

    tokens: pd.Index
    counts: np.ndarray
    own_symbols: int
    masses: np.ndarray
    total: int
    distinct: int


def score_texts(
    docs: DataFrame,
    is_train: Column | bool = True,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) where ``is_train`` is true; score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score`` (the log10 probability of the text under a
    smoothed unigram model and under the HMM) and the HMM's ``perplexity``.

    A null text is treated as empty and has only the end token. Each row is scored separately, so
    ids may be null or duplicated; duplicate rows all count. A null ``is_train`` holds the row out.
    With no training rows, every token is unknown. Other columns are ignored.
    """
    is_held_out = ~F.coalesce(F.lit(is_train), F.lit(False))
    docs = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    token_counts = _count_tokens(docs.where(~F.col("held_out")))
    lexicon = _build_lexicon(token_counts, config)
    encoded = with_arrow_columns(
        docs,
        partial(
            _encode, docs.sparkSession.sparkContext.broadcast(lexicon), config.smoothing
        ),
        ["text"],
        "symbols binary, n_tokens bigint, log_counts double, log_masses double, rare array<bigint>",
    )
    encoded = stage(
        encoded.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    hmm = _train(encoded.where(~F.col("held_out")).select("symbols"), lexicon, config)

    def compute_log_likelihoods(symbols: pa.Array) -> Columns:
        return {
            "log_symbols": hmm.log10_likelihoods(*from_blobs(symbols, _SYMBOL_DTYPE))
        }

    # Rare tokens were encoded as unknown. Correct the scores of those seen in training.
    corrections = (
        encoded.select("row", F.explode("rare").alias("token"))
        .join(token_counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(F.col("count") / config.smoothing + 1)).alias("gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(lexicon.total + config.smoothing * (lexicon.distinct + 1))
    score = F.col("log_symbols") + log_counts - F.col("log_masses")
    return (
        with_arrow_columns(
            encoded,
            compute_log_likelihoods,
            ["symbols"],
            "log_symbols double",
            _SEQUENCE_BYTES // 2,
        )
        .withColumn("n_common", F.col("n_tokens") - F.size("rare"))
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.coalesce("found", F.lit(0))).alias("n_known"),
            F.lit(lexicon.total).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and family of every token, and each text's token offset."""
    words = TokenizedTexts(texts, lower=True)
    families = (words.stem_hashes(_FAMILY_BYTES) % _NUM_FAMILIES).astype(_SYMBOL_DTYPE)
    ends = words.offsets[1:]
    tokens = np.insert(words.hashes.view(np.int64), ends, _END_SYMBOL)
    return tokens, np.insert(families, ends, 0), lengths_to_offsets(words.counts + 1)


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = [
            _tokenize(batch["text"][row_slice])[:2]
            for row_slice in slice_by_bytes(batch["text"])
        ]
        tokens, families = map(np.concatenate, zip(*chunks, strict=True))
        codes, distinct_tokens = pd.factorize(tokens)
        token_families = np.empty(len(distinct_tokens), np.int32)
        token_families[codes] = families
        yield {
            "token": distinct_tokens,
            "family": token_families,
            "count": np.bincount(codes),
        }

    partial_counts = map_batches(
        docs.select("text"), count_batch, "token long, family int, count long"
    )
    return stage(
        partial_counts.groupBy("token", "family").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(token_counts: DataFrame, config: LanguageModelConfig) -> _Lexicon:
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        token_counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    )
    frequencies, n_tokens = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )

    def get_count_cutoff(max_tokens: int) -> int:
        return int(frequencies[np.cumsum(n_tokens) > max_tokens].max(initial=0)) + 1

    common = token_counts.where(
        F.col("count") >= get_count_cutoff(config.broadcast_words)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    common_counts = common["count"].to_numpy()
    symbol_cutoff = max(get_count_cutoff(config.word_symbols), config.min_symbol_count)
    dedicated_counts = common_counts[common_counts >= symbol_cutoff]

    families = token_counts.where(F.col("count") < symbol_cutoff).groupBy("family")
    masses = (
        np.concatenate([np.zeros(_NUM_FAMILIES), dedicated_counts]) + config.smoothing
    )
    for family, count, family_size in families.agg(
        F.sum("count"), F.count("*")
    ).collect():
        masses[family] += count + config.smoothing * family_size
    index = pd.Index(common["token"].to_numpy())
    return _Lexicon(
        index,
        common_counts,
        len(dedicated_counts),
        masses,
        int(frequencies @ n_tokens),
        int(n_tokens.sum()),
    )


def _encode(shared: Broadcast, smoothing: float, texts: pa.Array) -> Columns:
    lexicon: _Lexicon = shared.value
    tokens, families, offsets = _tokenize(texts)
    ranks = lexicon.tokens.get_indexer(tokens)
    is_rare = ranks < 0
    symbols = np.where(
        is_rare | (ranks >= lexicon.own_symbols), families, _NUM_FAMILIES + ranks
    )
    counts = np.zeros(len(tokens))
    counts[~is_rare] = lexicon.counts[ranks[~is_rare]]
    return {
        "symbols": to_blobs(symbols.astype(_SYMBOL_DTYPE), offsets),
        "n_tokens": np.diff(offsets),
        "log_counts": segment_sums(np.log10(counts + smoothing), offsets),
        "log_masses": segment_sums(np.log10(lexicon.masses)[symbols], offsets),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(segment_sums(is_rare, offsets)), tokens[is_rare]
        ),
    }


def _train(
    sequences: DataFrame, lexicon: _Lexicon, config: LanguageModelConfig
) -> HiddenMarkovModel:
    """Run Baum-Welch, summing expected counts per partition and then globally by matrix row."""
    hmm = _fit_initial_model(sequences, lexicon, config)
    state_columns = [f"state_{i}" for i in range(config.states)]
    schema = ", ".join(["row bigint", *(f"{name} double" for name in state_columns)])
    for _ in range(config.iterations):
        partial_counts = sequences.mapInArrow(
            partial(_partition_expected_counts, hmm, ["row", *state_columns]), schema
        )
        row_indices, *sums = (
            partial_counts.groupBy("row").sum(*state_columns).toArrow().columns
        )
        counts = np.zeros((1 + config.states + len(lexicon.masses), config.states))
        counts[row_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums]
        )
        hmm = HiddenMarkovModel.from_counts(counts, np.minimum(lexicon.masses, 1))
    return hmm


def _partition_expected_counts(
    hmm: HiddenMarkovModel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1, len(hmm.start)))
    for batch in batches:
        for row_slice in slice_by_bytes(batch["symbols"], _SEQUENCE_BYTES):
            counts = counts + hmm.expected_counts(
                *from_blobs(batch["symbols"][row_slice], _SYMBOL_DTYPE)
            )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([nonzero_rows, *counts[nonzero_rows].T], names)


def _fit_initial_model(
    sequences: DataFrame, lexicon: _Lexicon, config: LanguageModelConfig
) -> HiddenMarkovModel:
    chunk_bytes = _INIT_TOKENS * np.dtype(_SYMBOL_DTYPE).itemsize
    fraction = 20 * _INIT_CHUNKS * _INIT_TOKENS / max(lexicon.total, 1)
    chunk_starts = F.sequence(F.lit(1), F.length("symbols"), F.lit(chunk_bytes))
    chunks = sequences.where(
        seeded_sample_predicate("symbols", fraction, config.seed)
    ).select(
        F.explode(
            F.transform(
                chunk_starts, lambda pos: F.substring("symbols", pos, chunk_bytes)
            )
        )
    )
    sample = from_blobs(
        seeded_sample(chunks, _INIT_CHUNKS, config.seed).toArrow()[0], _SYMBOL_DTYPE
    )
    # Symbols missing from the sample retain part of their corpus probability.
    prior = lexicon.masses / lexicon.masses.sum() * (1 + len(sample[0]) / 10)

    def fit(group_size: int) -> HiddenMarkovModel:
        hmm = HiddenMarkovModel.random(
            lexicon.masses, config.states, config.seed, group_size
        )
        for _ in range(_INIT_ITERATIONS):
            hmm = HiddenMarkovModel.from_counts(hmm.expected_counts(*sample), prior)
        return hmm

    # Baum-Welch finds a local optimum, so try initializations that favor topics and word order.
    return max(
        map(fit, (2, config.states)),
        key=lambda hmm: hmm.log10_likelihoods(*sample).sum(),
    )
