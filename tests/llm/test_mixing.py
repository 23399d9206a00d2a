"""Allocations follow the Sainte-Lague method, and the mix meets its targets overall and per shard."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.apportionment import capped_shares, sainte_lague
from cartlake.llm.mixing import MixConfig, mix_sources, extract_mixed_texts
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.scratch import materialize
from tests.llm.support import (
    make_edge_case_rows,
    collect_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1, "rich": 5, "tiny": 5, None: 2, "absent": 3, "unwanted": 0}
MIX = MixConfig(scale=1.0, block_tokens=16, tolerance=0.01, shard_blocks=100)


def make_corpus():
    rng = random.Random(2)
    sources = (
        ["hot"] * 150
        + ["rich"] * 140
        + ["tiny"] * 2
        + [None] * 80
        + ["unwanted", "other"]
    )
    return [
        (doc_id, " ".join(f"{doc_id}.{i}" for i in range(rng.randrange(120))), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    return materialize(
        mix_sources(create_local_df(spark, make_corpus(), SCHEMA), WEIGHTS, MIX)
    )


@given(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 25)), max_size=6),
)
@settings(deadline=None, max_examples=300)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    weights = [Fraction(w) for w, _ in parties]
    limits = [limit for _, limit in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i in range(len(parties)) if weights[i] and allocated[i] < limits[i]
        ]:
            allocated[
                max(eligible, key=lambda i: weights[i] / (2 * allocated[i] + 1))
            ] += 1
    assert sainte_lague(seats, weights, limits) == allocated


def test_capped_shares_redistributes_excess_within_limits():
    weights = list(map(Fraction, (5, 2, 1)))
    assert capped_shares(Fraction(80), weights, [10, 30, 100]) == [10, 30, 40]
    assert capped_shares(Fraction(80), weights, [10, 30, 5]) == [10, 30, 5]


def test_each_source_is_within_one_block_of_target(mixed):
    rows = collect_records(mixed)
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row["source"]] += row["taken"]
        assert row["taken"] <= MIX.max_epochs * row["size"]
    targets = {row["source"]: row["target"] for row in rows}
    sizes = {row["source"]: row["source_size"] for row in rows}
    assert all(
        abs(sampled_tokens[source] - target) < MIX.block_tokens
        for source, target in targets.items()
    )
    assert targets["rich"] == pytest.approx(5 * targets["hot"]) == 2.5 * targets[None]
    assert sampled_tokens["tiny"] == 2 * sizes["tiny"]
    assert (
        sampled_tokens["unwanted"],
        sampled_tokens["other"],
        sizes.pop("other"),
    ) == (0, 0, None)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_blocks_have_equal_size_and_shards_meet_quotas(mixed):
    block_sizes = Counter()
    word_counts = Counter()
    shards = {}
    for row in collect_records(extract_mixed_texts(mixed)):
        positions = range(row["start"], row["start"] + row["n_tokens"])
        assert row["text"].split() == [
            f"{row['doc_id']}.{position}" for position in positions
        ]
        block_sizes[row["source"], row["seat"]] += row["n_tokens"]
        word_counts.update((row["source"], word) for word in row["text"].split())
        shards.setdefault(row["shard"], set()).add((row["source"], row["seat"]))
    assert {size for (source, _), size in block_sizes.items() if source != "tiny"} == {
        MIX.block_tokens
    }
    assert {count for (source, _), count in word_counts.items() if source == "hot"} == {
        1
    }
    sizes, targets = (
        dict(collect_sorted_tuples(mixed, "source", name))
        for name in ("source_size", "target")
    )
    assert sum(source == "rich" for source, _ in word_counts) == sizes["rich"]
    for shard in sorted(shards)[:-1]:
        block_counts = Counter(source for source, _ in shards[shard])
        for source, target in targets.items():
            assert (
                abs(
                    block_counts[source]
                    - MIX.shard_blocks * target / sum(targets.values())
                )
                <= 1
            )


def test_sampling_depends_on_seed_but_not_row_order(spark, mixed):
    docs_df = create_local_df(spark, make_corpus()[::-1], SCHEMA).repartition(7)
    baseline = collect_sorted_tuples(mixed, "doc_id", "taken")
    assert (
        collect_sorted_tuples(mix_sources(docs_df, WEIGHTS, MIX), "doc_id", "taken")
        == baseline
    )
    reseeded_config = MixConfig(**vars(MIX) | {"seed": 1})
    assert (
        collect_sorted_tuples(
            mix_sources(docs_df, WEIGHTS, reseeded_config), "doc_id", "taken"
        )
        != baseline
    )


def test_mixing_handles_edge_case_rows(spark):
    docs_df = create_local_df(
        spark, [(*row, "only") for row in make_edge_case_rows(0)], SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "size", "own", "plan", "start", "quota", "bucket"
    )
    rows = collect_records(mix_sources(docs_df, {"only": 1}, MixConfig(scale=3)))
    assert sorted(row["size"] for row in rows) == [0, 0, 0, 1, 2, 2, 2, 2, 4, 150_000]
    assert all(
        row["taken"] == 2 * row["size"] and row["plan"] == "mine" for row in rows
    )
    assert extract_mixed_texts(mix_sources(docs_df.limit(0), {})).isEmpty()
