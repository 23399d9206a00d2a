"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from cartlake.llm import jaccard_join as join_module
from cartlake.llm import metric_space
from cartlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def get_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size, 0) + 1)
        if words
    }


def build_adjacency_matrix(sets, threshold):
    is_similar = [
        [bool(a) and len(a & b) >= threshold * len(a | b) for b in sets] for a in sets
    ]
    return np.array(is_similar) & ~np.eye(len(sets), dtype=bool)


def cluster_by_brute_force(rows, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    adjacency = build_adjacency_matrix(shingle_sets, similarity.ratio)
    reachable = adjacency | np.eye(len(rows), dtype=bool)
    for _ in range(len(rows).bit_length()):
        reachable = reachable @ reachable
    ids = np.array([doc_id for doc_id, _ in rows])
    return [
        (
            ids[n],
            len(shingle_sets[n]),
            min(set(ids[reachable[n]]) - {None}, default=None),
            int(adjacency[n].sum()),
        )
        for n in range(len(rows))
    ]


def make_corpus():
    """Build a corpus with dense and loose clusters, a long chain, a shared passage and short texts."""
    rng = random.Random(4)
    template, loose_template, chain_words, passage = (
        generate_words(rng, size) for size in (150, 90, 100, 60)
    )
    texts = [template + [f"id{n}"] for n in range(30)]
    texts += [
        replace_random_words(rng, template, rng.randrange(1, 5)) for _ in range(20)
    ]
    texts += [
        replace_random_words(rng, loose_template, rng.randrange(4)) for _ in range(40)
    ]
    texts += [
        chain_words := replace_random_words(rng, chain_words, 1) for _ in range(30)
    ]
    texts += [passage + generate_words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(9), vocabulary=2) for _ in range(40)]
    texts += [generate_words(rng, 40) for _ in range(10)]
    # Overlaps of 17/20 four-word shingles and 16/20 five-word shingles equal the thresholds exactly.
    for full_length, prefix_length in ((23, 20), (23, 19), (24, 20), (24, 19)):
        texts += [words := generate_words(rng, full_length), words[:prefix_length]]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    texts += [text.upper() for text in rng.sample(texts, 10)] + rng.choices(texts, k=20)
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (3, texts[3]), (5, texts[9])]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(4, 0.85, region_load=25_000)],
    ids=["whole regions", "cells and tiles"],
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    rows = make_corpus()
    joined = jaccard_join(make_documents_df(spark, rows), similarity)
    actual = collect_sorted_tuples(
        joined, "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert sorted(actual, key=str) == sorted(
        cluster_by_brute_force(rows, similarity), key=str
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(12)
    template = generate_words(rng, 150)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, template, 1)))
        for doc_id in range(1500)
    ]
    input_row_counts = []
    original_map_groups = join_module.map_groups

    def map_groups_spy(regions, *args):
        input_row_counts.append(regions.count())
        return original_map_groups(regions, *args)

    monkeypatch.setattr(join_module, "map_groups", map_groups_spy)
    joined = jaccard_join(
        make_documents_df(spark, rows), SimilarityConfig(region_load=100_000)
    )
    assert collect_sorted_tuples(joined, "component_id", "n_links") == [
        (0, len(rows) - 1)
    ] * len(rows)
    assert input_row_counts[0] < len(rows)


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(19, 20), Fraction(1)])
def test_pivot_partitioning_preserves_all_links(monkeypatch, threshold):
    rng = random.Random(1)
    sets = [np.arange(start := rng.randrange(400), start + 200) for _ in range(150)]
    partition_sizes = []
    original_overlaps = metric_space.overlaps
    monkeypatch.setattr(
        metric_space,
        "overlaps",
        lambda s: partition_sizes.append(len(s)) or original_overlaps(s),
    )
    adjacency = metric_space.adjacency_matrix(sets, threshold)
    assert (
        adjacency
        == build_adjacency_matrix([set(members) for members in sets], threshold)
    ).all()
    assert sum(size**2 for size in partition_sizes) < len(sets) ** 2 / 2


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    words = generate_words(random.Random(6), 200)
    near_duplicate = " ".join([*words, "more"])
    rows = [
        (30, " ".join(words)),
        (20, near_duplicate),
        (40, near_duplicate),
        (None, near_duplicate),
        *make_edge_case_rows(0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "digest", "group", "component_id"
    )
    deduplicated = collect_records(drop_near_duplicates(docs))
    expected = {(20, near_duplicate), *make_edge_case_rows(0)}
    assert sorted(((r["doc_id"], r["text"]) for r in deduplicated), key=str) == sorted(
        expected, key=str
    )
    assert list(deduplicated[0]) == docs.columns and {
        row["digest"] for row in deduplicated
    } == {"mine"}
