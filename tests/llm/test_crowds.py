"""Tests that many similar documents yield few candidate pairs without missing repeated passages."""

import random

from pyspark.sql import functions as F

from cartlake.llm.passages import remove_repeated_passages
from tests.llm.support import make_documents_df, generate_words, collect_records


def deduplicate_passages(spark, texts):
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts]
    return remove_repeated_passages(make_documents_df(spark, rows))


def test_near_duplicates_are_not_chained_with_every_earlier_copy(spark):
    rng = random.Random(8)
    num_groups = 4
    num_copies = 60
    originals = [generate_words(rng, 84) for _ in range(num_groups)]
    # The last four words do not offset the two-edit penalty, so only their own seed matches them.
    texts = [
        [*words[:80], f"x{copy}", f"y{copy}", *words[80:]]
        for copy in range(num_copies)
        for words in originals
    ]
    deduplicated = deduplicate_passages(spark, enumerate(texts))
    removed_counts = {
        row["doc_id"]: row["n_removed"]
        for row in collect_records(deduplicated)
        if row["n_removed"]
    }
    assert removed_counts == dict.fromkeys(range(num_groups, len(texts)), 86)
    chains = spark.read.parquet(*deduplicated.inputFiles()).select(F.explode("chains"))
    assert 0 < chains.count() <= len(texts)


def test_finds_single_matching_templated_document_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr("cartlake.llm.crowds._HOLDING_WORDS", 600)
    monkeypatch.setattr("cartlake.llm.crowds._ASKING_WORDS", 2000)
    rng = random.Random(9)
    header = generate_words(rng, 20)
    footer = generate_words(rng, 20)
    bodies = [generate_words(rng, 21) for _ in range(100)]
    # With every fourth word changed, a copy shares no more seeds with its source than with others.
    bodies += [
        [word if n % 4 else f"x{copy_index}" for n, word in enumerate(words)]
        for copy_index, words in enumerate(bodies[90:])
    ]
    texts = list(enumerate([*header, *words, *footer] for words in bodies))
    rows = collect_records(
        deduplicate_passages(
            spark, [*texts, texts[-1], (109, header), (None, texts[0][1])]
        )
    )
    removed_counts = sorted(
        (row["doc_id"], row["n_removed"]) for row in rows if row["n_removed"]
    )
    assert removed_counts == [(doc_id, 61) for doc_id in (*range(100, 110), 109)]
