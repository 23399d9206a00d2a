"""Exactly the postings with a duplicate hash are returned, for any number of shuffle stages."""

import random
from collections import Counter

import numpy as np
import pytest

from cartlake.llm.postings import MAX_PACKETS, repeated_postings
from cartlake.llm.words import TokenizedTexts
from tests.llm.support import make_documents_df, generate_words, collect_records

RNG = random.Random(3)
TEXTS = [
    " ".join(generate_words(RNG, 60, vocabulary=9_000) + ["often"] * 30)
    for _ in range(150)
]
TEXTS += [None, "", "twice twice", "alone"]
PAYLOAD_DTYPES = {"doc_id": np.int64, "start": np.int32}


def make_word_postings_fn():
    """Return a postings extractor, defined locally because workers cannot import this module."""

    def extract_postings(batch):
        words = TokenizedTexts(batch["text"])
        return {
            "hash": words.hashes,
            "doc_id": batch["doc_id"].to_numpy()[words.owners],
            "start": np.arange(len(words)) - words.offsets[words.owners],
        }

    return extract_postings


@pytest.mark.parametrize("max_packets", [MAX_PACKETS, 7, 3])
def test_repeated_postings_match_reference_word_counts(spark, max_packets):
    docs_df = make_documents_df(spark, enumerate(TEXTS))
    postings = collect_records(
        repeated_postings(docs_df, make_word_postings_fn(), PAYLOAD_DTYPES, max_packets)
    )
    words_by_doc = [(text or "").split() for text in TEXTS]
    counts = Counter(word for words in words_by_doc for word in words)
    assert sorted((row["doc_id"], row["start"]) for row in postings) == [
        (doc_id, start)
        for doc_id, words in enumerate(words_by_doc)
        for start, word in enumerate(words)
        if counts[word] > 1
    ]


def test_null_and_empty_texts_produce_no_postings(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "")])
    assert (
        collect_records(
            repeated_postings(
                docs_df, make_word_postings_fn(), PAYLOAD_DTYPES, max_packets=3
            )
        )
        == []
    )
