"""Packed records are compact and stay intact across any number of shuffle stages."""

import random
from collections import Counter

import numpy as np
import pytest

from cartlake.llm.packets import Route, lookup_by_hash
from cartlake.llm.postings import MAX_PACKETS
from cartlake.llm.runtime import staging
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import collect_records

DTYPES = {"hash": np.int64, "doc_id": np.int64}


@pytest.mark.parametrize("max_packets", [MAX_PACKETS, 3])
def test_lookup_returns_hash_count_for_each_duplicate(spark, max_packets):
    rng = random.Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(900)] + [7] * 300
    rows = [(rng.choice(hashes), doc_id) for doc_id in range(-500, 1500)]

    def extract_records(batch):
        for chunk in (batch[:100], batch[:0], batch[100:]):
            records = {name: chunk[name].to_numpy() for name in ("hash", "doc_id")}
            _, first_indices, counts = np.unique(
                records["hash"], return_index=True, return_counts=True
            )
            partial_counts = np.bincount(first_indices, counts, len(chunk)).astype(
                np.int32
            )
            yield records | {"n": partial_counts, "delegate": partial_counts > 0}

    def aggregate_counts(representatives, group_ids):
        totals = np.bincount(group_ids, representatives["n"])
        return totals > 1, {"n": totals}

    count_dtypes = {"n": np.int32}
    schema = "hash bigint, doc_id bigint, n int"
    with staging(spark) as stage:
        staged_df = stage(
            create_local_df(spark, rows, "hash bigint, doc_id bigint").repartition(3)
        )
        route = Route(DTYPES | count_dtypes, 20, max_packets)
        actual = collect_records(
            lookup_by_hash(
                staged_df,
                route,
                extract_records,
                aggregate_counts,
                count_dtypes,
                dict,
                schema,
            )
        )
    counts = Counter(key for key, _ in rows)
    expected = [(key, doc_id, counts[key]) for key, doc_id in rows if counts[key] > 1]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_small_chunks_are_coalesced(spark):
    def extract_records(batch):
        for row_id in batch["id"].to_numpy():
            yield {"hash": np.array([row_id << 56]), "delegate": np.ones(1, bool)}

    def match_all(representatives, group_ids):
        return np.ones(len(group_ids), bool), {}

    def count_records(records):
        return {"n": [len(records["hash"])]}

    df = spark.range(100, numPartitions=1)
    route = Route({"hash": np.int64}, 20)
    assert collect_records(
        lookup_by_hash(
            df, route, extract_records, match_all, {}, count_records, "n int"
        )
    ) == [{"n": 100}]


def test_packed_record_size_is_close_to_hash_size():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    route = Route(DTYPES, 64)
    records = {"hash": hashes, "doc_id": 10**12 + np.arange(100_000) // 500}
    packets = route.pack(records, route.addresses(hashes), 0)
    assert sum(map(len, packets["content"])) < 9 * len(hashes)
