"""Find the small fraction of fingerprints that occur more than once in a corpus.

Most phrases are unique, and one row per phrase would be far larger than the input. Postings are
therefore shuffled as binary packets per bucket, and only duplicates are expanded into rows.

A large corpus has more buckets than a batch has postings, so a single shuffle would put only one
posting in each packet. Instead, postings are routed through shuffle hops, each of which sets one
digit of the bucket id. One hop handles 16 GiB of text, two 64 TiB, and three 256 PiB.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import from_blobs, run_starts, to_blobs
from cartlake.llm.runtime import (
    Columns,
    Store,
    map_batches,
    map_groups,
    slice_by_bytes,
    stage,
)

type Postings = Mapping[str, np.ndarray]

# Target bytes of input text per bucket.
BUCKET_TEXT_BYTES = 4 * 2**20
# Maximum fan-out: the number of packets a batch or bucket is split into per hop.
MAX_PACKETS = 4096

_MIN_BUCKETS_PER_CORE = 8
_SPARK_TYPES = {np.int64: "bigint", np.int32: "int"}


def repeated_postings(
    docs: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    payload_dtypes: Mapping[str, type],
    max_packets: int = MAX_PACKETS,
) -> DataFrame:
    """Return the postings whose ``hash`` occurs at least twice, with their payload columns.

    ``extract_postings`` returns the postings for a batch of ``docs``, which must have a ``text``
    column. ``max_packets`` only controls the number of hops and does not affect the result.
    """
    docs = ensure_deterministic_order(docs)
    base, num_hops = hop_digits(_bucket_count(docs), max_packets)
    dtypes = {"hash": np.int64, **payload_dtypes}
    packed_dtypes = {**dtypes, "repeated": np.bool_}

    def partition_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = [
            extract_postings(batch[row_slice])
            for row_slice in slice_by_bytes(batch["text"])
        ]
        postings = {
            name: np.concatenate([chunk[name] for chunk in chunks]).astype(
                dtype, copy=False
            )
            for name, dtype in dtypes.items()
        }
        yield _partition_postings(
            postings, batch["sender"][0].as_py(), base, num_hops, 0
        )

    def unpack(bucket: pa.Table) -> Postings:
        return {
            name: from_blobs(bucket[name], dtype)[0]
            for name, dtype in packed_dtypes.items()
        }

    def repartition_bucket(hop: int, bucket: pa.Table) -> Columns:
        # Shuffle order is nondeterministic, so sort to make a retried task emit identical packets.
        postings = unpack(bucket.sort_by("sender"))
        return _partition_postings(
            postings, bucket["bucket"][0].as_py(), base, num_hops, hop
        )

    def select_duplicates(bucket: pa.Table) -> Columns:
        postings = unpack(bucket)
        is_duplicate = (
            pd.Index(postings["hash"]).duplicated(keep=False) | postings["repeated"]
        )
        return {name: postings[name][is_duplicate] for name in dtypes}

    packet_schema = "bucket bigint, sender bigint" + "".join(
        f", {name} binary" for name in packed_dtypes
    )
    output_schema = ", ".join(
        f"{name} {_SPARK_TYPES[dtype]}" for name, dtype in dtypes.items()
    )
    docs_with_sender = docs.withColumn(
        "sender", F.xxhash64(F.monotonically_increasing_id())
    )
    packets = map_batches(docs_with_sender, partition_batch, packet_schema)
    for hop in range(1, num_hops):
        packets = map_groups(
            packets, "bucket", partial(repartition_bucket, hop), packet_schema
        )
    return map_groups(
        packets.drop("sender"), "bucket", select_duplicates, output_schema
    )


def _partition_postings(
    postings: Postings, sender: int, base: int, num_hops: int, hop: int
) -> Columns:
    """Partition postings into buckets whose ids differ from the sender's only in this hop's digit.

    Only the first posting of each hash is routed by that hash's digit. The rest are already known
    duplicates and are salted across all digits, so that a hot hash does not cause bucket skew.
    """
    codes, _ = pd.factorize(postings["hash"])
    is_duplicate = (np.bincount(codes)[codes] > 1) | postings.get("repeated", False)
    is_first = run_starts(np.maximum.accumulate(codes))
    place_value = base**hop
    digits = (
        postings["hash"] // place_value + np.where(is_first, 0, np.arange(len(codes)))
    ) % base
    order = np.argsort(digits.astype(np.min_scalar_type(base)), kind="stable")
    starts = np.flatnonzero(run_starts(digits[order]))
    offsets = np.append(starts, len(order))
    other_digits = sender % base**num_hops - sender // place_value % base * place_value
    columns = {**postings, "repeated": is_duplicate}
    return {
        "bucket": other_digits + digits[order[starts]] * place_value,
        "sender": np.full(len(starts), sender),
        **{name: to_blobs(values[order], offsets) for name, values in columns.items()},
    }


def hop_digits(num_buckets: int, max_base: int) -> tuple[int, int]:
    """Return the base and minimum number of digits needed to address ``num_buckets`` buckets."""
    if max_base < 2:
        raise ValueError("a hop needs at least two packets")
    num_digits = 1
    while max_base**num_digits < num_buckets:
        num_digits += 1
    return min(max_base, math.ceil(num_buckets ** (1 / num_digits))), num_digits


def _bucket_count(docs: DataFrame) -> int:
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        _MIN_BUCKETS_PER_CORE * num_cores, math.ceil(text_bytes / BUCKET_TEXT_BYTES)
    )


def ensure_deterministic_order(docs: DataFrame, store: Store = stage) -> DataFrame:
    """Materialize shuffled or non-file input so that retried tasks read identical batches."""
    plan = docs._jdf.queryExecution().executedPlan().toString()
    return store(docs) if "Exchange" in plan or not docs.inputFiles() else docs
