"""Shuffle and group billions of small records without creating a Spark row for each.

Records are stored as integer columns. Records with the same destination bucket are shuffled as one
packet, split into byte planes so that the bytes they share compress away. When there are too many
destinations to fill the packets, the shuffle runs in multiple hops, as described in ``postings``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.arrays import factorize, lengths_to_offsets
from cartlake.llm.postings import MAX_PACKETS, hop_digits
from cartlake.llm.runtime import Columns, map_batches, map_groups

type Records = dict[str, np.ndarray]

# Target number of records per bucket.
BUCKET_RECORDS = 2**18
PACKET_SCHEMA = "bucket bigint, sender bigint, size int, content binary"

# Each chunk emits one packet per bucket, so coalesce small chunks until they reach this size.
_CHUNK_RECORDS = BUCKET_RECORDS
_MIN_BUCKETS_PER_CORE = 8
_CODEC = "zstd"
# This level skips entropy coding, which does not help compress hashes.
_CODEC_LEVEL = -1


def take_records(records: Records, indices: np.ndarray) -> Records:
    return {name: column[indices] for name, column in records.items()}


@dataclass(frozen=True)
class Route:
    """Shuffles records with the given column ``types`` into about ``buckets`` buckets."""

    types: Mapping[str, type]
    buckets: int
    max_packets: int = MAX_PACKETS

    @classmethod
    def of(
        cls, spark: SparkSession, dtypes: Mapping[str, type], num_records: int
    ) -> "Route":
        """Create a route with enough buckets for about ``num_records`` records."""
        min_buckets = _MIN_BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
        return cls(dtypes, max(min_buckets, math.ceil(num_records / BUCKET_RECORDS)))

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its high bits."""
        return (((hashes.view(np.uint64) >> 32) * np.uint64(self.buckets)) >> 32).view(
            np.int64
        )

    def pack(
        self, records: Records, bucket_ids: np.ndarray, sender: int, hop: int = 0
    ) -> Columns:
        """Serialize records into ``PACKET_SCHEMA`` rows for one hop towards their buckets."""
        base, num_hops = hop_digits(self.buckets, self.max_packets)
        records, dtypes = records | {"address": bucket_ids}, self._types(hop)
        if hop + 1 < num_hops:
            modulus = base ** (hop + 1)
            bucket_ids = bucket_ids % modulus + (
                sender % base**num_hops - sender % modulus
            )
        codes, buckets = pd.factorize(bucket_ids, size_hint=self.max_packets)
        order = np.argsort(
            codes.astype(np.min_scalar_type(len(buckets))), kind="stable"
        )
        planes = np.empty((_record_bytes(dtypes), len(order)), np.uint8)
        columns = (
            records[name].astype(dtype, copy=False) for name, dtype in dtypes.items()
        )
        ordered = (
            values for column in columns for values in _reordered_planes(column, order)
        )
        for plane, values in zip(planes, ordered, strict=True):
            plane[:] = values
        sizes = np.bincount(codes)
        codec = pa.Codec(_CODEC, _CODEC_LEVEL)
        payloads = [
            codec.compress(planes[:, start : start + size].ravel(), asbytes=True)
            for start, size in zip(lengths_to_offsets(sizes).tolist(), sizes.tolist())
        ]
        senders = np.full(len(sizes), sender)
        return {
            "bucket": buckets,
            "sender": senders,
            "size": sizes,
            "content": payloads,
        }

    def deliver(
        self,
        packets_df: DataFrame,
        reduce_fn: Callable[[Records, int], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and apply ``reduce_fn`` to each bucket's records and bucket ID.

        ``schema`` is the schema of the rows that ``reduce_fn`` returns.
        """
        last_hop = hop_digits(self.buckets, self.max_packets)[1] - 1

        def forward_bucket(hop: int, bucket: pa.Table) -> Columns:
            records = self._unpack(bucket, hop)
            return self.pack(
                records, records["address"], bucket["bucket"][0].as_py(), hop + 1
            )

        def reduce_bucket(bucket: pa.Table) -> Columns:
            return reduce_fn(
                self._unpack(bucket, last_hop), bucket["bucket"][0].as_py()
            )

        for hop in range(last_hop):
            packets_df = map_groups(
                packets_df, "bucket", partial(forward_bucket, hop), PACKET_SCHEMA
            )
        return map_groups(packets_df, "bucket", reduce_bucket, schema)

    def _types(self, hop: int) -> Mapping[str, type]:
        is_last_hop = hop + 1 == hop_digits(self.buckets, self.max_packets)[1]
        return self.types if is_last_hop else {**self.types, "address": np.int64}

    def _unpack(self, bucket: pa.Table, hop: int) -> Records:
        # Shuffle order is nondeterministic; sort so that a retried task emits the same packets.
        bucket = bucket.sort_by("sender")
        dtypes = self._types(hop)
        codec = pa.Codec(_CODEC)
        width = _record_bytes(dtypes)
        packets = zip(
            bucket["content"].to_pylist(), bucket["size"].to_pylist(), strict=True
        )
        parts = (
            codec.decompress(payload, width * size, asbytes=True)
            for payload, size in packets
        )
        planes = np.hstack(
            [np.frombuffer(part, np.uint8).reshape(width, -1) for part in parts]
        )
        records = {
            name: np.zeros(planes.shape[1], dtype) for name, dtype in dtypes.items()
        }
        for plane, values in zip(planes, _byte_planes(records.values()), strict=True):
            if plane.max():
                values[:] = plane
        return records


def emit_packets(
    df: DataFrame, pack_fn: Callable[[pa.RecordBatch, int], Iterable[Columns]]
) -> DataFrame:
    """Build packets by calling ``pack_fn`` with each batch and its sender ID.

    A retried task must receive the same batches, so ``df`` must be read directly from files.
    """
    sender_id = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2)
    senders_df = df.withColumn("sender", sender_id)
    return map_batches(
        senders_df,
        lambda batch: pack_fn(batch, batch["sender"][0].as_py()),
        PACKET_SCHEMA,
    )


def lookup_by_hash(
    df: DataFrame,
    route: Route,
    extract_fn: Callable[[pa.RecordBatch], Iterable[Records]],
    aggregate_fn: Callable[[Records, np.ndarray], tuple[np.ndarray, Records]],
    aggregate_dtypes: Mapping[str, type],
    finalize_fn: Callable[[Records], Columns],
    schema: str,
) -> DataFrame:
    """Aggregate records by ``hash`` across the corpus and join the results back to each record.

    ``extract_fn`` yields a batch's records in chunks, flagging one or two representatives per hash
    in each chunk as ``delegate``. Only delegates are partitioned by hash, so hot keys cause no
    bucket skew. ``aggregate_fn`` receives the delegates and their hashes factorized into zero-based
    codes, and returns a keep mask and the ``aggregate_dtypes`` columns, both indexed by code.
    ``finalize_fn`` receives all retained records of whole chunks, with those columns added.
    """
    request_route = replace(
        route, types={**route.types, "delegate": np.bool_, "lot": np.int64}
    )
    response_route = replace(
        route, types={**route.types, "delegate": np.bool_, **aggregate_dtypes}
    )

    def pack_requests(batch: pa.RecordBatch, sender: int) -> Iterator[Columns]:
        for chunk_id, records in enumerate(_coalesce_chunks(extract_fn(batch)), sender):
            bucket_ids = np.where(
                records["delegate"],
                request_route.addresses(records["hash"]),
                chunk_id % request_route.buckets,
            )
            yield request_route.pack(
                records | {"lot": np.full(len(bucket_ids), chunk_id)},
                bucket_ids,
                chunk_id,
            )

    def aggregate_bucket(records: Records, bucket_id: int) -> Columns:
        delegate_idx = np.flatnonzero(records["delegate"])
        other_idx = np.flatnonzero(~records["delegate"])
        delegates = take_records(records, delegate_idx) if len(other_idx) else records
        codes, _ = factorize(delegates["hash"])
        keep_mask, aggregates = aggregate_fn(delegates, codes)
        keep_idx = np.flatnonzero(keep_mask[codes])
        records = take_records(records, np.append(delegate_idx[keep_idx], other_idx))
        for name, values in take_records(aggregates, codes[keep_idx]).items():
            records[name] = np.pad(values, (0, len(other_idx)))
        return response_route.pack(records, records["lot"], bucket_id)

    def join_aggregates(records: Records, chunk_id: int) -> Columns:
        codes, first_idx = factorize(records["hash"])
        delegate_idx = np.flatnonzero(records["delegate"])
        delegate_by_code = np.full(len(first_idx), -1)
        delegate_by_code[codes[delegate_idx]] = delegate_idx
        keep_idx = np.flatnonzero(delegate_by_code[codes] >= 0)
        aggregates = take_records(
            {name: records[name] for name in aggregate_dtypes},
            delegate_by_code[codes[keep_idx]],
        )
        return finalize_fn(
            take_records({name: records[name] for name in route.types}, keep_idx)
            | aggregates
        )

    return response_route.deliver(
        request_route.deliver(
            emit_packets(df, pack_requests), aggregate_bucket, PACKET_SCHEMA
        ),
        join_aggregates,
        schema,
    )


def _coalesce_chunks(chunks: Iterable[Records]) -> Iterator[Records]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(buffered["hash"]) for buffered in buffer) >= _CHUNK_RECORDS:
            yield _concat_chunks(buffer)
            buffer = []
    if buffer:
        yield _concat_chunks(buffer)


def _concat_chunks(chunks: list[Records]) -> Records:
    if len(chunks) == 1:
        return chunks[0]
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _record_bytes(dtypes: Mapping[str, type]) -> int:
    return sum(np.dtype(dtype).itemsize for dtype in dtypes.values())


def _reordered_planes(column: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the byte planes of ``column[order]``, collapsing constant planes to a single byte."""
    varying_bits = np.array(
        [np.bitwise_or.reduce(column) ^ np.bitwise_and.reduce(column)]
    )
    planes = _byte_planes([column[order if varying_bits.any() else order[:1]]])
    for plane, varies in zip(planes, varying_bits.view(np.uint8), strict=True):
        yield plane if varies else plane[:1]


def _byte_planes(columns: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield views of each column's byte planes, where plane i holds byte i of every value."""
    for column in columns:
        yield from column.view(np.uint8).reshape(-1, column.itemsize).T
