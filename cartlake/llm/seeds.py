"""Find exact seed matches between documents, used as anchors to align duplicate passages.

A seed is a word n-gram. Seeds that occur at least twice are kept and used by three searches:

- ``match_first_occurrences`` finds all exact duplicates, and most near-duplicates of frequent
  passages.
- ``match_rare_seeds`` pairs uncovered rare seeds (those outside any known duplicate passage) with
  all their earlier occurrences.
- ``match_common_seeds`` pairs segments of common seeds that match over the length of a passage, so
  a line shared by a million documents but too short to remove produces no pairs by itself. When
  many segments match, they form a hot-key group whose pairs are not enumerated: see ``crowds``.

In the records, ``asks`` flags the query side of a lookup and ``holds`` flags the source side.

There are about as many seeds as words, so they are stored and shuffled as packed arrays, not rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import (
    complement_mask,
    segment_indices,
    from_blobs,
    find_duplicates,
    factorize,
    lengths_to_offsets,
    run_starts,
    to_blobs,
)
from cartlake.llm.packets import (
    BUCKET_RECORDS,
    PACKET_SCHEMA,
    Records,
    Route,
    lookup_by_hash,
    take_records,
    emit_packets,
)
from cartlake.llm.postings import ensure_deterministic_order
from cartlake.llm.runs import PairSide, find_shared_runs
from cartlake.llm.runtime import Columns, Store, map_batches, slice_by_bytes, staging
from cartlake.llm.words import RangeHashes, TokenizedTexts, mix64, combine_hashes
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all

# Selects the candidate segment pairs to match, given the excerpts of hot-key groups.
type Choice = Callable[[DataFrame], DataFrame]
# Builds output rows from all matches of a set of documents, sorted by document and source. It runs
# in the same Python worker as the matching, since a separate step needs a second worker per core.
type Finish = Callable[[Records], Columns]

# Ids are not unique, so a document is identified by its id and a hash of its text.
DOCUMENT_KEY = ["doc_id", "version"]
SOURCE_KEY = ["source_id", "source_version"]

# A seed with more occurrences than this is common; a key with more sources is hot (``crowded``).
_RARE_THRESHOLD = 16
# Kinds of common seeds (rare seeds are 0). A seed is a follower if it and the previous seed always
# occur together. A leader and its followers form a block, which is shared entirely or not at all.
_LEADS, _FOLLOWS = 1, 2
# Seeds are shuffled in this many sequential parts to reduce peak disk usage.
_NUM_PARTS = 2
# Segment keys are also shuffled in parts, sized at the larger of this and twice the seed count.
_KEYS_PER_PART = 2**26
# Target number of block pairs per chunk. Larger segments are also split at this size.
_PAIRS_PER_CHUNK = 3 * BUCKET_RECORDS // 4
# Size of a prefilter indexed by the low bits of a key. Few keys match, so it avoids most lookups.
_PREFILTER_SIZE = 2**20
# Bytes of text hashed at a time, small enough to keep the arrays in the CPU cache.
_HASH_SLICE_BYTES = 2**18
# Estimated bytes of text per word, used to size buckets.
_BYTES_PER_WORD = 6
_DOCUMENT_KEY_SCHEMA = "doc_id bigint, version int"
_RUN_SCHEMA = "source_id bigint, source_version int, shift int, start int, length int"
_RUN_FIELDS = [*SOURCE_KEY, "shift", "start", "length"]
_MATCH_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, {_RUN_SCHEMA}"
_POSITION_DTYPES = {"doc_id": np.int64, "version": np.int32, "start": np.int32}
_SOURCE_POSITION_DTYPES = {
    "source_id": np.int64,
    "source_version": np.int32,
    "source_start": np.int32,
}
_SEED_DTYPES = {"hash": np.int64, **_POSITION_DTYPES}
_SEGMENT_DTYPES = {
    "starts": np.int32,
    "hashes": np.int64,
    "leads": np.bool_,
    "uncut": np.bool_,
}
_SKETCH_COLUMNS = [f"sketch{i}" for i in range(4)]
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)
_ID_LIMITS = np.iinfo(np.int64)
_EXCERPT_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, start int, crowd bigint, asks boolean, low int, high int, "
    "keys binary, starts binary, wanted binary"
)


@dataclass(frozen=True)
class SeedConfig:
    """Seed length (``words``) and the passage thresholds ``min_words`` and ``min_identity``."""

    words: int
    min_words: int
    min_identity: float

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of this length."""
        return int(length * (1 - self.min_identity) + 1e-9)

    @property
    def reach(self) -> int:
        """Exclusive upper bound on the source length, in words, of a minimum-length passage."""
        return int(self.min_words / self.min_identity) + 1

    @property
    def longest_step(self) -> int:
        """Maximum distance between consecutive shared seeds in a minimum-length passage."""
        return self.words * (self.edits(self.min_words) + 1)

    @property
    def least_shared(self) -> int:
        """Minimum number of seeds a passage shares, as each edit breaks at most ``words`` seeds."""
        lengths = range(self.min_words, 2 * self.reach)
        return min(n + 1 - self.words * (self.edits(n) + 1) for n in lengths)

    def matches(
        self, query: PairSide, source: PairSide
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pair index, starts and word count for runs in sufficiently long matching regions."""
        reach = self.min_words + self.longest_step
        max_drift = self.edits(int(reach / self.min_identity))
        for *positions, seed_counts in find_shared_runs(
            query, source, self.min_words - self.words, reach, max_drift
        ):
            yield *positions, seed_counts + self.words - 1


class _Seeds:
    """The ordered seeds of a document batch. ``places`` packs row and start into one position."""

    def __init__(self, seeding: SeedConfig, batch: pa.RecordBatch):
        self.seeding, self.batch = seeding, batch
        self.rows, self.starts = _delta_decode(batch["gaps"])
        self.places = (self.rows << 32) + self.starts
        self.hashes, _ = from_blobs(batch["hashes"], np.int64)
        self.kinds, _ = from_blobs(batch["kinds"], np.int8)

    def names(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: self.batch[name].to_numpy()[self.rows[indices]]
            for name in DOCUMENT_KEY
        }

    def columns(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        return self.names(indices) | {
            "start": self.starts[indices],
            "hash": self.hashes[indices],
        }

    def uncut(self, seed_length: int) -> np.ndarray:
        """Return a mask of the seeds not contained in any ``known`` passage of their document."""
        known = self.batch["known"]
        base = pc.list_parent_indices(known).to_numpy() << 32
        starts, ends = (
            base + known.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        max_ends = np.append(0, np.maximum.accumulate(ends))
        return (
            max_ends[np.searchsorted(starts, self.places, "right")]
            < self.places + seed_length
        )

    def near(self, mask: np.ndarray) -> np.ndarray:
        """Count the seeds selected by ``mask`` within ``reach`` words of each rare seed."""
        low, high = lengths_to_offsets(mask)[self._within_reach]
        return high - low

    def sketches(self) -> np.ndarray:
        """Return a 64-bit sketch per rare seed, where each block within ``reach`` sets one bit."""
        common = np.flatnonzero(self.kinds)
        leaders = np.maximum.accumulate(
            np.where(self.kinds[common] == _LEADS, common, 0)
        )
        bits = np.append(1 << (self.hashes[leaders] & 63), 0)
        low, high = lengths_to_offsets(self.kinds > 0)[self._within_reach]
        merged = np.bitwise_or.reduceat(bits, np.column_stack([low, high]).ravel())
        return merged[::2] * (low < high)

    @cached_property
    def _within_reach(self) -> np.ndarray:
        reach = self.seeding.reach
        return np.searchsorted(
            self.places, self.places[self.kinds == 0] + [[-reach], [reach + 1]]
        )


class _Blocks:
    """The blocks of a segment batch, and the block pairs that can bound a passage or its source."""

    def __init__(self, seeding: SeedConfig, batch: pa.RecordBatch):
        self.seeding, self.batch = seeding, batch
        starts, hashes, is_leader, uncovered = (
            from_blobs(batch[n], t)[0] for n, t in _SEGMENT_DTYPES.items()
        )
        self.rows, _ = segment_indices(pc.binary_length(batch["leads"]).to_numpy())
        self.starts = starts
        self.leads = is_leader
        self.uncut = uncovered
        self.holds = batch["holds"].to_numpy(zero_copy_only=False)
        self.hashes = hashes.view(np.uint64)
        self.uncut_before = lengths_to_offsets(uncovered)
        self.first = np.flatnonzero(is_leader | run_starts(self.rows))
        self.last = np.append(self.first[1:], len(starts)) - 1
        self.places = (self.rows << 32) + starts
        min_span = seeding.min_words - seeding.words
        max_span = min_span + seeding.longest_step
        self.own_low, self.own_high = self._partners(min_span, max_span)
        min_span = min_span - seeding.edits(seeding.min_words)
        max_span = int(max_span / seeding.min_identity)
        self.low, high = self._partners(min_span, max_span)
        self.counts = high - self.low

    def lots(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Split blocks into bounded-size chunks. A segment is split the same way in any batch."""
        pair_offsets = lengths_to_offsets(self.counts[blocks])[:-1]
        base = np.maximum.accumulate(pair_offsets * run_starts(self.rows[blocks]))
        is_chunk_start = run_starts(
            base // _PAIRS_PER_CHUNK, (pair_offsets - base) // _PAIRS_PER_CHUNK
        )
        for low, high in pairwise([*np.flatnonzero(is_chunk_start), len(blocks)]):
            yield blocks[low:high]

    def keys(self, blocks: np.ndarray) -> Records:
        """Return each segment's distinct boundary keys for the pairs starting at these blocks."""
        pairs = _BlockPairs(self, self._unrepeated(blocks))
        rows, is_query = pairs.rows(), pairs.asks()
        duplicates, first = find_duplicates(pairs.keys_by_row())
        is_query[first[is_query[duplicates]]] = True
        indices = np.flatnonzero(
            (is_query | self.holds[rows]) & complement_mask(duplicates, len(rows))
        )
        rows = rows[indices]
        return self._named(rows, pairs.keys[indices]) | {
            "asks": is_query[indices],
            "holds": self.holds[rows],
        }

    def sketched(
        self, blocks: np.ndarray, target_keys: pd.Index, min_shared: int
    ) -> Records:
        """Return the pairs in ``target_keys``, with a sketch where each spanned seed sets one bit.

        Two pairs share at most one seed per common bit, plus ``spare``. If a span is already partly
        covered, the remainder may extend the known passage no matter how few seeds it shares.
        """
        left, right, keys, is_query, _ = _BlockPairs(
            self, self._unrepeated(blocks)
        ).among(target_keys)
        sizes = right + 1 - left
        bounds = np.column_stack([left, right + 1]).ravel()
        sketch = np.column_stack(
            [np.bitwise_or.reduceat(bits, bounds)[::2] for bits in self._bits]
        )
        set_bits = _POPCOUNT_TABLE[sketch.view(np.uint8)].sum(1, np.int64)
        uncovered = self.uncut_before[right + 1] - self.uncut_before[left] == sizes
        slack = np.where(
            uncovered, np.minimum(sizes - set_bits, min_shared), min_shared
        )
        records = self._named(self.rows[left], keys) | {
            "asks": is_query,
            "spare": slack,
        }
        records["holds"] = self.holds[self.rows[left]]
        records.update(zip(_SKETCH_COLUMNS, sketch.T, strict=True))
        digests = mix64(combine_hashes(self.rows[left], keys))
        for column in (2 * slack + is_query, *sketch.T):
            digests = mix64(combine_hashes(column, digests))
        return take_records(
            records,
            np.flatnonzero(complement_mask(find_duplicates(digests)[0], len(digests))),
        )

    def excerpts(
        self, blocks: np.ndarray, group_by_key: pd.Series
    ) -> Iterator[Columns]:
        """Yield the query-side and source-side word ranges for the hot keys in ``group_by_key``."""
        pairs = _BlockPairs(self, blocks).among(group_by_key.index)
        order = np.argsort(group_by_key.to_numpy()[pairs[-1]], kind="stable")
        left, right, keys, is_query, key_indices = (column[order] for column in pairs)
        group_ids = group_by_key.to_numpy()[key_indices]
        rows = self.rows[left]
        is_query &= group_ids < self.batch["doc_id"].to_numpy()[rows]
        for mask, is_query_side in ((is_query, True), (self.holds[rows], False)):
            if mask.any():
                yield self._merged(
                    left[mask], right[mask], keys[mask], group_ids[mask], is_query_side
                )

    def _merged(
        self,
        left: np.ndarray,
        right: np.ndarray,
        keys: np.ndarray,
        group_ids: np.ndarray,
        is_query: bool,
    ) -> Columns:
        """Merge the overlapping spans of each hot-key group into excerpts.

        The input must be sorted by group. Padding grows with an excerpt's key count, so
        near-duplicates are compared in full while chance matches are not.
        """
        base = np.cumsum(run_starts(group_ids)) << 32
        is_start = base + left > np.append(0, np.maximum.accumulate(base + right))[:-1]
        first = np.flatnonzero(is_start)
        excerpt_ids = np.cumsum(is_start) - 1
        distinct = complement_mask(
            find_duplicates(combine_hashes(excerpt_ids, keys))[0], len(keys)
        )
        counts = np.bincount(excerpt_ids[distinct])
        left = left[first]
        right = np.maximum.reduceat(right, first)
        rows = self.rows[left]
        max_gap = self.seeding.longest_step
        begin, end = np.searchsorted(self.rows, [rows, rows + 1])
        low = np.maximum(
            self.starts[left] - max_gap * counts, self.starts[begin] - max_gap
        ).clip(0)
        last = np.minimum(
            self.starts[right] + max_gap * counts, self.starts[end - 1] + max_gap
        )
        begin, end = np.searchsorted(self.places, (rows << 32) + [low, last + 1])
        sizes = (end - begin) * is_query
        parents, seeds = segment_indices(sizes)
        seeds += begin[parents]
        is_target = (
            self.uncut[seeds] & (left[parents] <= seeds) & (seeds <= right[parents])
        )
        starts = (self.starts[seeds] - low[parents]).astype(np.int32)
        return {
            name: self.batch[name].to_numpy()[rows] for name in _POSITION_DTYPES
        } | {
            "crowd": group_ids[first],
            "asks": np.full(len(first), is_query),
            "low": low,
            "high": last + self.seeding.words,
            "keys": to_blobs(keys[distinct], lengths_to_offsets(counts)),
            "starts": to_blobs(starts, lengths_to_offsets(sizes)),
            "wanted": to_blobs(
                starts[is_target],
                lengths_to_offsets(is_target)[lengths_to_offsets(sizes)],
            ),
        }

    @cached_property
    def _bits(self) -> list[np.ndarray]:
        """The bit each seed sets in each sketch column, followed by a 0 sentinel."""
        column, bit = np.divmod(
            (self.hashes >> 32).view(np.int64) % (64 * len(_SKETCH_COLUMNS)), 64
        )
        return [
            np.append((1 << bit) * (column == i), 0)
            for i in range(len(_SKETCH_COLUMNS))
        ]

    def _named(self, rows: np.ndarray, keys: np.ndarray) -> Records:
        positions = {
            name: self.batch[name].to_numpy()[rows] for name in _POSITION_DTYPES
        }
        return positions | {"hash": keys.view(np.int64)}

    def _unrepeated(self, blocks: np.ndarray) -> np.ndarray:
        """Drop blocks that have no pairs, or the same pairs as an earlier block in the segment.

        Text that repeats within a segment is therefore paired only once.
        """
        blocks = blocks[self.counts[blocks] > 0]
        if not len(blocks):
            return blocks
        first = self.first[blocks]
        last = self.last[self.low[blocks] + self.counts[blocks] - 1]
        span = slice(first[0], last[-1] + 1)
        signatures = (
            np.diff(self.places[span], prepend=0) * 4
            + self.leads[span] * 2
            + self.uncut[span]
        )
        range_hashes = RangeHashes(
            mix64(combine_hashes(signatures, mix64(self.hashes[span])))
        )
        window_hashes = range_hashes.of(first - first[0], last + 1 - first)
        return np.delete(
            blocks, find_duplicates(combine_hashes(self.rows[first], window_hashes))[0]
        )

    def _partners(self, min_span: int, max_span: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.places[self.first]
        ends = self.places[self.last]
        return np.searchsorted(ends, starts + min_span), np.searchsorted(
            starts, ends + max_span, "right"
        )


class _BlockPairs:
    """Block pairs starting at ``left_blocks``, keyed by the hashes of their first and last seed."""

    def __init__(self, blocks: _Blocks, left_blocks: np.ndarray):
        self.blocks, self.chosen = blocks, left_blocks
        self.counts = blocks.counts[left_blocks]
        self.left = blocks.first[left_blocks]
        self.offsets = lengths_to_offsets(self.counts)
        self.partners = (blocks.low[left_blocks] - self.offsets[:-1]).repeat(
            self.counts
        )
        self.partners += np.arange(len(self.partners))
        self.keys = mix64(blocks.hashes[self.left]).repeat(self.counts)
        self.keys += blocks.hashes[blocks.last[self.partners]]

    def rows(self) -> np.ndarray:
        return self.blocks.rows[self.left].repeat(self.counts)

    def keys_by_row(self) -> np.ndarray:
        return self.keys + combine_hashes(
            self.blocks.rows[self.left], np.uint64(0)
        ).repeat(self.counts)

    def asks(self) -> np.ndarray:
        """Return a mask of the pairs that act as queries.

        Every seed of a longer passage lies in some minimum-length window, so only such windows are
        queried, and only if they contain an uncovered seed.
        """
        low, high = (bound.repeat(self.counts) for bound in self._asking_partners())
        return (low <= self.partners) & (self.partners < high)

    def among(self, target_keys: pd.Index) -> tuple[np.ndarray, ...]:
        """Return each matching pair's first and last seed, key, query flag and ``target_keys`` index."""
        keys = self.keys_by_row()
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[target_keys.to_numpy().view(np.int64) & _PREFILTER_SIZE - 1] = True
        indices = np.flatnonzero(prefilter[keys.view(np.int64) & _PREFILTER_SIZE - 1])
        key_indices = target_keys.get_indexer(keys[indices])
        indices = indices[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        parents = np.searchsorted(self.offsets, indices, "right") - 1
        right_blocks = self.partners[indices]
        low, high = (bound[parents] for bound in self._asking_partners())
        is_query = (low <= right_blocks) & (right_blocks < high)
        return (
            self.left[parents],
            self.blocks.last[right_blocks],
            self.keys[indices],
            is_query,
            key_indices,
        )

    def _asking_partners(self) -> tuple[np.ndarray, np.ndarray]:
        blocks = self.blocks
        prefix_counts = self.blocks.uncut_before
        next_uncovered = (
            np.searchsorted(prefix_counts, prefix_counts[self.left], "right") - 1
        )
        low = np.maximum(
            blocks.own_low[self.chosen], np.searchsorted(blocks.last, next_uncovered)
        )
        return low, blocks.own_high[self.chosen]


def find_shared_seeds(docs: DataFrame, seeding: SeedConfig, store: Store) -> DataFrame:
    """Return each document's repeated seeds as ``gaps``, ``hashes``, ``kinds`` and ``n_seeds``."""
    spark = docs.sparkSession
    fingerprint_dtypes = {"here": np.uint32, "after": np.uint32}
    packed_schema = f"{_DOCUMENT_KEY_SCHEMA}, gaps binary, hashes binary"
    with staging(spark) as stage:
        docs = ensure_deterministic_order(docs, stage)
        estimated_words = (
            docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // _BYTES_PER_WORD
        route = Route.of(
            spark,
            _SEED_DTYPES | fingerprint_dtypes | {"copies": np.uint8},
            estimated_words // _NUM_PARTS,
        )

        def find_repeated(part: int) -> DataFrame:
            extract = partial(_extract_seeds, seeding, part)
            schema = f"{packed_schema}, here binary, after binary"
            return stage(
                lookup_by_hash(
                    docs,
                    route,
                    extract,
                    _aggregate_seeds,
                    fingerprint_dtypes,
                    _group_by_document,
                    schema,
                )
            )

        parts = union_all(
            [find_repeated(part) for part in range(_NUM_PARTS)]
        ).repartition(*DOCUMENT_KEY)
        parts = parts.groupBy(DOCUMENT_KEY).agg(
            F.collect_list(F.struct("gaps", "hashes", *fingerprint_dtypes)).alias(
                "parts"
            )
        )
        return store(
            map_batches(
                parts, _classify_seeds, f"{packed_schema}, kinds binary, n_seeds int"
            )
        )


def match_first_occurrences(
    shared_seeds: DataFrame, seeding: SeedConfig, finalize: Finish, schema: str
) -> DataFrame:
    """Match spans and common seeds to their first occurrences, then apply ``finalize``.

    Every span of ``min_words`` words is looked up by a 64-bit hash of all its words.
    """

    def extract_keys(batch: pa.RecordBatch) -> Iterator[Records]:
        seeds = _Seeds(seeding, batch)
        last_offset = seeding.min_words - seeding.words
        ends = seeds.places[last_offset:]
        spans = np.flatnonzero(ends - seeds.places[: len(ends)] == last_offset)
        hashes = RangeHashes(seeds.hashes.view(np.uint64)).of(spans, last_offset + 1)
        # Optimization only: ``match_common_seeds`` handles all common seeds in text left uncovered.
        common = np.flatnonzero((seeds.kinds > 0) & (seeds.hashes % seeding.words == 0))
        records = seeds.columns(np.append(spans, common))
        records["hash"][: len(spans)] = hashes.view(np.int64)
        lengths = np.repeat(
            [seeding.min_words, seeding.words], [len(spans), len(common)]
        )
        codes, _ = factorize(records["hash"])
        is_first = ~complement_mask(
            _first_occurrence_indices(records, codes), len(codes)
        )
        yield records | {"length": lengths, "delegate": is_first}

    def find_sources(records: Records, codes: np.ndarray) -> tuple[np.ndarray, Records]:
        first = _first_occurrence_indices(records, codes)
        return np.ones(len(first), bool), _to_source_positions(records, first)

    def build_matches(records: Records) -> Columns:
        return finalize(
            _matches_to_runs(
                take_records(
                    records, np.flatnonzero(records["source_id"] < records["doc_id"])
                )
            )
        )

    route = Route.of(
        shared_seeds.sparkSession,
        _SEED_DTYPES | {"length": np.int32},
        _count_seeds(shared_seeds),
    )
    return lookup_by_hash(
        shared_seeds,
        route,
        extract_keys,
        find_sources,
        _SOURCE_POSITION_DTYPES,
        build_matches,
        schema,
    )


def find_additional_matches(
    shared_seeds: DataFrame,
    seeding: SeedConfig,
    select_pairs: Choice,
    finalize: Finish,
    schema: str,
    store: Store,
) -> DataFrame:
    """Match all sources that could add to the ``known`` passages, then apply ``finalize``."""

    def merge_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows = pc.list_parent_indices(batch["runs"]).to_numpy()
        runs = batch["runs"].flatten()
        records = {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}
        records |= {name: runs.field(name).to_numpy() for name in _RUN_FIELDS}
        yield finalize(
            _matches_to_runs(
                records | {"source_start": records["start"] + records["shift"]}
            )
        )

    rare_matches = store(match_rare_seeds(shared_seeds, seeding))
    matches = union_all(
        [
            rare_matches,
            match_common_seeds(
                shared_seeds, rare_matches, seeding, select_pairs, store
            ),
        ]
    )
    matches = matches.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*_RUN_FIELDS)).alias("runs")
    )
    return map_batches(matches, merge_runs, schema)


def match_rare_seeds(shared_seeds: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Match rare seeds that are uncovered, or near an uncovered common seed, to all earlier copies.

    A document pair is pruned only if it has fewer matches than a passage requires, even when every
    nearby seed that is not paired here is also counted as a match.
    """
    spark = shared_seeds.sparkSession
    num_seeds = _count_seeds(shared_seeds)
    min_shared = seeding.least_shared
    count_dtype = np.min_scalar_type(2 * seeding.reach + 1).type
    context_dtypes = {
        "asks": np.bool_,
        "common": count_dtype,
        "sketch": np.int64,
        "unpaired": count_dtype,
    }
    by_hash = Route.of(spark, _SEED_DTYPES | context_dtypes, num_seeds)
    by_pair = Route.of(
        spark,
        _POSITION_DTYPES | _SOURCE_POSITION_DTYPES | {"nearby": count_dtype},
        num_seeds,
    )

    def emit_rare_seeds(batch: pa.RecordBatch, sender: int) -> Iterator[Columns]:
        seeds = _Seeds(seeding, batch)
        is_common = seeds.kinds > 0
        uncovered = seeds.uncut(seeding.words)
        rare_indices = np.flatnonzero(~is_common)
        unpaired = ~is_common
        is_query = uncovered[rare_indices] | (seeds.near(is_common & uncovered) > 0)
        unpaired[rare_indices] = ~is_query
        records = seeds.columns(rare_indices) | {
            "asks": is_query,
            "common": seeds.near(is_common),
            "sketch": seeds.sketches(),
            "unpaired": seeds.near(unpaired) * is_query,
        }
        yield by_hash.pack(records, by_hash.addresses(records["hash"]), sender)

    def pair_seeds(seeds: Records, bucket: int) -> Columns:
        codes, _ = factorize(seeds["hash"])
        members = np.argsort(codes)
        sizes = np.bincount(codes)
        query_indices = np.flatnonzero(seeds["asks"])
        parents, ranks = segment_indices(sizes[codes[query_indices]])
        queries = query_indices[parents]
        sources = members[lengths_to_offsets(sizes)[codes[queries]] + ranks]
        is_earlier = seeds["doc_id"][sources] < seeds["doc_id"][queries]
        queries, sources = queries[is_earlier], sources[is_earlier]
        has_overlap = (seeds["sketch"][queries] & seeds["sketch"][sources]) != 0
        common_counts = np.minimum(seeds["common"][queries], seeds["common"][sources])
        pairs = {
            name: seeds[name][queries] for name in _POSITION_DTYPES
        } | _to_source_positions(seeds, sources)
        pairs["nearby"] = seeds["unpaired"][queries] + common_counts * has_overlap
        return by_pair.pack(
            pairs, by_pair.addresses(_hash_document_pairs(pairs)), bucket
        )

    def prune_pairs(pairs: Records, bucket: int) -> Columns:
        codes, _ = factorize(_hash_document_pairs(pairs))
        is_candidate = (
            np.bincount(codes) + _reduce_by_group(np.maximum, codes, pairs["nearby"], 0)
            >= min_shared
        )
        indices = np.flatnonzero(is_candidate[codes])
        return _matches_to_runs(
            take_records(pairs, indices)
            | {"length": np.full(len(indices), seeding.words)}
        )

    return by_pair.deliver(
        by_hash.deliver(
            emit_packets(shared_seeds, emit_rare_seeds), pair_seeds, PACKET_SCHEMA
        ),
        prune_pairs,
        _MATCH_SCHEMA,
    )


def match_common_seeds(
    shared_seeds: DataFrame,
    rare_matches: DataFrame,
    seeding: SeedConfig,
    select_pairs: Choice,
    store: Store,
) -> DataFrame:
    """Match each common-seed segment that has uncovered seeds against similar earlier segments.

    A key with few sources is paired with all of them. For hot keys, ``select_pairs`` picks the pairs.
    """
    schema = ", ".join(f"{name} binary" for name in _SEGMENT_DTYPES)
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, {schema}, solid boolean, asks boolean"
    segments = store(
        map_batches(shared_seeds, partial(_extract_common_segments, seeding), schema)
    )

    # The seeds of a gapless segment determine all its words, so deduplicate to the first occurrence.
    first = F.min(F.struct(*DOCUMENT_KEY, "start", "starts", "leads", "uncut")).alias(
        "first"
    )
    gapless = (
        segments.where("solid").groupBy("hashes").agg(first).select("hashes", "first.*")
    )
    others = segments.where("asks OR NOT solid").withColumn("holds", ~F.col("solid"))
    candidates = union_all([store(gapless).withColumn("holds", F.lit(True)), others])
    with staging(shared_seeds.sparkSession) as stage:
        keys = _find_shared_boundary_keys(
            candidates,
            seeding,
            max(_KEYS_PER_PART, 2 * _count_seeds(shared_seeds)),
            stage,
        )
        keys = keys.groupBy(*_POSITION_DTYPES).agg(
            F.flatten(F.collect_list("ends")).alias("ends")
        )
        candidates = stage(candidates.join(keys, list(_POSITION_DTYPES)))
        pairs = _find_similar_pairs(
            stage(_sketch_boundary_keys(candidates, seeding)), rare_matches, seeding
        )
        excerpts = stage(_extract_hot_key_excerpts(candidates, seeding))
        if not excerpts.isEmpty():
            pairs = union_all([pairs, select_pairs(excerpts)])
        pairs = store(pairs.distinct())
    seeds = segments.select(*DOCUMENT_KEY, "start", "starts", "hashes")
    sources = seeds.toDF(*SOURCE_KEY, "source_start", "source_starts", "source_hashes")
    pairs = lookup_join(pairs, seeds, [*DOCUMENT_KEY, "start"], "inner")
    pairs = lookup_join(pairs, sources, [*SOURCE_KEY, "source_start"], "inner")
    # Repartition for parallelism: pairs are small in bytes but expensive to match.
    pairs = pairs.repartition(shared_seeds.sparkSession.sparkContext.defaultParallelism)
    return map_batches(pairs, partial(_match_segments, seeding), _MATCH_SCHEMA)


def _extract_seeds(
    seeding: SeedConfig, part: int, batch: pa.RecordBatch
) -> Iterator[Records]:
    """Yield one hash partition of the seeds, pre-aggregating duplicates into the first occurrence."""
    chunks = []
    for texts in (
        batch[rows] for rows in slice_by_bytes(batch["text"], _HASH_SLICE_BYTES)
    ):
        words = TokenizedTexts(texts["text"], lower=True)
        hashes = words.window_hashes(seeding.words).view(np.int64)
        mask = hashes.astype(np.uint8) % _NUM_PARTS == part
        cross_document = (words.offsets[1:, None] - np.arange(1, seeding.words)).ravel()
        mask[cross_document[(cross_document >= 0) & (cross_document < len(mask))]] = (
            False
        )
        indices = np.flatnonzero(mask)
        counts = np.diff(np.searchsorted(indices, words.offsets))
        doc_keys = {
            name: texts[name].to_numpy().repeat(counts) for name in DOCUMENT_KEY
        }
        starts = (indices - words.offsets[:-1].repeat(counts)).astype(np.int32)
        chunks.append(doc_keys | {"hash": hashes[indices], "start": starts})
    seeds = {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])
        for name in _SEED_DTYPES
    }
    (duplicates, first), num_seeds = find_duplicates(seeds["hash"]), len(seeds["hash"])
    for name, fingerprints in _position_fingerprints(seeds, duplicates).items():
        seeds[name] = np.zeros(num_seeds, np.uint32)
        np.add.at(seeds[name], first, fingerprints)
    counts = np.minimum(np.bincount(first, minlength=num_seeds), _RARE_THRESHOLD)
    yield seeds | {"copies": counts, "delegate": complement_mask(duplicates, num_seeds)}


def _position_fingerprints(seeds: Records, indices: np.ndarray) -> Records:
    """Fingerprint each selected seed's position (``here``) and the next position (``after``).

    One seed follows another if its sum of ``here`` equals the other's sum of ``after``.
    """
    seeds = {name: seeds[name][indices] for name in _POSITION_DTYPES}
    position_hashes = combine_hashes(
        seeds["start"], _hash_document_keys(seeds, DOCUMENT_KEY)
    )
    columns = {
        "here": position_hashes,
        "after": combine_hashes(np.ones(1), position_hashes),
    }
    return {name: mix64(hashes).astype(np.uint32) for name, hashes in columns.items()}


def _aggregate_seeds(seeds: Records, codes: np.ndarray) -> tuple[np.ndarray, Records]:
    """Return a mask of repeated hashes and the fingerprint sums, which are 0 only for rare seeds."""
    counts = np.bincount(codes, seeds["copies"] + 1)
    is_common = counts > _RARE_THRESHOLD
    indices = np.flatnonzero(is_common[codes])
    sums = {}
    for name, fingerprints in _position_fingerprints(seeds, indices).items():
        total = np.zeros(len(counts), np.uint32)
        np.add.at(total, codes[indices], fingerprints + seeds[name][indices])
        sums[name] = np.maximum(total, is_common)
    return counts > 1, sums


def _group_by_document(seeds: Records) -> Columns:
    rows, _ = pd.factorize(_hash_document_keys(seeds, DOCUMENT_KEY), size_hint=1)
    order = np.argsort((rows << 32) + seeds["start"])
    offsets = lengths_to_offsets(np.bincount(rows))
    packed = {"hashes": seeds["hash"], "here": seeds["here"], "after": seeds["after"]}
    return {
        **{name: seeds[name][order[offsets[:-1]]] for name in DOCUMENT_KEY},
        **{name: to_blobs(values[order], offsets) for name, values in packed.items()},
        "gaps": _delta_encode(seeds["start"][order], offsets),
    }


def _classify_seeds(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Merge each document's seeds across parts and classify them as rare, leader or follower."""
    gaps, *blobs = batch["parts"].flatten().flatten()
    parts, starts = _delta_decode(gaps)
    positions = (
        pc.list_parent_indices(batch["parts"]).to_numpy()[parts] << 32
    ) + starts
    order = np.argsort(positions, kind="stable")
    # Deduplicate by position, since duplicate input rows emit the same seeds.
    order = order[run_starts(positions[order])]
    columns = zip(blobs, (np.int64, np.uint32, np.uint32), strict=True)
    hashes, here, after = (
        from_blobs(column, dtype)[0][order] for column, dtype in columns
    )
    positions = positions[order]
    is_follower = np.zeros(len(order), bool)
    is_follower[1:] = (np.diff(positions) == 1) & (here[1:] == after[:-1])
    kinds = np.where(is_follower, np.int8(_FOLLOWS), np.int8(_LEADS)) * (here > 0)
    offsets = lengths_to_offsets(np.bincount(positions >> 32))
    yield {
        **{name: batch[name] for name in DOCUMENT_KEY},
        "gaps": _delta_encode(starts[order], offsets),
        "hashes": to_blobs(hashes, offsets),
        "kinds": to_blobs(kinds, offsets),
        "n_seeds": np.diff(offsets),
    }


def _delta_encode(starts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each document's seed starts, which makes them compress far better."""
    gaps = np.diff(starts, prepend=0).astype(np.int32)
    gaps[offsets[:-1]] = starts[offsets[:-1]]
    return to_blobs(gaps, offsets)


def _delta_decode(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the deltas into the row index and start position of each seed."""
    gaps, offsets = from_blobs(blobs, np.int32)
    rows = np.repeat(np.arange(len(blobs)), np.diff(offsets))
    sums = lengths_to_offsets(gaps)
    return rows, (sums[1:] - sums[offsets[:-1]][rows]).astype(np.int32)


def _count_seeds(shared_seeds: DataFrame) -> int:
    return shared_seeds.agg(F.sum("n_seeds")).first()[0] or 0


def _extract_common_segments(
    seeding: SeedConfig, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the segments of common seeds large enough to contain a passage or its source."""
    seeds = _Seeds(seeding, batch)
    common_indices = np.flatnonzero(seeds.kinds)
    positions = seeds.places[common_indices]
    uncovered = seeds.uncut(seeding.words)
    first = np.flatnonzero(
        run_starts(np.cumsum(np.diff(positions, prepend=0) > seeding.longest_step))
    )
    sizes = np.diff(first, append=len(common_indices))
    spans = positions[first + sizes - 1] - positions[first] + seeding.words
    min_span = seeding.min_words - seeding.edits(seeding.min_words)
    is_eligible = (spans >= min_span) & (sizes >= seeding.least_shared)
    first = first[is_eligible]
    sizes = sizes[is_eligible]
    spans = spans[is_eligible]
    segment_ids, ranks = segment_indices(sizes)
    members = common_indices[first[segment_ids] + ranks]
    offsets = lengths_to_offsets(sizes)
    columns = {
        "starts": seeds.starts,
        "hashes": seeds.hashes,
        "leads": seeds.kinds == _LEADS,
        "uncut": uncovered,
    }
    yield seeds.columns(common_indices[first]) | {
        "solid": spans == sizes + seeding.words - 1,
        "asks": np.diff(lengths_to_offsets(uncovered[members])[offsets]) > 0,
        **{
            name: to_blobs(values[members], offsets) for name, values in columns.items()
        },
    }


def _find_shared_boundary_keys(
    segments: DataFrame, seeding: SeedConfig, keys_per_part: int, store: Store
) -> DataFrame:
    """Return each segment's ``ends``: boundary keys shared by a query and an earlier source.

    Each key has the lowest id of its documents (``first_id``) and a hot-key flag (``crowded``).
    """

    def count_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {"keys": [_Blocks(seeding, batch).counts.sum()]}

    def extract_keys(part: int, batch: pa.RecordBatch) -> Iterator[Records]:
        blocks = _Blocks(seeding, batch)
        for chunk in blocks.lots(
            np.flatnonzero(blocks.hashes[blocks.first] % num_parts == part)
        ):
            records = blocks.keys(chunk)
            # Nearly all keys are unique within their chunk and need no pre-aggregation.
            is_representative = complement_mask(
                np.concatenate(find_duplicates(records["hash"])), len(records["hash"])
            )
            source_counts = records["holds"].astype(np.uint8)
            indices = np.flatnonzero(~is_representative)
            duplicates = take_records(records, indices)
            codes, _ = factorize(duplicates["hash"])
            first = indices[_argmin_by_group(codes, duplicates["doc_id"])]
            is_representative[first] = True
            is_representative[
                indices[_argmin_by_group(codes, ~get_query_ids(duplicates))]
            ] = True
            source_counts[indices] = 0
            source_counts[first] = np.minimum(
                np.bincount(codes, duplicates["holds"]), _RARE_THRESHOLD + 1
            )
            yield records | {"delegate": is_representative, "holders": source_counts}

    def get_query_ids(records: Records) -> np.ndarray:
        return np.where(records["asks"], records["doc_id"], _ID_LIMITS.min)

    def aggregate_keys(
        records: Records, codes: np.ndarray
    ) -> tuple[np.ndarray, Records]:
        first_ids = _reduce_by_group(
            np.minimum, codes, records["doc_id"], _ID_LIMITS.max
        )
        last_ids = _reduce_by_group(
            np.maximum, codes, get_query_ids(records), _ID_LIMITS.min
        )
        is_hot = (first_ids < last_ids) & (
            np.bincount(codes, records["holders"]) > _RARE_THRESHOLD
        )
        return first_ids < last_ids, {
            "first_id": first_ids,
            "last_id": last_ids,
            "crowded": is_hot,
        }

    def group_by_segment(records: Records) -> Columns:
        is_query = records["asks"] & (records["first_id"] < records["doc_id"])
        is_source = records["holds"] & (records["doc_id"] < records["last_id"])
        records = take_records(records, np.flatnonzero(is_query | is_source))
        records = take_records(
            records, np.lexsort([records[name] for name in _POSITION_DTYPES])
        )
        first = np.flatnonzero(
            run_starts(*(records[name] for name in _POSITION_DTYPES))
        )
        names = ["hash", "first_id", "crowded"]
        fields = pa.StructArray.from_arrays([records[name] for name in names], names)
        lists = pa.ListArray.from_arrays(np.append(first, len(fields)), fields)
        return {name: records[name][first] for name in _POSITION_DTYPES} | {
            "ends": lists
        }

    total_keys = (
        map_batches(segments, count_keys, "keys bigint").agg(F.sum("keys")).first()[0]
        or 1
    )
    num_parts = math.ceil(total_keys / keys_per_part)
    role_dtypes = {"asks": np.bool_, "holds": np.bool_, "holders": np.uint8}
    agg_dtypes = {"first_id": np.int64, "last_id": np.int64, "crowded": np.bool_}
    route = Route.of(
        segments.sparkSession, _SEED_DTYPES | role_dtypes, total_keys // num_parts
    )
    ends_type = "array<struct<hash bigint, first_id bigint, crowded boolean>>"
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, ends {ends_type}"
    return union_all(
        store(
            lookup_by_hash(
                segments,
                route,
                partial(extract_keys, part),
                aggregate_keys,
                agg_dtypes,
                group_by_segment,
                schema,
            )
        )
        for part in range(num_parts)
    )


def _index_first_ids(batch: pa.RecordBatch, crowded: bool) -> pd.Series:
    """Index ``first_id`` by row and key, for the hot keys if ``crowded`` and otherwise the rest."""
    ends = batch["ends"].flatten()
    rows = pc.list_parent_indices(batch["ends"]).to_numpy()
    keys = combine_hashes(rows, ends.field("hash").to_numpy().view(np.uint64))
    indices = np.flatnonzero(
        ends.field("crowded").to_numpy(zero_copy_only=False) == crowded
    )
    first_ids = pd.Series(ends.field("first_id").to_numpy()[indices], keys[indices])
    return first_ids[~first_ids.index.duplicated()]


def _sketch_boundary_keys(segments: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return the segments' non-hot boundary keys, each with a sketch of the seeds it spans."""

    def build_sketches(batch: pa.RecordBatch) -> Iterator[Columns]:
        blocks = _Blocks(seeding, batch)
        target_keys = _index_first_ids(batch, crowded=False).index
        for chunk in blocks.lots(np.arange(len(blocks.first))):
            yield blocks.sketched(chunk, target_keys, seeding.least_shared)

    sketch_schema = ", ".join(f"{name} bigint" for name in _SKETCH_COLUMNS)
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, hash bigint, asks boolean, holds boolean, spare int, {sketch_schema}"
    return map_batches(
        segments.where(F.array_contains("ends.crowded", False)), build_sketches, schema
    )


def _find_similar_pairs(
    keys: DataFrame, rare_matches: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Join query segments to earlier source segments on their sketched boundary keys.

    In a large corpus many segments share two frequent phrases by chance. Such a pair is pruned if it
    cannot share enough seeds for a passage and its documents have no ``rare_matches`` to compensate.
    """
    queries = keys.where("asks").select(*_SEED_DTYPES, *_SKETCH_COLUMNS, "spare")
    sources = keys.where("holds").select(*_SEED_DTYPES, F.struct(*_SKETCH_COLUMNS))
    sources = sources.toDF("hash", *_SOURCE_POSITION_DTYPES, "source")
    pairs = queries.join(sources.hint("merge"), "hash").where(
        F.col("source_id") < F.col("doc_id")
    )
    shared_bits = (
        F.bit_count(F.col(name).bitwiseAND(F.col("source")[name]))
        for name in _SKETCH_COLUMNS
    )
    is_similar = sum(shared_bits, F.col("spare")) >= seeding.least_shared
    with_rare_matches = pairs.where(~is_similar).join(
        rare_matches, [*DOCUMENT_KEY, *SOURCE_KEY], "left_semi"
    )
    return union_all([pairs.where(is_similar), with_rare_matches]).select(
        *_POSITION_DTYPES, *_SOURCE_POSITION_DTYPES
    )


def _extract_hot_key_excerpts(segments: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return the excerpts around hot keys. Keys with the same ``first_id`` form a hot-key group."""

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
        blocks = _Blocks(seeding, batch)
        group_by_key = _index_first_ids(batch, crowded=True)
        for chunk in blocks.lots(np.arange(len(blocks.first))):
            yield from blocks.excerpts(chunk, group_by_key)

    return map_batches(
        segments.where(F.array_contains("ends.crowded", True)),
        extract_excerpts,
        _EXCERPT_SCHEMA,
    )


def _match_segments(seeding: SeedConfig, batch: pa.RecordBatch) -> Iterator[Columns]:
    def decode_side(starts: pa.Array, hashes: pa.Array) -> PairSide:
        starts, offsets = from_blobs(starts, np.int32)
        pair_ids = np.arange(len(hashes)).repeat(np.diff(offsets))
        return PairSide(pair_ids, starts, from_blobs(hashes, np.int64)[0])

    for pairs in (
        batch[rows] for rows in slice_by_bytes(batch["hashes"], _HASH_SLICE_BYTES)
    ):
        query = decode_side(pairs["starts"], pairs["hashes"])
        source = decode_side(pairs["source_starts"], pairs["source_hashes"])
        for rows, start, source_start, length in seeding.matches(query, source):
            doc_keys = {
                name: pairs[name].to_numpy()[rows]
                for name in (*DOCUMENT_KEY, *SOURCE_KEY)
            }
            yield doc_keys | {
                "shift": source_start - start,
                "start": start,
                "length": length,
            }


def merge_overlapping_runs(
    diagonals: list[np.ndarray], start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping matches per diagonal, returning each run's first match index and length."""
    order = np.lexsort([start, *diagonals[::-1]])
    start, end = start[order], (start + length)[order]
    # Offset each diagonal past the previous one so a single running maximum works for all of them.
    base = np.cumsum(run_starts(*(column[order] for column in diagonals))) << 32
    first = np.flatnonzero(
        base + start > np.append(0, np.maximum.accumulate(base + end))[:-1]
    )
    return order[first], np.maximum.reduceat(end, first) - start[first]


def _matches_to_runs(matches: Records) -> Records:
    matches = matches | {"shift": matches["source_start"] - matches["start"]}
    diagonals = [matches[name] for name in (*DOCUMENT_KEY, *SOURCE_KEY, "shift")]
    first, lengths = merge_overlapping_runs(
        diagonals, matches["start"], matches["length"]
    )
    return take_records(matches, first) | {"length": lengths}


def _to_source_positions(seeds: Records, indices: np.ndarray) -> Records:
    return {
        source_name: seeds[name][indices]
        for name, source_name in zip(
            _POSITION_DTYPES, _SOURCE_POSITION_DTYPES, strict=True
        )
    }


def _hash_document_keys(records: Records, name: list[str]) -> np.ndarray:
    ids, versions = (records[column] for column in name)
    return mix64(combine_hashes(versions, mix64(ids.view(np.uint64))))


def _hash_document_pairs(pairs: Records) -> np.ndarray:
    return mix64(
        mix64(~_hash_document_keys(pairs, DOCUMENT_KEY))
        + _hash_document_keys(pairs, SOURCE_KEY)
    )


def _reduce_by_group(
    ufunc: np.ufunc, codes: np.ndarray, values: np.ndarray, initial: int
) -> np.ndarray:
    """Reduce ``values`` per group, where ``codes`` are zero-based group ids."""
    reduced = np.full(codes.max(initial=-1) + 1, initial, values.dtype)
    ufunc.at(reduced, codes, values)
    return reduced


def _argmin_by_group(codes: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return the index of each group's first record when ordered by ``columns``."""
    indices = np.arange(len(codes))
    for column in columns:
        values = column[indices]
        group_min = _reduce_by_group(
            np.minimum, codes, values, np.iinfo(values.dtype).max
        )
        min_indices = np.flatnonzero(values == group_min[codes])
        indices = indices[min_indices]
        codes = codes[min_indices]
    return _reduce_by_group(np.minimum, codes, indices, _ID_LIMITS.max)


def _first_occurrence_indices(seeds: Records, codes: np.ndarray) -> np.ndarray:
    return _argmin_by_group(codes, *(seeds[name] for name in _POSITION_DTYPES))
