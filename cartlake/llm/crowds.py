"""Source selection within large clusters (crowds) of similar segments, without an all-pairs join.

One source is enough to remove a word. Excerpts are therefore grouped by cluster, and each query (an
excerpt with uncovered seeds) is aligned with earlier candidates that share its keys until those
seeds are covered. Only candidates that add coverage are paired with it.

Every query first searches one tile of its cluster's candidates, which resolves most queries. The
rest search all remaining tiles, so no candidate is missed and only their cost grows with the
cluster size.
"""

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import from_blobs
from cartlake.llm.chaining import (
    ExtensionCache,
    Match,
    Passage,
    align,
    collinear_chains,
)
from cartlake.llm.runs import PairSide
from cartlake.llm.runtime import (
    Columns,
    Store,
    with_arrow_columns,
    map_groups,
    prefilter_by_keys,
    staging,
)
from cartlake.llm.seeds import DOCUMENT_KEY, SeedConfig
from cartlake.llm.words import TokenizedTexts, mix64
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all

# Approximate number of query words and candidate words in one search group.
_ASKING_WORDS = 2**11
_HOLDING_WORDS = 2**14
# The first candidate resolves most queries. For the rest, batches grow by this factor each round.
_GROWTH_FACTOR = 8

_EXCERPT_KEYS = [*DOCUMENT_KEY, "start"]
_SEARCH_SCHEMA = (
    "doc_id bigint, version int, start int, crowd bigint, asks boolean, low int, "
    "keys binary, starts binary, wanted binary, words binary, taken binary"
)
_SEARCH_FIELDS = [column.split()[0] for column in _SEARCH_SCHEMA.split(", ")]
_SOURCES_SCHEMA = (
    "sources array<struct<source_id bigint, source_version int, source_start int>>"
)


class _Excerpt:
    """A word range of a document, with its seed hash at each offset and its high-frequency keys."""

    def __init__(self, row: dict, seeds: np.ndarray):
        self.stretch = tuple(row[n] for n in _EXCERPT_KEYS)
        self.keys = memoryview(row["keys"]).cast("q")
        self.text = array("I", row["words"])
        self.seeds = seeds
        self.starts = np.arange(len(seeds))

    @cached_property
    def vocabulary(self) -> set[int]:
        return set(self.text)

    @cached_property
    def seed_list(self) -> list[int]:
        return self.seeds.tolist()


class _Query(_Excerpt):
    """An excerpt that needs sources. Only its common seeds are matched.

    ``wanted`` holds the offsets of its uncovered seeds, and ``taken`` is a mask of covered words.
    """

    def __init__(
        self, seeding: SeedConfig, row: dict, seeds: np.ndarray, cache: ExtensionCache
    ):
        super().__init__(row, seeds)
        self.seeding = seeding
        self.extensions = cache
        self.untried = []
        self.sources = []
        self.wanted = np.frombuffer(row["wanted"], np.int32)
        self.taken = np.frombuffer(bytearray(row["taken"] or len(self.text)), bool)
        self.starts = np.frombuffer(row["starts"], np.int32)
        window_bounds = np.arange(len(seeds)) + [[-seeding.reach], [seeding.reach + 1]]
        near_uncovered = np.less(*np.searchsorted(self.wanted, window_bounds))
        near_uncovered[self.starts] = False
        self.seeds = seeds[self.starts]
        self.rare = set(seeds[near_uncovered].tolist())

    def gains_from(self, candidate: _Excerpt, matches: np.ndarray) -> bool:
        """Align with the candidate, update the coverage and return whether it increased.

        The few candidates that share a rare seed are always accepted, without alignment.
        """
        if not self.rare.isdisjoint(candidate.seed_list):
            return True
        adds_coverage = False
        for start, end, *_ in self._passages(candidate, matches):
            covered = (start <= self.wanted) & (self.wanted + self.seeding.words <= end)
            adds_coverage |= covered.any() or not self.taken[start:end].all()
            self.wanted, self.taken[start:end] = self.wanted[~covered], True
        return adds_coverage

    def _passages(self, candidate: _Excerpt, matches: np.ndarray) -> Iterator[Passage]:
        if len(matches) and self._has_enough_words_of(candidate):
            thresholds = self.seeding.min_words, self.seeding.min_identity
            chains = collinear_chains(list(map(Match._make, matches.tolist())))
            # Repeated phrases yield one chain per shift. Skip covered chains, except for the best.
            for chain in chains:
                if chain is chains[0] or not self._is_settled(
                    chain[0].start, chain[-1].end
                ):
                    yield from align(
                        chain, self.text, candidate.text, *thresholds, self.extensions
                    )

    def _is_settled(self, start: int, end: int) -> bool:
        if not self.taken[start]:
            return False
        low, high = self.wanted.searchsorted([start + 1 - self.seeding.words, end])
        return low == high and self.taken[start:end].all()

    def _has_enough_words_of(self, candidate: _Excerpt) -> bool:
        """Check if any range could be a passage. Each word the candidate lacks costs an edit."""
        in_candidate = bytes(map(candidate.vocabulary.__contains__, self.text))
        min_words = self.seeding.min_words
        min_identity = self.seeding.min_identity - 1e-9
        if in_candidate.count(1) < min_words * min_identity:
            return False
        prefix_sums = (
            np.frombuffer(b"\0" + in_candidate, bool) - min_identity
        ).cumsum()
        return (
            prefix_sums[min_words:] >= np.minimum.accumulate(prefix_sums[:-min_words])
        ).any()


def useful_pairs(
    excerpts: DataFrame, docs: DataFrame, seeding: SeedConfig, store: Store
) -> DataFrame:
    """Pair each query's segment with the segments in its cluster (``crowd``) that add coverage.

    An excerpt is the word range [``low``, ``high``) of one of ``docs``. Queries (``asks``) also
    have the offsets of their common seeds (``starts``) and of those needing a source (``wanted``).
    """
    with staging(docs.sparkSession) as stage_temp:
        excerpts = stage_temp(_with_word_hashes(excerpts, docs))
        queries, candidates = excerpts.filter("asks"), excerpts.filter("NOT asks")
        tile_counts = stage_temp(_count_shards(candidates, _HOLDING_WORDS, "tiles"))
        # The cluster's first document precedes every query, so it always goes in tile 0.
        tile = F.when(F.col("doc_id") == F.col("crowd"), 0).otherwise(
            _shard_id("tiles")
        )
        candidates = lookup_join(candidates, tile_counts, "crowd", "inner").withColumn(
            "tile", tile
        )
        results = stage_temp(
            _match_tile(queries, F.lit(0), candidates.filter("tile = 0"), seeding)
        )
        queries = lookup_join(results, tile_counts, "crowd", "inner").filter(
            "length(wanted) > 0 AND tiles > 1"
        )
        if not queries.isEmpty():
            other_tiles = F.explode(F.sequence(F.lit(1), F.col("tiles") - 1))
            results = union_all(
                [
                    results,
                    _match_tile(
                        queries, other_tiles, candidates.filter("tile > 0"), seeding
                    ),
                ]
            )
        return store(results.select(*_EXCERPT_KEYS, F.inline("sources")))


def _with_word_hashes(excerpts: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each excerpt's word hashes as ``words``, and an empty coverage mask as ``taken``."""

    def hash_excerpts(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> Columns:
        words = TokenizedTexts(texts, lower=True)
        blobs = []
        for row, ranges in enumerate(map(zip, lows.to_pylist(), highs.to_pylist())):
            hashes = words.hashes_of(row).astype(np.uint32)
            blobs.append([hashes[low:high].tobytes() for low, high in ranges])
        return {"words": blobs}

    by_doc = excerpts.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("*")).alias("excerpt")
    )
    df = lookup_join(
        prefilter_by_keys(docs, "doc_id", excerpts), by_doc, DOCUMENT_KEY, "inner"
    )
    df = with_arrow_columns(
        df,
        hash_excerpts,
        ["text", "excerpt.low", "excerpt.high"],
        "words array<binary>",
    )
    df = df.select(F.inline(F.arrays_zip("excerpt", "words")))
    return df.select("excerpt.*", "words", F.lit(b"").alias("taken")).distinct()


def _count_shards(excerpts: DataFrame, words_per_shard: int, name: str) -> DataFrame:
    """Return the number of shards each cluster needs, at about ``words_per_shard`` words each."""
    total_words = F.sum(F.length("words")) / np.dtype(np.uint32).itemsize
    return excerpts.groupBy("crowd").agg(
        F.ceil(total_words / words_per_shard).alias(name)
    )


def _shard_id(num_shards_col: str) -> Column:
    return F.pmod(F.xxhash64(*_EXCERPT_KEYS, "low"), num_shards_col)


def _match_tile(
    queries: DataFrame, tile: Column, candidates: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Search a ``tile`` of candidates and return the updated queries with the ``sources`` found."""
    shard_counts = _count_shards(queries, _ASKING_WORDS, "teams")
    queries = lookup_join(queries, shard_counts, "crowd", "inner").withColumn(
        "tile", tile
    )
    candidates = lookup_join(candidates, shard_counts, "crowd", "inner")
    sides = [
        queries.withColumn("team", _shard_id("teams")),
        candidates.withColumn(
            "team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1))
        ),
    ]
    group_key = F.xxhash64("crowd", F.col("tile").cast("bigint"), "team").alias(
        "meeting"
    )
    df = union_all(side.select(*_SEARCH_FIELDS, group_key) for side in sides)
    # Groups are small to shuffle but expensive to process, so AQE must not coalesce partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(num_partitions, "meeting")
    return map_groups(
        df,
        "meeting",
        partial(_search_tile, seeding),
        f"{_SEARCH_SCHEMA}, {_SOURCES_SCHEMA}",
    )


def _search_tile(seeding: SeedConfig, tile: pa.Table) -> Columns:
    """Probe each query's earlier candidates, most shared keys first, until its seeds are covered."""
    tile = tile.sort_by(
        [(name, "ascending") for name in (*_EXCERPT_KEYS, "low", "keys")]
    )
    queries = []
    candidates = []
    cache = ExtensionCache()
    for row, seeds in zip(
        tile.to_pylist(), _hash_seeds(seeding, tile["words"]), strict=True
    ):
        if row["asks"]:
            queries.append(_Query(seeding, row, seeds, cache))
        else:
            candidates.append(_Excerpt(row, seeds))
    postings, num_indexed = defaultdict(list), 0
    for query in queries:
        while (
            num_indexed < len(candidates)
            and candidates[num_indexed].stretch[0] < query.stretch[0]
        ):
            for key in candidates[num_indexed].keys:
                postings[key].append(num_indexed)
            num_indexed += 1
        shared_key_counts = Counter(
            [idx for key in query.keys for idx in postings.get(key, ())]
        )
        query.untried = [candidates[idx] for idx, _ in shared_key_counts.most_common()]
    _probe_candidates(seeding, queries)
    query_rows = tile.filter(tile["asks"])
    return {name: query_rows[name].combine_chunks() for name in _SEARCH_FIELDS} | {
        "wanted": [query.wanted.tobytes() for query in queries],
        "taken": [query.taken.tobytes() for query in queries],
        "sources": [query.sources for query in queries],
    }


def _hash_seeds(seeding: SeedConfig, excerpts: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the seed hash at every start offset of each excerpt."""
    words, offsets = from_blobs(excerpts, np.uint32)
    hashes = np.zeros(len(words) + 1 - seeding.words, np.uint64)
    for shift in range(seeding.words):
        hashes = mix64(hashes + words[shift : shift + len(hashes)])
    return [
        hashes[low : high + 1 - seeding.words]
        for low, high in pairwise(offsets.tolist())
    ]


def _probe_candidates(seeding: SeedConfig, queries: list[_Query]) -> None:
    """Probe the queries' candidates in rounds, so seed matching is batched across many pairs."""
    batch_size = 1
    while pairs := [
        (query, candidate)
        for query in queries
        for candidate in query.untried[:batch_size]
    ]:
        match_batches = seeding.matches(*map(_build_side, zip(*pairs, strict=True)))
        matches = np.vstack(
            [np.zeros((0, 4), np.int64), *map(np.column_stack, match_batches)]
        )
        bounds = np.searchsorted(matches[:, 0], np.arange(len(pairs) + 1)).tolist()
        for (query, candidate), (low, high) in zip(
            pairs, pairwise(bounds), strict=True
        ):
            if query.untried and query.gains_from(candidate, matches[low:high, 1:]):
                query.sources.append(candidate.stretch)
            if not len(query.wanted):
                query.untried = []
        for query in queries:
            del query.untried[:batch_size]
        batch_size *= _GROWTH_FACTOR


def _build_side(excerpts: tuple[_Excerpt, ...]) -> PairSide:
    pair_ids = np.arange(len(excerpts)).repeat(
        [len(excerpt.seeds) for excerpt in excerpts]
    )
    starts, seeds = zip(
        *((excerpt.starts, excerpt.seeds) for excerpt in excerpts), strict=True
    )
    return PairSide(pair_ids, np.concatenate(starts), np.concatenate(seeds))
