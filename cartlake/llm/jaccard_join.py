"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join partitions the metric space into regions around pivot documents:

1. Unrelated texts are all at distance 1 from one another, so pivots sampled at random from the
   whole corpus would put every document into every boundary window. The initial pivots are
   therefore chosen from each document's own neighborhood, using its rarest shingles.
2. A region that is too large for a task is split into the Voronoi cells of new pivots, and
   documents near a boundary are replicated to the neighboring cell, as required by the triangle
   inequality. Splitting is recursive, first across the cluster and then within each task.
3. Documents within half the distance threshold of a pivot are linked without being compared. Any
   remaining region that is too dense to split is compared in tiles of bounded size.

Regions overlap. A pair of members that share a *tag* is handled elsewhere, so each link is counted
once. Tasks return a link count and one edge per member, never the full list of pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import metric_space
from cartlake.llm.arrays import (
    segment_indices,
    lengths_to_offsets,
    run_starts,
    to_blobs,
)
from cartlake.llm.postings import repeated_postings
from cartlake.llm.runtime import (
    Columns,
    with_arrow_columns,
    map_groups,
    stage,
    unique_column_name,
)
from cartlake.llm.words import TokenizedTexts
from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all

# A member's load is its shingle count plus this overhead for its row in a task's adjacency matrix.
_MEMBER_LOAD = 2_000
# The prefix covers the shingles a match may lack, plus the required overlap divided by this value.
_PREFIX_OVERLAP = 6
_MEMBER_COLUMNS = ["region", "digest", "copies", "shingles", "load", "tags"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and per-task size limit for the similarity join.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
            A text with fewer words is a single shingle.
        threshold: Minimum Jaccard similarity for a link, compared using integer arithmetic.
        region_load: Maximum size of a region joined by one task, roughly in shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    region_load: int = 3_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of each size must share with a match."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link similar documents and return each input row's connected component and link count.

    Reads only ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the component, including its own), ``n_links`` (the number of other rows it is
    linked to), ``digest`` (the hash of its text) and ``group`` (one digest per component).

    A null text or one without words has no shingles, links or ``group``. Matching uses only the
    text: duplicate rows count like any other copy, and a row with a null id is linked but never
    supplies the component id. The threshold is inclusive. Empty input produces empty output.
    """
    docs = docs.select(
        "doc_id",
        "text",
        _text_digest().alias("digest"),
        F.xxhash64("text").alias("key"),
    )

    def count_shingles(texts: pa.Array) -> Columns:
        return {"n_shingles": np.diff(shingle_sets(texts, config.shingle_words)[1])}

    doc_stats = stage(
        with_arrow_columns(docs, count_shingles, ["text"], "n_shingles bigint").drop(
            "text"
        )
    )
    distinct_texts = (
        doc_stats.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.min("doc_id").alias("first_id"),
            _count("copies"),
        )
    )
    members = _assign_initial_regions(docs, distinct_texts, config)
    edges = stage(_join_regions(members, config))

    roots = connected_components(edges.select("digest", "partner")).toDF(
        "digest", "root"
    )
    totals = (
        union_all([distinct_texts, roots, edges.select("digest", "links")])
        .groupBy("digest")
        .agg(
            F.coalesce(F.min("root"), "digest").alias("group"),
            F.min("first_id").alias("first_id"),
            (F.sum(F.coalesce("links", "copies")) - 1).alias("n_links"),
        )
    )
    component_ids = totals.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return lookup_join(
        doc_stats, lookup_join(totals, component_ids, "group"), "digest"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "digest",
        "group",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Rows without words have no links and are kept. Rows with the same id and text are deduplicated.
    A row with a null id is kept only if its component has no row with an id.
    """
    joined = jaccard_join(docs, config).withColumn("row", _row_key(F.col("digest")))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    key_column = unique_column_name(docs, "row")
    canonical_keys = joined.groupBy(F.coalesce("group", "row")).agg(
        F.min(sort_key)["row"].alias(key_column)
    )
    return (
        docs.withColumn(key_column, _row_key(_text_digest()))
        .join(stage(canonical_keys.select(key_column)), key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the set offsets."""
    words = TokenizedTexts(texts, lower=True)
    lengths = np.minimum(words.counts, shingle_words)[words.owners]
    starts = np.flatnonzero(words.remaining >= lengths)
    hashes = words.phrase_hashes(starts, lengths[starts]).view(np.int64)
    text_ids = words.owners[starts]
    id_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_ids, id_range).tolist()):
        hashes[start:end].sort()
    distinct = run_starts(text_ids, hashes)
    return hashes[distinct], np.searchsorted(text_ids[distinct], id_range)


def _assign_initial_regions(
    docs: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each distinct text to each of its pivots' regions, tagged with its earlier pivots."""
    candidates = distinct_texts.join(
        _find_candidate_pivots(docs, config), "key"
    ).select(
        _row_key(F.col("digest"), "first_id").alias("row"), "digest", "copies", "pivots"
    )
    # Join on both id and text to avoid skew: duplicates of one text spread across all tasks.
    candidate_docs = docs.select(_row_key(F.col("digest")).alias("row"), "text").join(
        candidates, "row"
    )

    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts, config.shingle_words)
        return {
            "shingles": to_blobs(hashes, offsets),
            "load": np.diff(offsets) + _MEMBER_LOAD,
        }

    return (
        with_arrow_columns(
            candidate_docs.dropDuplicates(["row"]),
            compute_shingles,
            ["text"],
            "shingles binary, load bigint",
        )
        .select("*", F.posexplode("pivots").alias("earlier", "region"))
        .withColumn("tags", F.slice("pivots", 1, F.col("earlier")))
        .select(_MEMBER_COLUMNS)
    )


def _find_candidate_pivots(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the sorted ``pivots`` for each text's ``key``. Linked texts share at least one.

    Uses prefix filtering. A text's prefix holds its smallest hashes: as many as a match may lack,
    plus an extension. Linked texts therefore share at least ``needed`` prefix shingles, and the
    rarest remains after each drops its ``needed - 1`` most frequent ones. A shingle's pivot is one
    of the texts containing it. Texts with too few shared shingles cannot match and are omitted.
    """

    def build_prefix_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        hashes, offsets = shingle_sets(batch["text"], config.shingle_words)
        sizes = np.diff(offsets)
        min_overlap = config.least_overlap(sizes)
        extension = -(-min_overlap // _PREFIX_OVERLAP)
        min_match_extension = -(-config.least_overlap(min_overlap) // _PREFIX_OVERLAP)
        text_ids, positions = segment_indices(sizes - min_overlap + extension)
        return {
            "hash": hashes[offsets[text_ids] + positions],
            "key": batch["key"].to_numpy()[text_ids],
            "needed": min_match_extension[text_ids],
        }

    payload_dtypes = {"key": np.int64, "needed": np.int32}
    has_min_overlap = F.size("shared") >= F.col("needed")
    postings = stage(
        repeated_postings(
            docs.select("key", "text"), build_prefix_postings, payload_dtypes
        )
        .groupBy("key", "needed")
        .agg(F.collect_set("hash").alias("shared"))
        .filter(has_min_overlap)
        .select("key", "needed", F.explode("shared").alias("hash"))
    )
    shingle_stats = postings.groupBy("hash").agg(
        _count("holders"), F.min("key").alias("pivot")
    )
    rarest = F.slice(F.sort_array("shared"), 1, F.size("shared") - F.col("needed") + 1)
    return (
        lookup_join(
            postings, shingle_stats.filter(F.col("holders") > 1), "hash", "inner"
        )
        .groupBy("key", "needed")
        .agg(F.collect_list(F.struct("holders", "pivot", "hash")).alias("shared"))
        .filter(has_min_overlap)
        .select("key", F.sort_array(F.array_distinct(rarest["pivot"])).alias("pivots"))
    )


def _join_regions(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return rows of ``digest``, a ``partner`` in its component, and a partial ``links`` count."""
    bounded_regions, core_edges = [], []
    members = stage(members).withColumn("parent_load", F.lit(None).cast("bigint"))
    while True:
        oversized = stage(_find_oversized_regions(members, config))
        dense_flags = oversized.agg(F.collect_set("dense")).first()[0]
        bounded_regions.append(
            members.join(oversized, "region", "left_anti") if dense_flags else members
        )
        members = members.join(oversized, "region")
        if True in dense_flags:
            bounded_regions.append(_split_into_tiles(members.filter("dense"), config))
        if False not in dense_flags:
            break
        members = members.filter(~F.col("dense")).withColumn(
            "member", F.xxhash64("digest")
        )
        shingle_stats = stage(_region_shingle_stats(members, config))
        members = stage(
            _split_into_cells(
                _prune_isolated_members(members, shingle_stats), shingle_stats, config
            )
        )
        core_edges.append(_core_links(members))

    def join_region(region: pa.Table) -> Columns:
        region = region.sort_by("digest")
        sets = [
            np.frombuffer(blob, np.int64) for blob in region["shingles"].to_pylist()
        ]
        adjacency = metric_space.adjacency_matrix(sets, config.ratio)
        tags = [
            np.array(member_tags, np.int64)
            for member_tags in region["tags"].to_pylist()
        ]
        local_links = adjacency & (metric_space.overlaps(tags) == 0)
        digests = region["digest"].combine_chunks()
        has_link = adjacency.any(axis=1)
        return {
            "digest": digests.filter(has_link),
            "partner": digests.take(metric_space.first_reachable(adjacency)[has_link]),
            "links": (local_links @ region["copies"].to_numpy())[has_link],
        }

    regions = union_all(df.select(_MEMBER_COLUMNS) for df in bounded_regions)
    joined = map_groups(
        regions, "region", join_region, "digest binary, partner binary, links bigint"
    )
    return union_all([joined, *core_edges])


def _find_oversized_regions(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find regions too large for one task; ``dense`` flags those the last split barely shrank."""
    is_dense = F.sum("load") > metric_space.DENSE_RATIO * F.max("parent_load")
    return (
        members.groupBy("region")
        .agg(
            F.sum("load").alias("region_load"), _count("size"), is_dense.alias("dense")
        )
        .filter((F.col("region_load") > config.region_load) & (F.col("size") > 2))
        .fillna(False, "dense")
    )


def _region_shingle_stats(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each region's shingles that occur in exactly one member or in a majority of them."""

    def decode_shingles(blobs: pa.Array) -> Columns:
        sets = [np.frombuffer(blob, np.int64) for blob in blobs.to_pylist()]
        sizes = np.array([len(hashes) for hashes in sets])
        return {"hashes": sets, "spare": sizes - config.least_overlap(sizes)}

    return (
        with_arrow_columns(
            members, decode_shingles, ["shingles"], "hashes array<bigint>, spare bigint"
        )
        .select("region", "size", "member", "spare", F.explode("hashes").alias("hash"))
        .groupBy("region", "size", "hash")
        .agg(
            _count("holders"),
            F.min("member").alias("member"),
            F.min("spare").alias("spare"),
        )
        .filter((F.col("holders") == 1) | (2 * F.col("holders") > F.col("size")))
    )


def _prune_isolated_members(members: DataFrame, shingle_stats: DataFrame) -> DataFrame:
    """Drop members with too many unshared shingles to match anything in their region.

    This removes the many documents that share one passage and little else.
    """
    isolated = (
        shingle_stats.filter(F.col("holders") == 1)
        .groupBy("region", "member")
        .agg((F.count("*") > F.min("spare")).alias("alone"))
        .filter("alone")
    )
    return members.join(isolated, ["region", "member"], "left_anti").select(
        _MEMBER_COLUMNS
    )


def _split_into_cells(
    members: DataFrame, shingle_stats: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split each region into overlapping Voronoi cells. ``core`` identifies a cell's inner ball.

    The first pivot is the set of majority shingles, since independent variants of one text are
    half as far from it as from one another. The other pivots are sampled by hash.
    """
    majority_sets = (
        shingle_stats.filter(F.col("holders") > 1)
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("hash")).alias("majority"))
    )
    radius = float(1 - config.ratio)
    bucket_hash = F.xxhash64("digest", "region")
    sample_hash = F.xxhash64("region", "digest")
    bucket_filters = (
        F.pmod(bucket_hash, metric_space.NUM_PIVOTS) == i
        for i in range(metric_space.NUM_PIVOTS)
    )
    sampled_pivots = F.array(
        *(
            F.min_by("shingles", F.when(in_bucket, sample_hash))
            for in_bucket in bucket_filters
        )
    )
    pivots = members.groupBy("region").agg(
        F.array_compact(sampled_pivots).alias("pivots"),
        F.sum("load").alias("parent_load"),
    )

    def assign_cells(
        sets: pa.Array, majority_sets: pa.Array, sampled_pivots: pa.Array
    ) -> Columns:
        distances = np.full((len(sets), 1 + metric_space.NUM_PIVOTS), np.inf)
        for row, (blob, majority, pivot_blobs) in enumerate(
            zip(sets, majority_sets, sampled_pivots, strict=True)
        ):
            member_set, *pivot_sets = (
                np.frombuffer(b.as_buffer(), np.int64) for b in (blob, *pivot_blobs)
            )
            if majority.is_valid:
                pivot_sets.insert(0, majority.values.to_numpy())
            distances[row, : len(pivot_sets)] = metric_space.pivot_distances(
                member_set, pivot_sets
            )
        home_cell, cell_mask = metric_space.voronoi_cells(distances, radius)
        return {
            "home": home_cell,
            "cells": pa.ListArray.from_arrays(
                lengths_to_offsets(cell_mask.sum(axis=1)), cell_mask.nonzero()[1]
            ),
            "central": distances[np.arange(len(sets)), home_cell]
            <= radius / 2 - metric_space.EPSILON,
        }

    assigned = with_arrow_columns(
        lookup_join(
            members, pivots.join(majority_sets, "region", "left"), "region", "inner"
        ),
        assign_cells,
        ["shingles", "majority", "pivots"],
        "home bigint, cells array<bigint>, central boolean",
    )
    cell_id = F.xxhash64("region", "cell")
    is_replica = F.col("cell") != F.col("home")
    core_id = F.when(
        ~is_replica & F.col("central") & (F.size("tags") == 0),
        F.xxhash64(cell_id, F.lit(0)),
    )
    tag = F.when(is_replica, F.xxhash64(cell_id, F.lit(1))).otherwise(core_id)
    return (
        assigned.withColumn("cell", F.explode("cells"))
        .withColumns({"region": cell_id, "core": core_id, "tags": _append_tag(tag)})
        .select(*_MEMBER_COLUMNS, "core", "parent_load")
    )


def _core_links(members: DataFrame) -> DataFrame:
    """Link all members of each core; the triangle inequality guarantees that they match."""
    core_members = members.filter(F.col("core").isNotNull())
    cores = core_members.groupBy("core").agg(
        F.min("digest").alias("partner"), F.sum("copies").alias("all_copies")
    )
    link_count = (F.col("all_copies") - F.col("copies")).alias("links")
    return lookup_join(core_members, cores, "core", "inner").select(
        "digest", "partner", link_count
    )


def _split_into_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition dense regions into blocks and emit a region per block pair to compare.

    Members with the most common tag, such as a core, get separate blocks that need not be compared
    with one another. This keeps the cost of a large group of near-duplicates linear in its size.
    """
    top_tags = (
        members.select("region", "load", F.explode("tags").alias("tag"))
        .groupBy("region", "tag")
        .agg(F.sum("load").alias("load"))
        .groupBy("region")
        .agg(F.max(F.struct("load", "tag")).alias("commonest"))
    )
    top_tag_load = F.coalesce("commonest.load", F.lit(0))
    has_top_tag = F.coalesce(
        F.array_contains("tags", F.col("commonest.tag")), F.lit(False)
    )
    n_regular_blocks = F.ceil(
        2 * (F.col("region_load") - top_tag_load) / config.region_load
    )
    n_top_tag_blocks = F.ceil(2 * top_tag_load / config.region_load)
    block_hash = F.xxhash64("digest", "region")
    block_id = F.when(
        has_top_tag, n_regular_blocks + F.pmod(block_hash, n_top_tag_blocks)
    )
    block_id = block_id.otherwise(F.pmod(block_hash, n_regular_blocks))
    n_paired_blocks = n_regular_blocks + F.when(has_top_tag, 0).otherwise(
        n_top_tag_blocks
    )
    tile_id = F.xxhash64(
        "region", F.least("block", "other"), F.greatest("block", "other")
    )
    block_tag = F.when(F.col("block") != F.col("other"), F.xxhash64(tile_id, "block"))
    return (
        lookup_join(members, top_tags, "region")
        .filter(n_regular_blocks > 0)
        .select(
            *_MEMBER_COLUMNS, block_id.alias("block"), n_paired_blocks.alias("partners")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns({"region": tile_id, "tags": _append_tag(block_tag)})
    )


def _append_tag(tag: Column) -> Column:
    return F.array_compact(F.array_append("tags", tag))


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _row_key(digest: Column, doc_id: str = "doc_id") -> Column:
    return F.concat(
        digest, F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")
    )


def _count(name: str) -> Column:
    return F.count("*").alias(name)
