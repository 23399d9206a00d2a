"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. Extract each word n-gram as a seed. Seeds are short enough that every passage has an unedited one.
2. Match spans and frequent seeds against their first occurrences in the corpus. A passage shared
   by a million documents therefore produces a million matches rather than a quadratic number.
3. Chain the matches for each document pair.
4. Fetch the pages of the earlier document that each chain overlaps, and align the chain word by
   word. Only passages verified by the alignment are removed.
5. Match the remaining text against other documents sharing its seeds, then chain and align again.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import lengths_to_offsets, run_starts
from cartlake.llm.chaining import ExtensionCache, Match, Text, align, collinear_chains
from cartlake.llm.crowds import useful_pairs
from cartlake.llm.packets import Records
from cartlake.llm.runtime import (
    Columns,
    with_arrow_columns,
    prefilter_by_keys,
    stage,
    staging,
    unique_column_name,
)
from cartlake.llm.seeds import (
    DOCUMENT_KEY,
    SOURCE_KEY,
    SeedConfig,
    match_first_occurrences,
    find_additional_matches,
    find_shared_seeds,
)
from cartlake.llm.words import TokenizedTexts, merge_spans
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all

_PAGE_WORDS = 128
# Chains with the same source page range share a row, with their matches and sizes packed as binary.
_CHAIN_SCHEMA = (
    "doc_id bigint, version int, source_id bigint, source_version int, "
    "first_page int, last_page int, matches binary, sizes binary"
)
_PASSAGE_SCHEMA = (
    "start int, end int, source_id bigint, source_start int, source_end int, edits int"
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for duplicate passages. Text is split on ASCII whitespace and ASCII-lowercased.

    Attributes:
        min_words: Minimum length, in words, of a passage to remove.
        min_identity: Minimum fraction of a passage's words that must match without edits.
        seed_words: Maximum words per seed. Seeds are shorter if ``min_identity`` requires it.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("a seed must fit into the shortest passage")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must lie in (0, 1]")

    @property
    def seeding(self) -> SeedConfig:
        """The config with the longest seeds that ensures a passage shares one with its source."""
        for seed_length in range(self.seed_words, 0, -1):
            seed_config = SeedConfig(seed_length, self.min_words, self.min_identity)
            if seed_config.least_shared > 0:
                break
        return seed_config


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``passages`` (the word ranges in both
    documents and the number of edits between them). Existing columns with these names are replaced.

    All rows are returned. Null, empty and short texts are unchanged, and a fully duplicated text
    becomes empty. Duplicates within a document are kept. Rows with the same id are not compared
    with each other, so duplicate rows get the same result. Rows with a null id are never matched.
    """
    spark = docs.sparkSession
    seed_config = rules.seeding
    key_columns = _document_key_columns(docs)
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(*key_columns, "text")
    with staging(spark) as store:
        with staging(spark) as temp_store:
            shared_seeds = find_shared_seeds(keyed_docs, seed_config, temp_store)
            # Defer short chains to the second pass, which aligns even a single seed.
            build_long_chains = partial(
                _build_chains, seed_config.reach, rules.min_words // 3
            )
            chains = temp_store(
                match_first_occurrences(
                    shared_seeds, seed_config, build_long_chains, _CHAIN_SCHEMA
                )
            )
            candidates = temp_store(_with_source_pages(chains, keyed_docs))
            known_passages = store(_align_passages(keyed_docs, candidates, rules))
            shared_seeds = store(
                lookup_join(shared_seeds, known_passages, DOCUMENT_KEY)
            )
        select_pairs = partial(
            useful_pairs, docs=keyed_docs, seeding=seed_config, store=store
        )
        build_all_chains = partial(_build_chains, seed_config.reach, seed_config.words)
        chains = store(
            find_additional_matches(
                shared_seeds,
                seed_config,
                select_pairs,
                build_all_chains,
                _CHAIN_SCHEMA,
                store,
            )
        )
        evidence_df = stage(
            _with_source_pages(chains, keyed_docs).join(
                known_passages, DOCUMENT_KEY, "full"
            )
        )
    evidence_col = unique_column_name(docs, "evidence")
    edited_col = unique_column_name(docs, "edited")
    evidence_df = evidence_df.select(F.struct("*").alias(evidence_col))
    join_condition = [
        key == F.col(evidence_col)[name]
        for key, name in zip(key_columns, DOCUMENT_KEY, strict=True)
    ]
    deduplicated = with_arrow_columns(
        docs.join(evidence_df, join_condition, "left"),
        partial(_remove_passages, rules, edited_col),
        ["text", *(F.col(evidence_col)[name] for name in ("chains", "pages", "known"))],
        f"{edited_col} binary, n_words bigint, n_removed bigint, passages array<struct<{_PASSAGE_SCHEMA}>>",
    )
    text = F.coalesce(F.col(edited_col).cast("string"), "text")
    return deduplicated.withColumn("text", text).drop(evidence_col, edited_col)


def _document_key_columns(docs: DataFrame) -> list[Column]:
    """Return id and version columns. Every seed carries the version, so hash only if ids repeat."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    ids_are_unique = (
        docs.select(doc_id)
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    return [doc_id, (F.lit(0) if ids_are_unique else F.hash("text")).alias("version")]


def _align_passages(
    docs: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align candidate chains and return one row of sorted ``known`` passages per document."""

    def verify_candidates(
        texts: pa.Array, chains: pa.Array, pages: pa.Array
    ) -> Columns:
        evidence = chains, pages, pa.nulls(len(texts))
        return {"known": _passages(rules, rules.seed_words, texts, *evidence)}

    rows = prefilter_by_keys(docs, "doc_id", candidates).join(candidates, DOCUMENT_KEY)
    rows = with_arrow_columns(
        rows,
        verify_candidates,
        ["text", "chains", "pages"],
        f"known array<struct<{_PASSAGE_SCHEMA}>>",
    )
    return rows.select(*DOCUMENT_KEY, "known").filter(F.size("known") > 0).distinct()


def _build_chains(reach: int, least_span: int, matches: Records) -> Columns:
    """Build chains of at least ``least_span`` words, grouped by source pages within ``reach``."""
    rows = []
    for pair, runs in _runs_by_pair(matches, least_span):
        chains_by_page_range = defaultdict(list)
        for chain in collinear_chains(runs):
            if chain[-1].end - chain[0].start >= least_span:
                first_page = max(0, chain[0].source_start - reach) // _PAGE_WORDS
                chains_by_page_range[
                    first_page, (chain[-1].source_end + reach) // _PAGE_WORDS
                ].append(chain)
        for page_range, chains in chains_by_page_range.items():
            flat_matches = array(
                "i", [n for chain in chains for match in chain for n in match]
            )
            rows.append(
                (
                    *pair,
                    *page_range,
                    flat_matches.tobytes(),
                    array("i", map(len, chains)).tobytes(),
                )
            )
    column_names = [column.split()[0] for column in _CHAIN_SCHEMA.split(", ")]
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def _runs_by_pair(
    matches: Records, least_span: int
) -> Iterator[tuple[list, list[Match]]]:
    """Yield each document-source pair and its matches if they span at least ``least_span`` words."""
    ends = matches["start"] + matches["length"]
    pairs = np.column_stack([matches[name] for name in (*DOCUMENT_KEY, *SOURCE_KEY)])
    runs = np.column_stack([matches[name] for name in Match._fields])
    group_starts = np.flatnonzero(run_starts(*pairs.T))
    spans = np.maximum.reduceat(ends, group_starts) - np.minimum.reduceat(
        runs[:, 0], group_starts
    )
    for (start, end), span in zip(
        pairwise([*group_starts.tolist(), len(runs)]), spans, strict=True
    ):
        if span >= least_span:
            yield pairs[start].tolist(), list(
                map(Match._make, runs[start:end].tolist())
            )


def _with_source_pages(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Collect each document's ``chains`` and the source ``pages`` of word hashes they reference."""
    required_pages = chains.select(
        *DOCUMENT_KEY,
        *SOURCE_KEY,
        F.explode(F.sequence("first_page", "last_page")).alias("page"),
    ).distinct()
    pages_by_source = required_pages.groupBy(SOURCE_KEY).agg(
        F.collect_set("page").alias("numbers")
    )

    def read_pages(texts: pa.Array, page_numbers: pa.Array) -> Columns:
        words = TokenizedTexts(texts, lower=True)
        pages = []
        for row, row_page_numbers in enumerate(page_numbers.to_pylist()):
            hashes = words.hashes_of(row).astype(np.uint32)
            pages.append(
                [
                    (n, hashes[n * _PAGE_WORDS :][:_PAGE_WORDS].tobytes())
                    for n in row_page_numbers
                ]
            )
        return {"pages": pages}

    sources = prefilter_by_keys(docs.toDF(*SOURCE_KEY, "text"), "source_id", chains)
    sources = lookup_join(sources, pages_by_source, SOURCE_KEY, "inner")
    pages_schema = "pages array<struct<page int, words binary>>"
    pages = (
        with_arrow_columns(sources, read_pages, ["text", "numbers"], pages_schema)
        .select(*SOURCE_KEY, F.inline("pages"))
        .distinct()
    )
    fetched_pages = lookup_join(required_pages, pages, [*SOURCE_KEY, "page"], "inner")
    chain = F.struct(*SOURCE_KEY, "first_page", "last_page", "matches", "sizes")
    parts = [
        chains.select(*DOCUMENT_KEY, chain.alias("chain")),
        fetched_pages.select(
            *DOCUMENT_KEY, F.struct(*SOURCE_KEY, "page", "words").alias("page")
        ),
    ]
    return (
        union_all(parts)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_list("chain").alias("chains"),
            F.collect_list("page").alias("pages"),
        )
    )


def _remove_passages(
    rules: PassageRules, edited: str, texts: pa.Array, *evidence: pa.Array
) -> Columns:
    words = TokenizedTexts(texts)
    passages = _passages(rules, rules.seeding.reach, texts, *evidence)
    edited_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in range(len(texts)):
        if spans := merge_spans(passage[:2] for passage in passages[row]):
            edited_texts[row] = words.without(row, spans)
            removed_counts[row] = sum(end - start for start, end in spans)
    return {
        edited: edited_texts,
        "n_words": words.counts,
        "n_removed": removed_counts,
        "passages": passages,
    }


def _passages(
    rules: PassageRules,
    margin: int,
    texts: pa.Array,
    chains: pa.Array,
    pages: pa.Array,
    known: pa.Array,
) -> list[list]:
    """Merge each text's ``known`` passages with those verified from its chains."""
    passages = (
        _to_tuples(known)
        if known.null_count < len(known)
        else [[] for _ in range(len(known))]
    )
    chains = _to_tuples(chains)
    pages = _to_tuples(pages)
    extension_cache = ExtensionCache()
    rows_with_chains = np.flatnonzero(list(map(len, chains)))
    words = TokenizedTexts(texts.take(rows_with_chains), lower=True)
    for i, row in enumerate(rows_with_chains.tolist()):
        text = array("I", words.hashes_of(i).astype(np.uint32).tobytes())
        evidence = chains[row], pages[row], passages[row]
        passages[row] = _verify_chains(rules, margin, text, *evidence, extension_cache)
    return passages


def _to_tuples(values: pa.Array) -> list:
    """Convert Arrow values column by column, mapping structs to tuples and null lists to ``[]``."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(_to_tuples, values.flatten()), strict=True))
    if pa.types.is_nested(values.type):
        items = _to_tuples(values.flatten())
        offsets = lengths_to_offsets(
            pc.list_value_length(values).fill_null(0).to_numpy()
        )
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    return values.to_numpy(zero_copy_only=False).tolist()


def _unpack_longest_first(chains: list) -> list[tuple]:
    """Unpack chains into (source key and page range, flattened matches) tuples, longest first."""
    unpacked = []
    for *source_pages, matches, sizes in chains:
        flat_matches = array("i", matches).tolist()
        bounds = pairwise(accumulate(array("i", sizes), initial=0))
        unpacked += [
            (source_pages, flat_matches[3 * start : 3 * end]) for start, end in bounds
        ]
    return sorted(unpacked, key=lambda chain: (-sum(chain[1][2::3]), chain))


def _verify_chains(
    rules: PassageRules,
    margin: int,
    text: Text,
    chains: list,
    pages: list,
    known: list,
    extension_cache: ExtensionCache,
) -> list:
    """Align chains longest first, skipping any whose span plus ``margin`` is already covered."""
    page_lookup = {page[:-1]: page[-1] for page in pages}
    covered, passages = bytearray(len(text)), list(known)
    for start, end, *_ in known:
        covered[start:end] = b"\1" * (end - start)
    for (
        source_id,
        source_version,
        first_page,
        last_page,
    ), flat_matches in _unpack_longest_first(chains):
        if (
            covered.find(
                0,
                max(0, flat_matches[0] - margin),
                flat_matches[-3] + flat_matches[-1] + margin,
            )
            < 0
        ):
            continue
        source_pages = [
            page_lookup[source_id, source_version, n]
            for n in range(first_page, last_page + 1)
        ]
        source, offset = array("I", b"".join(source_pages)), first_page * _PAGE_WORDS
        matches = [
            Match(start, source_start - offset, length)
            for start, source_start, length in zip(
                flat_matches[0::3], flat_matches[1::3], flat_matches[2::3]
            )
            if text[start : start + length]
            == source[source_start - offset : source_start - offset + length]
        ]
        for alignment in align(
            matches, text, source, rules.min_words, rules.min_identity, extension_cache
        ):
            if covered.find(0, alignment.start, alignment.end) < 0:
                continue
            covered[alignment.start : alignment.end] = b"\1" * (
                alignment.end - alignment.start
            )
            passages = [
                p for p in passages if p[0] < alignment.start or alignment.end < p[1]
            ]
            source_span = (
                alignment.source_start + offset,
                alignment.source_end + offset,
            )
            passages.append(
                (
                    alignment.start,
                    alignment.end,
                    source_id,
                    *source_span,
                    alignment.edits,
                )
            )
    return sorted(passages)
