"""Main-text extraction from web pages with a recurrent block labeller.

A page is parsed into a sequence of leaf blocks. Each is encoded as a vector of its hashed tag path,
its hashed words and a few shape and position features. A bidirectional LSTM labels every block
using the whole page as context (Leonhardt et al., "Boilerplate Removal using a Neural Sequence
Labeling Model", WWW 2020).

Training is weakly supervised: labels come from semantic markup such as ``<article>``. The model
also trains on copies with that markup removed, so it generalises to pages that lack it.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.layouts import LayoutGenerator, obfuscate_markup
from cartlake.llm.lstm import SequenceLabeller
from cartlake.llm.markup import PATH_BITS, Block, Element, Role, parse_blocks
from cartlake.llm.runtime import (
    Columns,
    with_arrow_columns,
    seeded_sample,
    seeded_sample_predicate,
)
from cartlake.llm.words import TokenizedTexts

_WORD_BUCKETS = 32
_LEAF_TAGS = ("p", "h1", "h2", "h3", "li", "td", "div", "blockquote", "pre")
_NUM_FEATURES = 21 + len(_LEAF_TAGS)
_TRAINING_BLOCKS = 200
# A div or list item above this link density counts as navigation, even inside the article.
_LINK_BOX_RATIO = 0.9
# Hashed features are numerous and noisy. Scale them down so the model prefers other features.
_PATH_WEIGHT = 0.15


@dataclass(frozen=True)
class LabellerConfig:
    """Training settings for the block labeller.

    Attributes:
        max_pages, max_page_bytes: Limits on the seeded training sample. Extraction accepts pages
            of any size.
        layouts: Number of synthetic pages to generate from the words of that sample.
        units: Hidden state size in each direction.
        steps: Number of training batches.
    """

    max_pages: int = 200
    max_page_bytes: int = 300_000
    layouts: int = 800
    units: int = 16
    steps: int = 400
    seed: int = 0


def fit_block_labeller(
    pages: DataFrame, config: LabellerConfig = LabellerConfig()
) -> SequenceLabeller:
    """Train on a sample of ``pages.html``, or only on synthetic layouts if no page is usable."""
    fraction = 4 * config.max_pages / max(pages.count(), 1)
    usable = pages.filter(F.octet_length("html") <= config.max_page_bytes)
    usable = usable.select(F.make_valid_utf8("html").alias("html"))
    presampled = usable.filter(
        seeded_sample_predicate("html", fraction, config.seed)
    ).distinct()
    sample = (
        seeded_sample(presampled, config.max_pages, config.seed)
        .toArrow()["html"]
        .to_pylist()
    )
    input_dim = PATH_BITS + _WORD_BUCKETS + _NUM_FEATURES
    labeller = SequenceLabeller.random(input_dim, config.units, config.seed)
    if examples := list(_training_examples(sample, config)):
        labeller.fit(examples, config.steps, config.seed)
    return labeller


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text``, with one block per line.

    Also adds ``n_chars``, ``n_blocks`` and ``n_kept_blocks``, replacing columns with those names.
    Null pages, empty pages and pages without an article produce an empty text. Malformed HTML is
    parsed on a best-effort basis. Each row is processed in full, independently and without a
    shuffle, so ids may be null or duplicated. Empty input produces empty output.
    """

    def extract_batch(html: pa.Array) -> Columns:
        parsed_pages = [parse_blocks(page or "") for page in html.to_pylist()]
        offsets = lengths_to_offsets([len(blocks) for blocks in parsed_pages])
        is_main = (
            labeller.logits(_vectorize_blocks(parsed_pages), offsets) > 0
        ).tolist()
        main_lines = [
            [block.text for block in compress(blocks, is_main[start:end])]
            for blocks, (start, end) in zip(
                parsed_pages, pairwise(offsets), strict=True
            )
        ]
        texts = ["\n".join(lines) for lines in main_lines]
        return {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "n_blocks": np.diff(offsets),
            "n_kept_blocks": list(map(len, main_lines)),
        }

    output_schema = "text string, n_chars bigint, n_blocks bigint, n_kept_blocks bigint"
    return with_arrow_columns(
        pages, extract_batch, [F.make_valid_utf8("html")], output_schema
    )


def _training_examples(
    sample: list[str], config: LabellerConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (features, labels) for pages with article markup, in original and obfuscated form."""
    rng = random.Random(config.seed)
    blocks = [block for html in sample for block in parse_blocks(html)]
    sampled_blocks = rng.sample(blocks, min(len(blocks), config.layouts))
    generator = LayoutGenerator(
        [word for block in sampled_blocks for word in block.text.split()], rng
    )
    for html in [*sample, *(generator.page() for _ in range(config.layouts))]:
        original = parse_blocks(html)
        labels = np.array(_in_marked_article(original), np.float32)
        for variant in (original, parse_blocks(obfuscate_markup(html, rng))):
            if labels.any() and len(variant) == len(labels):
                splits = range(_TRAINING_BLOCKS, len(labels), _TRAINING_BLOCKS)
                yield from zip(
                    np.split(_vectorize_blocks([variant]), splits),
                    np.split(labels, splits),
                )


def _in_marked_article(blocks: Sequence[Block]) -> list[bool]:
    """Flag the article's blocks, using the most specific semantic role that has enough prose."""
    prose_len = {role: 0.0 for role in Role}
    for block in blocks:
        prose_len[block.element.role] += _prose_length(block)
    min_role = (
        Role.ARTICLE
        if prose_len[Role.ARTICLE] > prose_len[Role.MAIN] / 20
        else Role.MAIN
    )
    return [
        (Role.MAIN if block.element.tag == "h1" else min_role)
        <= block.element.role
        <= Role.ARTICLE
        and not (
            block.element.tag in ("div", "li") and block.link_share > _LINK_BOX_RATIO
        )
        for block in blocks
    ]


def _prose_length(block: Block) -> float:
    return (
        len(block.text) * (1 - block.link_share) * (block.element.role != Role.FRAMING)
    )


def _vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    paths = b"".join(block.element.path.to_bytes(PATH_BITS // 8) for block in blocks)
    path_bits = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, PATH_BITS)
    words = TokenizedTexts(
        pa.array([block.text for block in blocks], pa.string()), lower=True
    )
    buckets = words.owners * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    term_freqs = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    layout_features = [row for page in pages if page for row in _block_features(page)]
    feature_groups = [
        path_bits * np.float32(_PATH_WEIGHT),
        term_freqs / (words.counts[:, None] + _WORD_BUCKETS / 4),
        np.array(layout_features, np.float32).reshape(-1, _NUM_FEATURES),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _block_features(blocks: Sequence[Block]) -> Iterator[tuple]:
    """Yield the shape, markup and position features of each block."""
    cum_prose = [0.0, *accumulate(map(_prose_length, blocks))]
    total_prose = cum_prose[-1] or 1.0
    parents = [block.element.parent or block.element for block in blocks]
    prose_by_parent: dict[Element, float] = dict.fromkeys(parents, 0.0)
    for parent, (start, end) in zip(parents, pairwise(cum_prose), strict=True):
        prose_by_parent[parent] += end - start
    largest_parent = max(prose_by_parent, key=prose_by_parent.get)
    in_article = _in_marked_article(blocks)
    has_article, h1_parent = any(in_article), None
    for index, (block, parent) in enumerate(zip(blocks, parents, strict=True)):
        element = block.element
        if element.tag == "h1" and element.role != Role.FRAMING:
            h1_parent = parent
        yield (
            1,
            2 * in_article[index],
            2 * (has_article and not in_article[index]),
            2 * (element.role == Role.FRAMING),
            len(block.text).bit_length() / 4 - 1.5,
            block.link_share,
            block.link_share > 0,
            block.text[-1] in ".!?",
            cum_prose[index] / total_prose,
            (cum_prose[index + 1] - cum_prose[index]) / total_prose,
            prose_by_parent[parent] / total_prose,
            (cum_prose[parent.end] - cum_prose[parent.first]) / total_prose,
            (parent.end - parent.first) / len(blocks),
            parent.first == index,
            parent.end == index + 1,
            parent is parents[index - 1],
            max(-3, min(3, element.depth - blocks[index - 1].element.depth)) / 2,
            parent is largest_parent,
            largest_parent.first <= index < largest_parent.end,
            h1_parent is not None,
            h1_parent is not None and index < h1_parent.end,
            *(element.tag == tag for tag in _LEAF_TAGS),
        )
