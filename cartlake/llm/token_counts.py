"""Exact token counts that are updated incrementally, without re-encoding the full text on edits.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently. Whitespace
after a non-whitespace character always ends a pre-token, regardless of the surrounding context.
Texts are split into segments at these boundaries, and each document keeps two segment trees with
the character and token counts under every node. An edit searches the character tree for the
affected segments, re-encodes them and updates their ancestors' sums.

Each tree is an array in heap order: node 1 is the root, the children of ``n`` are ``2n`` and
``2n + 1``, and the second half holds the segments. Trees are ordinary columns, to be stored with
the texts between runs. Neither ``count_tokens`` nor ``apply_edits`` triggers a shuffle.
"""

import base64
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.runtime import Columns, with_arrow_columns
from cartlake.sources.files import HadoopFileSystem

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used by the public byte-level vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "n_tokens bigint, char_sums array<int>, token_sums array<int>"


@dataclass(frozen=True)
class SegmentEncoder:
    """Splits texts into segments at pre-token boundaries and counts their tokens.

    Attributes:
        ranks: The contents of a rank file, with one base64-encoded token and its rank per line.
        segment_chars: The minimum segment length. Shorter segments make edits cheaper and trees
            larger; token counts are unaffected.
    """

    ranks: str = field(repr=False)
    segment_chars: int = 200

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SegmentEncoder":
        """Load a rank file, by default from the ``TOKENIZER_DIR`` directory."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
        )
        return cls(HadoopFileSystem(spark).read_text(path))

    def measure(self, text: str) -> tuple[list[int], list[int]]:
        """Return the character and token counts of each segment of ``text``."""
        segments = self._segment.findall(text)
        tokens = map(self.encoding.encode_ordinary, segments)
        return list(map(len, segments)), list(map(len, tokens))

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        pairs = map(str.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding(
            "from_file",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _segment(self) -> re.Pattern:
        return re.compile(
            rf".{{{self.segment_chars},}}?(?<=\S)(?=[ \t\r\n])|.+", re.DOTALL
        )


@dataclass
class CountTree:
    """The character-count and token-count segment trees of one document."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "CountTree":
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and the leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` with new segments."""
        free_slots = last + 1 - first - len(chars)
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            if free_slots < 0:
                sums[:] = _build_sum_tree(
                    [*sums[len(sums) // 2 : first], *values, *sums[last + 1 :]]
                )
                continue
            for node, value in enumerate(values + [0] * free_slots, first):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2

    def edit(self, encoder: SegmentEncoder, new_text: str, start: int, end: int) -> int:
        """Update the trees for an edit of ``[start, end)``; return the re-encoded character count.

        The adjacent characters also count as affected, because they determine segment boundaries.
        """
        old_length = self.chars[1]
        first, first_offset = self.locate(max(start - 1, 0))
        last, last_offset = self.locate(max(min(end, old_length - 1), 0))
        region = new_text[
            first_offset : last_offset + self.chars[last] + len(new_text) - old_length
        ]
        chars, tokens = encoder.measure(region)
        if len(chars) == last + 2 - first and chars[-1] < encoder.segment_chars:
            # Merge a short trailing segment into the previous one to avoid rebuilding the tree.
            chars[-2:], tokens[-2:] = [sum(chars[-2:])], [sum(tokens[-2:])]
        self.replace(first, last, chars, tokens)
        return len(region)


def count_tokens(docs: DataFrame, encoder: SegmentEncoder) -> DataFrame:
    """Add ``n_tokens`` and the segment trees ``char_sums`` and ``token_sums`` for each ``text``.

    Null and empty texts have 0 tokens. Rows are counted independently, so IDs may be null or
    duplicated. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(_copy_without_caches(encoder))

    def count_batch(texts: pa.Array) -> Columns:
        measure = encoder_bc.value.measure
        return _tree_columns(
            [CountTree.over(*measure(text or "")) for text in texts.to_pylist()]
        )

    return with_arrow_columns(docs, count_batch, ["text"], _TREE_SCHEMA)


def apply_edits(
    docs: DataFrame, encoder: SegmentEncoder, edits_col: str = "edits"
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` and incrementally update counts and trees.

    ``edits_col`` holds arrays of ``struct<start, length, replacement>``, measured in code points
    from 0. Edits apply in order, each to the result of the previous one. Adds ``n_encoded_chars``,
    the number of characters that had to be encoded.

    Ranges are clipped to the text. A null array, edit or start is a no-op; a null length is 0 and
    a null replacement is empty. A null text is treated as empty and stays null if the result is
    empty. Rows whose trees are missing or do not match the text length are recounted from scratch.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(_copy_without_caches(encoder))

    def edit_batch(*columns: pa.Array) -> Columns:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        texts, trees, n_encoded = zip(
            *(_edit_text(encoder_bc.value, *row) for row in rows), strict=True
        )
        return {"text": texts, "n_encoded_chars": n_encoded, **_tree_columns(trees)}

    inputs = ["text", "char_sums", "token_sums", edits_col]
    return with_arrow_columns(
        docs, edit_batch, inputs, f"text string, {_TREE_SCHEMA}, n_encoded_chars bigint"
    )


def _edit_text(
    encoder: SegmentEncoder,
    original: str | None,
    char_sums: list[int] | None,
    token_sums: list[int] | None,
    edits: list[dict | None] | None,
) -> tuple[str | None, CountTree, int]:
    text = original or ""
    tree = CountTree(char_sums, token_sums)
    n_encoded = 0
    if not char_sums or not token_sums or char_sums[1] != len(text):
        tree = CountTree.over(*encoder.measure(text))
        n_encoded = len(text)
    for edit in edits or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[end:]
            n_encoded += tree.edit(encoder, text, start, end)
    return (None if original is None and not text else text), tree, n_encoded


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _tree_columns(trees: Iterable[CountTree]) -> Columns:
    chars, tokens = zip(*((tree.chars, tree.tokens) for tree in trees), strict=True)
    return {
        "n_tokens": [sums[1] for sums in tokens],
        "char_sums": chars,
        "token_sums": tokens,
    }


def _copy_without_caches(encoder: SegmentEncoder) -> SegmentEncoder:
    """Copy the encoder without its cached properties, which each worker rebuilds once."""
    return SegmentEncoder(encoder.ranks, encoder.segment_chars)
