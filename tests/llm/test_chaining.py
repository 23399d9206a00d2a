"""Tests that alignment counts edits exactly and avoids repeating expensive computations."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import chaining
from cartlake.llm.chaining import ExtensionCache, Match, align
from tests.llm.test_passages import edit_distance

GAPS = st.lists(st.integers(0, 3), max_size=5)
FLANKS = st.lists(st.integers(0, 40), max_size=30)


@given(GAPS, GAPS)
@settings(deadline=None)
def test_gap_cost_equals_edit_distance(text_gap, source_gap):
    prefix = list(range(10, 40))
    suffix = list(range(40, 70))
    chain = [Match(0, 0, 30), Match(30 + len(text_gap), 30 + len(source_gap), 30)]
    (passage,) = align(
        chain, prefix + text_gap + suffix, prefix + source_gap + suffix, 50, 0.8
    )
    assert passage.edits == edit_distance(text_gap, source_gap)


def test_extends_match_across_hundreds_of_edits():
    source = list(range(3009))
    text = [-1 if n % 20 == 9 else n for n in source if n % 20 != 19]
    assert list(align([Match(0, 0, 9)], text, source, 50, 0.8)) == [
        (0, len(text), 0, 3009, 300)
    ]


def test_skips_alignment_of_unrelated_flanks(monkeypatch):
    monkeypatch.delattr(chaining, "_wavefronts")
    passage = list(range(60))
    text, source = (
        [*range(n, n + 40), *passage, *range(n + 40, n + 80)] for n in (100, 200)
    )
    assert list(align([Match(50, 50, 9)], text, source, 50, 0.8)) == [
        (40, 100, 40, 100, 0)
    ]


@given(
    FLANKS, FLANKS, st.lists(st.integers(0, 40), max_size=90), st.sampled_from([0, 12])
)
@settings(deadline=None, max_examples=500)
def test_lookahead_preserves_best_extension(
    text_prefix, source_prefix, shared_suffix, x_drop
):
    text = text_prefix + shared_suffix
    source = source_prefix + shared_suffix
    best_score = 0
    best_extension = (0, 0, 0)
    wavefronts = zip(
        range(min(len(text), len(source))), chaining._wavefronts(text, source)
    )
    for edits, (num_aligned, diagonal) in wavefronts:
        score = num_aligned - 3 * edits
        if score > best_score:
            best_score = score
            best_extension = (
                num_aligned - min(diagonal, 0),
                num_aligned + max(diagonal, 0),
                edits,
            )
        if score <= best_score - x_drop:
            break
    assert chaining._extension(text, source, x_drop) == best_extension


def test_split_chain_extends_each_end_once(monkeypatch):
    call_counts = Counter()
    original_extension = chaining._extension

    def extension_spy(text, source, x_drop):
        call_counts[tuple(text), tuple(source), x_drop] += bool(text)
        return original_extension(text, source, x_drop)

    monkeypatch.setattr(chaining, "_extension", extension_spy)
    source = list(range(119))
    text = [-1 if n % 4 == 3 else n for n in source]
    assert (
        list(align([Match(n, n, 3) for n in source[::4]], text, source, 50, 0.8)) == []
    )
    assert max(call_counts.values()) == 1


def test_cache_avoids_realigning_repeated_pattern(monkeypatch):
    repeats = 20
    calls = []
    original_wavefronts = chaining._wavefronts

    def wavefronts_spy(*args):
        calls.append(args)
        return original_wavefronts(*args)

    source = list(range(10)) * repeats
    text = [*range(9), 99] * repeats
    starts = range(0, len(text), 10)
    chains = [
        [Match(text_start, source_start, 9)]
        for text_start in starts
        for source_start in starts
    ]
    expected = [list(align(chain, text, source, 50, 0.8)) for chain in chains]
    monkeypatch.setattr(chaining, "_wavefronts", wavefronts_spy)
    cache = ExtensionCache()
    assert [
        list(align(chain, text, source, 50, 0.8, cache)) for chain in chains
    ] == expected
    assert 0 < len(calls) <= 6 * repeats


REPEAT_PATTERNS = st.lists(st.integers(0, 5), min_size=4, max_size=9)
REPEAT_SEGMENTS = st.tuples(st.integers(0, 30), GAPS)


@given(
    REPEAT_PATTERNS,
    GAPS,
    st.lists(st.tuples(REPEAT_SEGMENTS, REPEAT_SEGMENTS), max_size=12),
)
@settings(deadline=None, max_examples=300)
def test_cached_extensions_match_uncached(pattern, replacement, segment_pairs):
    cache = ExtensionCache()
    for (text_repeats, text_suffix), (source_repeats, source_suffix) in segment_pairs:
        text = (pattern[:-1] + replacement) * text_repeats + text_suffix
        source = pattern * source_repeats + source_suffix
        assert chaining._extension(text, source, 12, cache) == chaining._extension(
            text, source, 12
        )


def test_cache_does_not_evict_long_extensions_from_many_sources(monkeypatch):
    cache = ExtensionCache()
    text = list(range(20_000))
    sources = [[-i, *text[1:]] for i in range(1, 41)]
    expected = [(len(text), len(text), 1)] * len(sources)
    assert [
        chaining._extension(text, source, 12, cache) for source in sources
    ] == expected
    monkeypatch.delattr(chaining, "_wavefronts")
    assert [
        chaining._extension(text, source, 12, cache) for source in sources
    ] == expected
