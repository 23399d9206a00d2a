"""Tests for parsing blocks from arbitrary HTML and extracting articles from unseen layouts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.extraction import extract_main_text, fit_block_labeller
from cartlake.llm.lstm import Direction, SequenceLabeller
from cartlake.llm.markup import parse_blocks
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import generate_words, collect_records, with_conflicting_columns

# The article, comments and notices are synthetic test data.
ARTICLE = [
    "Harbour reopens after the storm",
    "Boats returned to the harbour on Monday, three weeks after a storm had torn away the outer "
    "pier and filled the channel with sand. Crews had worked in shifts to clear it.",
    "Short one.",
    "The council said that repairs & dredging had cost less than feared, and that a new pier "
    "would be built before the winter. Fishermen welcomed the news but asked for lower fees.",
    "Until then the larger vessels will have to wait for high water before they come in, and the "
    "ferry keeps to its reduced timetable on all days but Sunday.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{p.replace('&', '&amp;')}</p>" for p in ARTICLE[1:]
)
MENU = "<ul>" + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(5)) + "</ul>"
READER_COMMENT = "I was there when it happened and I can only say that the pier was rotten long before."
FRAGMENTS = (
    "<p> </p> <a> </a> <li> <td> <h1> </h2> <header> <form> <svg> < > = ' & x".split()
)
PAGES = {
    "semantic": f"<header><h1>The Gazette</h1><nav>{MENU}</nav></header><main><article>{BODY}"
    "<div class=share>Share this story</div></article><section id=comments><article>"
    f"<p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</aside><footer>Imprint</footer>",
    "named": '<body class="has-sidebar"><div class="cookieBanner">We use cookies to count visits.'
    f'</div><div id=top-menu>{MENU}</div><div class="entry-content tag-comments">{BODY}</div>'
    f"<div class=comment-list><p>{READER_COMMENT}</p></div><form><p>Your name<input></form>",
    "bare": f"<div class=k1>{MENU}</div><div class=k2><div class=k3>{BODY}</div><div class=k4>"
    f"<h3>Two remarks</h3>{f'<div><div>Ada</div><p>{READER_COMMENT}</p></div>' * 2}</div></div>"
    f"<div class=k5>{MENU}<p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><a href=/x>Buy boots now</a></table>"
    "<div>Copyright by the Gazette</div>",
    "wrapped": f'<form><nav>{MENU}</nav><div class="content-sidebar-wrap"><article>{BODY}'
    f"</article><aside><p>{READER_COMMENT}</aside></div></form>",
    "only the article": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(9)

    def make_page():
        paragraphs = (
            " ".join(generate_words(rng, rng.randrange(2, 90))) for _ in range(6)
        )
        return f"<nav>{MENU}</nav><article><h1>Title</h1><p>{'.<p>'.join(paragraphs)}.</article>"

    return fit_block_labeller(
        create_local_df(spark, [(make_page(),) for _ in range(40)], "html string")
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#x41;&nbsp;f", ["ab c d", "e &lt; A f"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ('<P title="a > b">1 < 2</P><div hidden><p>no</p></div>yes', ["1 < 2", "yes"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            '<p>a <span class="comment">b</span> c<svg/> d<button>e</button>',
            ["a b c d"],
        ),
        ("cut <a href='never closed", ["cut"]),
        ("a<script>never closed", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None)
def test_arbitrary_html_yields_trimmed_blocks_within_element_bounds(fragments):
    for index, block in enumerate(parse_blocks("".join(fragments))):
        assert block.text == block.text.strip() != ""
        assert block.element.first <= index < block.element.end


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (4, 12), (3, 12), (12,), (3,)
    directions = (
        Direction(*(rng.normal(size=shape) for shape in shapes)) for _ in range(2)
    )
    model = SequenceLabeller(*directions, rng.normal(size=4))
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    offsets = np.array([0, 2, 2, 6, 9])

    def compute_loss():
        logits = model.logits(features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        model.parameters, model.gradients(features, offsets, labels)
    ):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        loss_before = compute_loss()
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


def test_labeller_learns_bidirectional_context():
    rng = np.random.default_rng(1)

    def make_span_example():
        first, last = sorted(rng.choice(12, 2, replace=False))
        features = np.column_stack(
            [np.ones(12), np.arange(12) == first, np.arange(12) == last]
        )
        return features.astype(np.float32), (
            (first < np.arange(12)) & (np.arange(12) < last)
        )

    model = SequenceLabeller.random(3, 8, seed=0)
    model.fit([make_span_example() for _ in range(200)], steps=200, seed=0)
    for features, labels in (make_span_example() for _ in range(20)):
        assert ((model.logits(features, np.array([0, 12])) > 0) == labels).all()


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages = create_local_df(spark, PAGES.items(), "layout string, html string")
    text_by_layout = {
        row["layout"]: row["text"]
        for row in collect_records(extract_main_text(pages, labeller))
    }
    assert text_by_layout == dict.fromkeys(PAGES, "\n".join(ARTICLE))


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [
        f"Paragraph number {n} of a very long article, 🙂." for n in range(5000)
    ]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    pages = create_local_df(
        spark,
        zip([None, "", f"<nav>{MENU}</nav>", long_page, long_page]),
        "html string",
    )
    rows = collect_records(
        extract_main_text(with_conflicting_columns(pages, "text", "n_chars"), labeller)
    )
    assert [row["text"] for row in rows] == ["", "", "", *["\n".join(paragraphs)] * 2]
    assert all(
        row["n_chars"] == len(row["text"]) and row["row"] == "mine" for row in rows
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, labeller):
    # Deliberately corrupt the page: 0xFF is never valid in UTF-8.
    page = f"<article>{BODY}</article>".encode().replace(b"Short", b"\xff")
    pages = create_local_df(spark, [(page,)], "html binary").selectExpr(
        "string(html) AS html"
    )
    assert (
        "\n\ufffd one.\n"
        in extract_main_text(pages, labeller).select("text").first().text
    )
