"""The longest matching rule applies, and blocks propagate to aliases unless a rule allows them."""

import pytest

from cartlake.llm.queries import URL_RULES
from cartlake.llm.url_filter import RULE_COLUMNS, extract_alias_links, filter_urls
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import index_by_key, collect_records, with_conflicting_columns
from tests.support import collect_sorted_tuples

# All hosts are made up for the test.
RULES = [
    *URL_RULES,
    ("block", "Bad.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("allow", "good.test", "/"),
    (None, "org", "/"),
    ("block", None, "/"),
]
EXPECTED_RULE_MATCHES = {
    "http://WWW.Example.com/en/1?x=/": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://a/": ("example.com", "", None, "allow"),
    "ftp://É.example.net/es/a\nb": ("É.example.net", "/es/a\nb", "net/es/", "block"),
    "http://bad.test": ("bad.test", "", "bad.test", "block"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
    f"http://{'a.' * 5000}net/fr/": ("a." * 5000 + "net", "/fr/", "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
REDIRECT_CHAIN = [f"http://hop.test/{i}" for i in range(6)]
REDIRECTS = [
    *zip(REDIRECT_CHAIN, [*REDIRECT_CHAIN[1:], "http://bad.test/never-crawled"]),
    ("http://good.test/", REDIRECT_CHAIN[0]),
    ("http://mirror.test/", "http://good.test/"),
    ("http://loop.test/a", "http://loop.test/b"),
    ("http://loop.test/b", "http://loop.test/a"),
    (None, REDIRECT_CHAIN[0]),
]
ALIASES = {
    REDIRECT_CHAIN[0]: "block",
    "https://HOP.test:443/3/?utm_source=feed#part": "block",
    "http://hop.test/3?page=2": "allow",
    "http://good.test/": "allow",
    "http://mirror.test/": "allow",
    "http://loop.test/a": "allow",
}


@pytest.fixture(scope="module")
def rows(spark):
    pages_df = create_local_df(
        spark, zip([*EXPECTED_RULE_MATCHES, *ALIASES, REDIRECT_CHAIN[0]]), "url string"
    )
    pages_df = with_conflicting_columns(
        pages_df, "verdict", "judgement", "target", "root"
    )
    links_df = create_local_df(spark, REDIRECTS, "url string, target string")
    return collect_records(
        filter_urls(pages_df, create_local_df(spark, RULES, RULE_COLUMNS), links_df)
    )


def test_longest_matching_rule_takes_precedence(rows):
    rows_by_url = index_by_key(rows, "url")
    for url, expected in EXPECTED_RULE_MATCHES.items():
        assert (
            tuple(
                rows_by_url[url][name] for name in ("host", "path", "rule", "verdict")
            )
            == expected
        )
    assert len(rows) == len(EXPECTED_RULE_MATCHES) + len(ALIASES) + 1
    assert {row["judgement"] for row in rows} == {"mine"}


def test_block_propagates_along_links_but_stops_at_allowed_url(rows):
    rows_by_url = index_by_key(rows, "url")
    assert {url: rows_by_url[url]["verdict"] for url in ALIASES} == ALIASES
    assert (
        rows_by_url[REDIRECT_CHAIN[0]]["blocked_by"] == "http://bad.test/never-crawled"
    )
    assert rows_by_url["http://bad.test"]["blocked_by"] is None


def test_extracts_canonical_links_and_meta_refresh_redirects(spark):
    pages = [
        '<LINK href="../b?x=1&amp;y=2" REL="Canonical">',
        "<meta http-equiv=refresh content=\"0; URL='https://c.test/'\">",
        '<base href="http://d.test/"><link rel=canonical href=e>',
        '<!-- <link rel="canonical" href="/comment"> --><link rel="icon" href="/canonical">',
        '<link rel="canonical"><link rel="canonical" href="http://[bad">',
        '<meta http-equiv="refresh" content="30">',
        None,
    ]
    rows = [("http://a.test/x/y", html) for html in pages] + [(None, pages[0])]
    links_df = extract_alias_links(
        create_local_df(spark, rows, "url string, html string")
    )
    targets = [target for (target,) in collect_sorted_tuples(links_df, "target")]
    assert targets == ["http://a.test/b?x=1&y=2", "http://d.test/e", "https://c.test/"]
