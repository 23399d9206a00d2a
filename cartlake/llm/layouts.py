"""Training data augmentation: render crawled text in synthetic page layouts.

A sample of pages covers few templates, and only those with semantic markup yield labels. A model
trained on those alone does not generalize to new sites, so it is also trained on these layouts,
with and without the markup that identifies their sections.
"""

import random
import re
import string
from collections.abc import Callable, Sequence
from html import escape

_CONTENT_MARKUP = re.compile(
    r"(?<=[</])(?:article|main)\b"
    r"""|(?<==["'])[\w -]*(?:article|content|entry|main|post|story)[\w -]*"""
)
_ALL_MARKUP = re.compile(
    r"""(?<=[</])(?:article|aside|footer|header|main|nav)\b|(?<==["'])[\w -]+(?=["'])"""
)


def obfuscate_markup(html: str, rng: random.Random) -> str:
    """Obfuscate semantic tags and attribute values, for either the article or the whole page."""

    def replace_match(match: re.Match) -> str:
        is_tag = html[match.start() - 1] in "</"
        return "div" if is_tag else "".join(rng.choices(string.ascii_lowercase, k=5))

    return rng.choice([_CONTENT_MARKUP, _ALL_MARKUP, _ALL_MARKUP]).sub(
        replace_match, html
    )


class LayoutGenerator:
    """Generates pages from spans of the given words, with markup that identifies the article."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words or ["text"], rng

    def page(self) -> str:
        rng = self._chance
        article = self._article()
        column = article + self._some(
            0.4, self._teasers, self._comments, self._form, self._advert
        )
        if rng.random() < 0.6:
            column = self._box(column, "main", 'div id="content"', "div")
        columns = [column, self._some(0.6, self._sidebar)]
        middle = "".join(columns if rng.random() < 0.6 else reversed(columns))
        if rng.random() < 0.4:
            middle = self._box(middle, 'div class="row"')
        top = self._some(0.6, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.8, self._footer) + self._some(0.15, self._notice)
        body = top + middle + bottom
        for _ in range(rng.choice([0, 0, 1, 2])):
            body = self._box(body, 'div class="page"', "div")
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        rng = self._chance
        tag = rng.choice(["p", "p", "p", "div"])
        max_words = rng.choice([25, 80, 200])
        parts = []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
            parts.append(self._line(tag, 1, max_words if rng.random() < 0.85 else 6))
            parts.append(
                self._some(0.07, self._subheading, self._list, self._quote, self._table)
            )
            if rng.random() < 0.06:
                parts.append(
                    self._box(self._text(3, 20, 0.5), 'div class="ad"', "aside")
                )
            parts.append(self._some(0.03, self._link_box))
        body = "".join(parts)
        split_at = rng.randrange(len(parts))
        if rng.random() < 0.2:
            halves = (
                self._box("".join(half), "div")
                for half in (parts[:split_at], parts[split_at:])
            )
            body = self._some(0.6, self._link_box).join(halves)
        elif rng.random() < 0.3:
            body = self._box(body, 'div class="text"', "section")
        headline = self._line(rng.choice(["h1"] * 5 + ["h2"]), 1, 12)
        content = (headline if rng.random() < 0.85 else "") + body
        if rng.random() < 0.2:
            content += self._box(self._links(), 'div class="share"', "footer")
        if rng.random() < 0.1:
            content += self._box(self._comments(), 'section id="comments"')
        return self._box(
            content, "article", "article", 'div class="post"', 'td class="story"'
        )

    def _link_box(self) -> str:
        return self._box(self._link(12), "div")

    def _subheading(self) -> str:
        return self._line(self._chance.choice(["h2", "h3"]), 1, 8)

    def _list(self) -> str:
        return self._box(self._several(lambda: self._line("li", 1, 20)), "ul", "ol")

    def _quote(self) -> str:
        content = self._chance.choice([self._text(4, 50), self._line("p", 4, 50)])
        return self._box(content, "blockquote", "blockquote", "pre", "section")

    def _table(self) -> str:
        def build_row() -> str:
            return self._box(self._line("td", 1, 4) + self._line("td", 1, 8), "tr")

        return self._box(self._several(build_row), "table")

    def _header(self) -> str:
        site_name = self._line(
            self._chance.choice(["div", "div", "p", "h1"]), 1, 4, 0.5
        )
        content = site_name + self._some(
            0.4, lambda: self._line("p", 3, 12), self._menu
        )
        return self._box(content, "header", 'div id="masthead"', "div")

    def _menu(self) -> str:
        return self._box(
            self._links(), "nav", 'div class="menu"', 'div role="navigation"', "div"
        )

    def _notice(self) -> str:
        content = self._chance.choice(
            [self._text(6, 45, 0.4), self._line("p", 6, 45, 0.4)]
        )
        return self._box(
            content, 'div class="cookie-notice"', 'div id="consent"', "div"
        )

    def _advert(self) -> str:
        content = self._chance.choice(
            [self._text(2, 30, 0.4), self._line("p", 2, 30, 0.4)]
        )
        return self._box(
            content, 'div class="ad"', 'div class="sponsored"', "aside", "div"
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            title = self._box(self._link(8), "h3", "div")
            return self._box(
                title + self._some(0.6, lambda: self._line("p", 5, 35)), "div", "li"
            )

        content = self._some(0.6, self._subheading) + self._several(build_teaser)
        return self._box(content, 'div class="related"', "aside", "section")

    def _sidebar(self) -> str:
        about = self._subheading() + self._some(0.6, lambda: self._line("p", 8, 70))
        content = about + self._some(0.4, self._links, self._teasers, self._advert)
        return self._box(content, "aside", 'div class="sidebar"', "div", "td")

    def _comments(self) -> str:
        has_author = self._chance.random() < 0.7
        tag = self._chance.choice(["div", "div", "li", None])

        def build_comment() -> str:
            entry = (self._line("div", 1, 5, 0.4) if has_author else "") + self._line(
                "p", 3, 80
            )
            return self._box(entry, tag) if tag else entry

        content = self._some(0.7, self._subheading) + self._several(build_comment)
        return self._box(
            content, 'div class="comments"', 'section id="comments"', "section", "div"
        )

    def _form(self) -> str:
        return self._box(self._several(lambda: self._line("p", 1, 12)), "form")

    def _footer(self) -> str:
        content = self._chance.choice(
            [self._text(3, 30, 0.3), self._line("p", 3, 40, 0.3)]
        )
        return self._box(
            self._some(0.4, self._links) + content, "footer", 'div id="footer"', "div"
        )

    def _links(self) -> str:
        if self._chance.random() < 0.3:
            return self._box(self._several(lambda: f"{self._link(2)} | "), "div", "p")
        return self._box(self._several(lambda: self._box(self._link(3), "li")), "ul")

    def _link(self, max_words: int) -> str:
        return f"<a href=#>{self._text(1, max_words, 0)}</a>"

    def _line(
        self, tag: str, min_words: int, max_words: int, link_prob: float = 0.1
    ) -> str:
        return self._box(self._text(min_words, max_words, link_prob), tag)

    def _text(self, min_words: int, max_words: int, link_prob: float = 0.1) -> str:
        start = self._chance.randrange(len(self._words))
        n_words = len(self._words)
        indices = range(start, start + self._chance.randint(min_words, max_words))
        text = escape(" ".join(self._words[i % n_words] for i in indices))
        return f"{text} {self._link(4)}" if self._chance.random() < link_prob else text

    def _box(self, content: str, *start_tags: str) -> str:
        start_tag = self._chance.choice(start_tags)
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, 5)))

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        selected = [
            builder for builder in builders if self._chance.random() < probability
        ]
        return "".join(
            builder() for builder in self._chance.sample(selected, len(selected))
        )
