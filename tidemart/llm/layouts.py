"""Synthetic labelled pages in common web layouts, to help the content model generalize beyond a single crawl.

Pages are assembled from the components below and filled with placeholder text, since the model uses only structure
and text lengths. Elements are labelled as described in `html_extraction`.
"""

import random

_CONTENT = ' data-label="content"'
_BOILERPLATE = ' data-label="boilerplate"'

# Start tags, grouped by page component.
_ARTICLE_TAGS = [
    "article",
    "article",
    'article class="post"',
    "main",
    'div role="main"',
    'div id="content"',
    'div class="entry-content"',
    'section class="story"',
    'article class="post comments-open"',
    "div",
    "div",
    "td",
]
_WRAPPER_TAGS = [
    "div",
    "div",
    "section",
    "main",
    'div id="main"',
    'div class="content sidebar-left"',
    "form",
]
_HEADER_TAGS = ["header", 'div id="header"', 'div class="masthead"']
_MENU_TAGS = [
    "nav",
    'div class="menu"',
    'div role="navigation"',
    'div class="post-share"',
    "aside",
    'div class="related"',
]
_NOTICE_TAGS = [
    'div class="ad"',
    'p class="notice"',
    'div id="cookie-consent"',
    "aside",
    "footer",
    'div class="footer"',
]
_COMMENT_SECTION_TAGS = [
    'section id="comments"',
    'div class="comments"',
    'div class="post-comments"',
    "aside",
]
_COMMENT_TAGS = [
    "article",
    'article class="comment"',
    'div class="comment-content"',
    'div class="post"',
    "div",
]


def generate_example_pages(count: int, seed: int = 0) -> list[str]:
    """Generate `count` labelled pages, deterministically for a given `seed`."""
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(count)]


def _render_element(start_tag: str, *content: str, label: str = "") -> str:
    return f"<{start_tag}{label}>{''.join(content)}</{start_tag.split()[0]}>"


class _PageGenerator(random.Random):
    def page(self) -> str:
        article_tag = self.choice([*_ARTICLE_TAGS, "body", "body"])
        # Without semantic markup, the article can be identified only by its length.
        is_semantic_article = article_tag not in ("div", "td")
        is_semantic_boilerplate = article_tag == "body" or self.random() < 0.75
        article = self.story(
            long=article_tag == "td"
            or not (is_semantic_article or is_semantic_boilerplate)
            or self.random() < 0.6
        )
        before = self.some(
            [self.header, self.menu, self.note, self.sidebar], is_semantic_boilerplate
        )
        after = self.some(
            [self.discussion, self.sidebar, self.form, self.note, self.menu],
            is_semantic_boilerplate,
        )
        if self.random() < 0.1:
            before = after = []
        if article_tag == "body":
            return _render_element("body", *before, *article, *after, label=_CONTENT)

        inner_html = _render_element(article_tag, *article, label=_CONTENT)
        if article_tag == "td":
            top, left, bottom = (
                _render_element("td", self.choice([self.links(), self.words(1, 12)]))
                for _ in range(3)
            )
            inner_html = _render_element(
                "table",
                _render_element("tr", top),
                _render_element("tr", left, inner_html),
                _render_element("tr", bottom),
            )
        for _ in range(self.choice([0, 0, 1, 2])):
            wrap_start = self.randint(0, len(before))
            wrap_end = self.randint(0, len(after))
            inner_html = _render_element(
                self.choice(_WRAPPER_TAGS),
                *before[wrap_start:],
                inner_html,
                *after[:wrap_end],
            )
            before = before[:wrap_start]
            after = after[wrap_end:]
        return _render_element("body", *before, inner_html, *after)

    def story(self, long: bool) -> list[str]:
        if self.random() < 0.05:
            return [self.words(60, 300) if long else self.words(1, 30)]
        parts = [
            self.passage()
            for _ in range(self.randint(2, 7) if long else self.randint(0, 1))
        ]
        parts += [_render_element("p", self.words(50, 200)) for _ in range(2 * long)]
        parts += self.some(
            [self.menu, self.note, self.form, self.discussion], named=True, chance=0.2
        )
        self.shuffle(parts)
        parts.insert(0, _render_element("p", self.words(1, 60)))
        if self.random() < 0.2:
            parts = [
                _render_element(
                    self.choice(["div", "section", 'div class="content"']), *parts
                )
            ]
        title = _render_element(
            self.choice(["h1", "h1", "h1", "h2"]), self.words(1, 12)
        )
        return [
            self.choice(
                [
                    title,
                    title,
                    title,
                    _render_element(self.choice(_HEADER_TAGS[:2]), title),
                    "",
                ]
            ),
            *parts,
        ]

    def passage(self) -> str:
        variant = self.randrange(12)
        if variant == 0:
            return _render_element(
                "ul", *(_render_element("li", self.words(1, 15)) for _ in range(3))
            )
        if variant == 1:
            return _render_element(
                "table",
                *[_render_element("tr", *[_render_element("td", self.words(1, 4))] * 2)]
                * 2,
            )
        if variant == 2:
            return _render_element(
                "section", _render_element("h2", self.words(1, 8)), self.passage()
            )
        if variant == 3:
            advert = _render_element(
                'span class="ad"', self.words(1, 8), label=_BOILERPLATE
            )
            return _render_element("p", self.words(3, 40), advert, self.words(3, 40))
        if variant == 4:
            return _render_element(
                "p", self.choice(["", self.words(1, 30)]), self.link()
            )
        return _render_element(
            self.choice(["p", "p", "p", "p", "div", "blockquote", "h2"]),
            self.words(1, 120),
        )

    def header(self, named: bool) -> str:
        site_name = _render_element(
            self.choice(["h1", "div", "p"]),
            self.choice([self.link(), self.words(1, 5)]),
        )
        nav_or_tagline = self.choice([self.links(), self.links(), self.words(2, 8)])
        return self.extra(
            _HEADER_TAGS, named, self.choice([site_name, site_name, ""]), nav_or_tagline
        )

    def menu(self, named: bool) -> str:
        return self.extra(_MENU_TAGS, named, self.links())

    def note(self, named: bool) -> str:
        return self.extra(
            _NOTICE_TAGS,
            named,
            self.words(2, 60 if named else 20),
            self.choice(["", "", self.link()]),
        )

    def sidebar(self, named: bool) -> str:
        about = _render_element("h3", self.words(1, 3)) + _render_element(
            "p", self.words(5, 80 if named else 15)
        )
        return self.extra(["aside", 'div class="sidebar"'], named, about, self.links())

    def form(self, named: bool) -> str:
        return self.extra(
            ["form", "form", 'div class="newsletter"'],
            named,
            _render_element("p", self.words(2, 20)),
        )

    def discussion(self, named: bool) -> str:
        tag, max_words = (self.choice(_COMMENT_TAGS), 200) if named else ("div", 15)
        texts = [
            _render_element("p", self.words(3, max_words))
            for _ in range(self.randint(1, 4))
        ]
        return self.extra(
            _COMMENT_SECTION_TAGS,
            named,
            *(_render_element(tag, self.link(), text) for text in texts),
        )

    def extra(self, start_tags: list[str], named: bool, *content: str) -> str:
        return _render_element(
            self.choice(start_tags) if named else "div", *content, label=_BOILERPLATE
        )

    def some(self, renderers: list, named: bool, chance: float = 0.6) -> list[str]:
        return [render(named) for render in renderers if self.random() < chance]

    def links(self) -> str:
        links = [self.link() for _ in range(self.randint(1, 4))]
        return self.choice(
            [
                " | ".join(links),
                _render_element("ul", *(_render_element("li", link) for link in links)),
            ]
        )

    def link(self) -> str:
        return _render_element('a href="/"', self.words(1, 5))

    def words(self, min_words: int, max_words: int) -> str:
        return "lorem " * round(min_words * (max_words / min_words) ** self.random())
