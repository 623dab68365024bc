"""Generate synthetic training pages for unlabeled crawls.

Each page embeds an article in a random layout of typical web boilerplate. Some sites use semantic tags, some use
descriptive class names and some use neither, so the model also has to learn from structure. The text is filler,
since no feature depends on the words. The main content is labeled with ``data-main``.
"""

from __future__ import annotations

import random
from collections.abc import Callable

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead top"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "notice": ("div", "cookie-banner notice consent alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "sidebar": ("aside", "sidebar widget side rail"),
    "links": ("aside", "related share tags popular-posts"),
    "signup": ("form", "newsletter subscribe search login"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment comment-body item entry"),
    "footer": ("footer", "footer site-footer bottom legal"),
    "main": ("main", "main content primary column"),
    "article": ("article", "post article story entry"),
    "title": ("header", "entry-header headline intro"),
    "body": ("div", "entry-content article-body text copy"),
    "wrapper": ("div", "page container wrap row has-sidebar"),
}


def composed_page(seed: int) -> str:
    """Generate a labeled HTML page deterministically from ``seed``."""
    return _SiteGenerator(seed).page()


class _SiteGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._semantic, self._named = self.choice(
            [(1, 1), (1, 0.7), (0.5, 0.8), (0, 1), (0, 0.6), (1, 0), (0, 0)]
        )
        self._paragraph_tag = self.choice(["p"] * 6 + ["div", "span"])
        self._paragraph_words = self.choice([4, 12, 30, 30, 60])

    def page(self) -> str:
        column = self._some(0.15, self._menu, self._advert) + self._article()
        column += self._some(0.3, self._links, self._advert, self._signup) + self._some(
            0.5, self._comments
        )
        columns = [
            self._part("main", column) if self.random() < 0.6 else column,
            self._some(0.55, self._sidebar),
        ]
        self.shuffle(columns)
        content = "".join(columns)
        if self.random() < 0.1:
            content = "<table><tr><td>{}<td>{}</table>".format(*columns)
        header = self._some(0.6, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        html = (
            header
            + self._wrapped(content)
            + self._some(0.9, self._footer)
            + self._some(0.2, self._notice)
        )
        return f"<form>{html}</form>" if self.random() < 0.03 else self._wrapped(html)

    def _article(self) -> str:
        tag = self.choice(["h1"] * 8 + ["h2", None])
        title = self._main(tag, self._words(7)) if tag else ""
        title += self._some(0.1, lambda: self._main("p", self._words(5)))
        title = self._part("title", title) if self.random() < 0.2 else title
        sections = [
            self._section(index) for index in range(self.choice([1, 1, 1, 2, 4]))
        ]
        if len(sections) > 1 and self.random() < 0.4:
            start_tag = self.choice(["section", 'div class="part"'])
            sections = [
                f"<{start_tag}>{section}</{start_tag.split()[0]}>"
                for section in sections
            ]
        body = self._some(0.3, self._advert).join(sections)
        body = self._part("body", body) if self.random() < 0.35 else body
        body += self._some(
            0.12, self._links, self._footer, self._signup, self._comments
        )
        return (
            title + self._part("article", body)
            if self.random() < 0.08
            else self._part("article", title + body)
        )

    def _section(self, index: int) -> str:
        blocks = (
            [self._main(self.choice(["h2", "h3"]), self._words(5))] if index else []
        )
        for _ in range(self.choice([1, 2, 3, 5, 9, 20])):
            blocks.append(self._paragraph() + self._some(0.08, self._inset))
            blocks.append(
                self._some(
                    0.015,
                    self._advert,
                    self._advert,
                    self._links,
                    self._sidebar,
                    self._hidden,
                )
            )
        return "".join(blocks)

    def _paragraph(self) -> str:
        text = self._words(self._paragraph_words, 1.1) + self._some(
            0.15, lambda: self._link(2) + self._words(12)
        )
        return self._main(self._paragraph_tag, text)

    def _inset(self) -> str:
        tag, item = self.choice(
            [
                ("ul", "<li>"),
                ("ol", "<li>"),
                ("table", "<tr><td>1<td>"),
                ("blockquote", "<p>"),
            ]
        )
        items = "".join(item + self._words(8) for _ in range(self.randint(1, 5)))
        return self.choice(
            [self._main(tag, items)] * 2 + [self._main("pre", self._words(15))]
        )

    def _main(self, tag: str, inner_html: str) -> str:
        if tag == "span":
            return f"<span data-main>{inner_html}</span><br>"
        return f"<{tag} data-main>{inner_html}</{tag}>"

    def _header(self) -> str:
        site_name = self.choice(
            [f"<h1>{self._link(2)}</h1>", self._link(2), self._block(2)]
        )
        return self._part(
            "header", site_name + self._some(0.4, lambda: self._block(8), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._link_list(1))

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb(22)
            + self._some(0.5, lambda: f"<button>{self._words(1)}</button>"),
        )

    def _advert(self) -> str:
        return self._part("advert", self._blurb(10))

    def _hidden(self) -> str:
        return f"<{(tag := self.choice(['p', 'div']))} hidden>{self._words(20)}</{tag}>"

    def _links(self) -> str:
        return self._part(
            "links",
            self._some(0.6, self._heading) + self._link_list(self.choice([1, 6])),
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            0.5,
            self._heading,
            lambda: self._block(35),
            self._links,
            self._advert,
            self._teasers,
        )
        return self._part("sidebar", widgets)

    def _teasers(self) -> str:
        tag = "article" if self.random() < self._semantic / 2 else "div"
        return "".join(
            f"<{tag}><h3>{self._link(5)}</h3><p>{self._words(18)}</p></{tag}>"
            for _ in range(3)
        )

    def _signup(self) -> str:
        fields = (
            f"<label>{self._words(2)}</label><input><button>{self._words(1)}</button>"
        )
        return self._part(
            "signup", self._some(0.5, self._heading, lambda: self._block(14)) + fields
        )

    def _comments(self) -> str:
        template = self.choice(
            [self._part("comment", "{}")] * 4 + ["<li>{}</li>", "{}"]
        )
        n_words = self.choice([12, 50])
        author = self.choice([lambda: self._block(2), lambda: self._link(2), str])
        posts = (
            template.format(f"{author()}<p>{self._words(n_words, 0.9)}</p>")
            for _ in range(self.randint(1, 7))
        )
        return self._part(
            "comments",
            self._some(0.6, self._heading)
            + "".join(posts)
            + self._some(0.2, self._signup),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.4, lambda: self._link_list(1)) + self._blurb(14)
        )

    def _part(self, name: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[name]
        if tag != "div" and self.random() < self._semantic:
            if tag != "section" and self.random() < 0.6:
                return f"<{tag}>{inner_html}</{tag}>"
        else:
            tag = "div"
        css_class = (
            self.choice(classes.split())
            if self.random() < self._named
            else "".join(self.choices("jqvwxz", k=4))
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(self._part("wrapper", inner_html))
            if self.random() < 0.3
            else inner_html
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self.random() < probability)

    def _link_list(self, n_words: int) -> str:
        links = [self._link(n_words) for _ in range(self.randint(2, 8))]
        return self.choice([f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)])

    def _blurb(self, n_words: int) -> str:
        return self.choice([self._words, self._block])(n_words) + self._some(
            0.3, lambda: self._link(3)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(2)}</h3>"

    def _block(self, n_words: int) -> str:
        return f"<{(tag := self.choice(['p', 'div']))}>{self._words(n_words)}</{tag}>"

    def _link(self, n_words: int) -> str:
        return f'<a href="/">{self._words(n_words)}</a>'

    def _words(self, median_words: int, sigma: float = 0.5) -> str:
        return (
            "x" * self.randint(1, 9)
            + " lorem" * int(median_words * self.lognormvariate(0, sigma))
            + " "
        )
