"""Generate labelled synthetic pages in common web layouts, for use without other training data.

Pages are assembled from components with known roles, so the labels are exact. The text is
placeholder text, since the model relies on markup and text length. Pages use semantic elements,
descriptive class and id attributes, or no hints at all, so that the model does not overfit to any
single signal.
"""

import random
from collections.abc import Callable, Iterator

from chartcue.llm.extraction.dom import LABEL_ATTRIBUTE
from chartcue.llm.extraction.features import HINT_WORDS

_MAIN = f' {LABEL_ATTRIBUTE}="yes"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="no"'
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
    "form": "form",
}


class _PageGenerator:
    """Generator for a single random labelled page."""

    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self._style = rng.choices(["semantic", "named", "bare"], [4, 4, 3])[0]
        self._beside = False
        self._longest = rng.choice([12, 40, 80, 160])

    def _outside(self, render: Callable[[], str]) -> str:
        """Render a component outside the article. It may be long and omit hints in any style."""
        original_style, self._style = (
            self._style,
            self._maybe(0.75, self._style) or "bare",
        )
        self._beside = True
        html = render()
        self._style, self._beside = original_style, False
        return html

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._rng.random() < probability else ""

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._rng.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return ("lorem " * self._rng.randint(min_words, max_words)).strip()

    def _name(self, hint: str) -> str:
        if self._style == "bare":
            return self._maybe(0.5, ' class="x1"')
        name = self._rng.choice(HINT_WORDS[hint].split())
        prefix = self._maybe(
            0.25, self._rng.choice(["site-", "page-", "main-", "post-", "box "])
        )
        return f' {self._rng.choice(["class", "class", "id"])}="{prefix}{name}"'

    def _box(self, hint: str, inner: str) -> str:
        tag = _SEMANTIC_TAGS.get(hint, "div") if self._style == "semantic" else "div"
        attr = (
            self._name(hint)
            if tag in ("div", "section")
            else self._maybe(0.3, self._name(hint))
        )
        if self._rng.random() < 0.2:
            inner = f"<div{self._name(self._rng.choice(['layout', 'content']))}>{inner}</div>"
        return f"<{tag}{attr}{_NOT_MAIN}>{inner}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>' for _ in self._some(2, 6)
        ]
        if self._rng.random() < 0.4:
            return self._rng.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _blurb(self, phrase: str) -> str:
        if self._style == "bare" and not self._beside:
            text = f"{phrase} {self._words(2, 15)}"
        else:
            text = f"{self._maybe(0.4, phrase)} {self._words(2, self._rng.choice([15, 70]))}"
        text += self._maybe(0.5, f' <a href="/">{self._words(1, 4)}</a>')
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        form = f"<form{_NOT_MAIN}>{self._maybe(0.5, self._blurb('Subscribe'))}{fields}</form>"
        return self._rng.choice(
            [form, self._box("form", self._blurb("Sign up") + form)]
        )

    def _teasers(self) -> str:
        title = f"<h3>{self._maybe(0.4, 'Related ')}{self._words(1, 3)}</h3>"
        is_bare = self._style == "bare"
        blurbs = "".join(
            self._blurb("Read more") for _ in self._some(0, 1 if is_bare else 2)
        )
        links = self._links(9) if is_bare else self._maybe(0.7, self._links(9))
        if self._rng.random() < 0.25:
            tag = self._rng.choice(["article", "div", "li"])
            card = f'<{tag}><h3><a href="/">{{}}</a></h3><p>{{}}</p></{tag}>'
            cards = (
                card.format(self._words(2, 9), self._words(5, 40))
                for _ in self._some(2, 4)
            )
            blurbs, links = "".join(cards), ""
        return self._box("sidebar", self._maybe(0.7, title) + blurbs + links)

    def _insert(self) -> str:
        return self._rng.choice(
            [
                lambda: self._box("advert", self._blurb("Advertisement")),
                lambda: self._box("notice", self._blurb("We use cookies.")),
                lambda: self._box("extras", self._links(2)),
                self._teasers,
                self._form,
            ]
        )()

    def _comments(self) -> str:
        is_bare = self._style == "bare"
        tag = self._rng.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        attr = self._maybe(0.7, self._name("comments"))
        body_attr = self._maybe(0.4, self._name("content"))
        author = self._rng.choice(
            ['<a href="/">lorem</a>', "<b>lorem</b>", "<h4>lorem</h4>"]
        )
        is_bare_in_article = is_bare and not self._beside
        author = self._maybe(1 if is_bare_in_article else 0.75, author)
        reply = self._maybe(0.5, '<a href="/">Reply</a>')
        entries = "".join(
            f"<{tag}{attr}{_NOT_MAIN}>{author}<p{body_attr}>{self._words(3, 120)}</p>"
            f"{reply}</{tag}>"
            for _ in self._some(2 if is_bare_in_article else 1, 6)
        )
        if attr and not is_bare and self._rng.random() < 0.2:
            return entries
        title = f"<h2>{self._rng.choice(['Comments', self._words(1, 3)])}</h2>"
        return self._box(
            "comments",
            self._maybe(0.7, title) + entries + self._maybe(0.3, self._form()),
        )

    def _sentence(self) -> str:
        inline_template = self._rng.choice(
            [
                '<a href="/">{}</a>',
                '<a class="x2" href="/">{}</a>',
                '<span class="x3">{}</span>',
            ]
        )
        advert = f"<span{self._name('advert')}{_NOT_MAIN}>{self._words(1, 9)}</span>"
        return (
            f"{self._words(1, self._rng.choice([6, self._longest, self._longest]))} "
            f"{self._maybe(0.25, inline_template.format(self._words(1, 5)))}"
            f"{self._maybe(0.02 * (self._style != 'bare'), advert)}"
        )

    def _passage(self) -> str:
        items = [self._words(1, 12) for _ in self._some(2, 4)]
        rows = "".join(f"<tr><th>lorem</th><td>{item}</td></tr>" for item in items)
        heading = self._rng.choice(["h2", "h2", "h3", "h4"])
        variants = [
            f"<{heading}>{self._words(1, 8)}</{heading}><p>{self._sentence()}</p>",
            f"<ul>{''.join(f'<li>{item}</li>' for item in items)}</ul>",
            f"<ol>{''.join(f'<li>{self._sentence()}</li>' for _ in items)}</ol>",
            f"<blockquote><p>{self._sentence()}</p></blockquote>",
            f"<blockquote>{self._sentence()}</blockquote>",
            f'<pre><code class="x4">{self._words(2, 30)}</code></pre>',
            self._rng.choice(
                [f"<table>{rows}</table>", f"<table><tbody>{rows}</tbody></table>"]
            ),
            f"<dl><dt>lorem</dt><dd>{self._sentence()}</dd></dl>",
            f"<figure><img><figcaption>{self._words(2, 15)}</figcaption></figure>",
            f"<div>{self._words(8, self._longest)}</div>",
        ]
        return (
            self._rng.choice(variants)
            if self._rng.random() < 0.3
            else f"<p>{self._sentence()}</p>"
        )

    def _article(self) -> str:
        is_bare = self._style == "bare"
        layout_draw = self._rng.random()
        passages = self._some(1, self._rng.choice([3, 6, 12]))
        if layout_draw < 0.1:
            parts = [f"{self._sentence()}<br><br>" for _ in passages]
        elif layout_draw < 0.2:
            parts = [f"<div>{self._words(5, self._longest)}</div>" for _ in passages]
        elif layout_draw < 0.35:
            tag = "section" if self._style == "semantic" else "div"
            parts = [
                f"<{tag}>{self._passage()}{self._passage()}</{tag}>"
                for _ in passages[:4]
            ]
        else:
            parts = [self._passage() for _ in passages]
        body = "".join(part + self._maybe(0.08, self._insert()) for part in parts)
        if self._rng.random() < 0.4:
            lead = self._maybe(
                0.3, f"<p{self._maybe(0.5, self._name('title'))}>{self._sentence()}</p>"
            )
            body = f"{lead}<div{self._maybe(0.7, self._name('content'))}>{body}</div>"

        heading = self._rng.choice(["h1", "h1", "h1", "h1", "h2"])
        attr = self._maybe(0.3, self._name("title"))
        title = f"<{heading}{attr}{_MAIN}>{self._words(1, 12)}</{heading}>"
        title += self._maybe(
            0.25 * (not is_bare), self._box("extras", self._blurb("Posted by"))
        )
        if not is_bare and heading == "h1" and self._rng.random() < 0.25:
            wrapper = self._rng.choice(
                ["<header>{}</header>", '<div class="post-header">{}</div>']
            )
            title = wrapper.format(title)
        elif self._rng.random() < 0.12:
            return f"{title}<div{self._name('content')}{_MAIN}>{body}</div>"
        trailing_html = self._maybe(0.15, self._box("footer", self._links(2)))
        trailing_html += self._maybe(0.15, self._comments())
        tag = (
            (self._maybe(0.7, "article") or "main")
            if self._style == "semantic"
            else "div"
        )
        attr = self._maybe(0.85 if tag == "div" else 0.3, self._name("content"))
        title = self._maybe(0.8, title) or self._maybe(
            0.5, f"<b>{self._words(1, 9)}</b><br>"
        )
        return f"<{tag}{attr}{_MAIN}>{title}{body}{trailing_html}</{tag}>"

    def page(self) -> str:
        """Generate the labelled HTML for a full page."""
        logo = self._rng.choice(
            ['<h1><a href="/">lorem</a></h1>', '<a href="/">lorem</a>']
        )
        if self._style != "bare":
            logo = self._rng.choice(
                [logo, f"<h1>{self._words(1, 3)}</h1>", self._blurb("Log in")]
            )
        menu = self._box("menu", self._links(2))
        header = self._rng.choice(
            [menu, self._box("header", logo + menu), self._box("header", logo) + menu]
        )
        links = self._maybe(0.4, self._links(2))
        footer = self._outside(lambda: self._box("footer", self._blurb("©") + links))
        before_article, after_article, before_footer = (
            self._outside(self._insert) for _ in range(3)
        )

        content = self._article() + self._maybe(0.25, after_article)
        content += self._maybe(0.35, self._outside(self._comments))
        if self._rng.random() < 0.4:
            tag = "main" if self._style == "semantic" else "div"
            content = (
                f"<{tag}{self._maybe(0.7, self._name('content'))}>{content}</{tag}>"
            )
        columns = [content, self._maybe(0.5, self._outside(self._teasers))]
        self._rng.shuffle(columns)
        if self._style != "semantic" and self._rng.random() < 0.2:
            content = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        else:
            content = "".join(columns)
        for _ in self._some(0, 2):
            attr = (
                self._maybe(0.9, self._name("layout"))
                or ' class="content-sidebar-wrap"'
            )
            content = f"<div{attr}>{content}</div>"

        body = self._maybe(0.9, header) + self._maybe(0.5, before_article) + content
        body += self._maybe(0.2, before_footer) + self._maybe(0.9, footer)
        (wrapper,) = self._rng.choices(
            ["{}", "<div>{}</div>", "<form><input>{}</form>"], [16, 4, 1]
        )
        return wrapper.format(body)

    def plain_page(self) -> str:
        """Generate a page with its main text directly in the body or in a table cell."""
        line_template = self._rng.choice(["<p>{}</p>", "{}<br><br>"])
        text = self._maybe(0.5, f"<h1>{self._words(1, 9)}</h1>")
        text += "".join(
            line_template.format(self._sentence()) for _ in self._some(1, 4)
        )
        menu = self._maybe(0.6, self._box("menu", self._links(2)))
        footer_content = self._rng.choice([self._blurb("©"), self._links(2)])
        footer = self._maybe(0.6, self._box("footer", footer_content))
        if self._rng.random() < 0.4:
            return (
                f"<table><tr><td>{menu}</td><td{_MAIN}>{text}</td></tr></table>{footer}"
            )
        return f"<body{_MAIN}>{menu}{text}{footer}</body>"


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Yield `count` labelled HTML pages. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        generator = _PageGenerator(rng)
        yield generator.plain_page() if rng.random() < 0.18 else generator.page()
