"""Synthetic labelled pages of common layouts, for training an extractor without hand-labelled data.

The pages use placeholder text. Each surrounds an article with boilerplate (menus, sidebars,
notices, adverts, forms and comments), marked up with semantic tags, divs with descriptive class
names, or divs with opaque class names.
"""

import random

from tillstream.llm.html_blocks import ROLE_KEYWORDS, extract_leaf_blocks

_MAIN_WORD, _OTHER_WORD = "story", "other"

# The semantic tags that pages use for each role.
_TAGS_BY_ROLE = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("div", "dialog", "section"),
    "advert": ("div", "aside"),
    "form": ("form",),
    "comments": ("section", "div"),
}


def generate_labelled_layouts(
    count: int, seed: int = 0
) -> list[tuple[str, list[bool]]]:
    """Generate `count` random (html, labels) pairs, with one label per leaf block: true for main text."""
    rng = random.Random(seed)
    pages = [_LayoutGenerator(rng).page() for _ in range(count)]
    return [
        (html, [_MAIN_WORD in block.text for block in extract_leaf_blocks(html)])
        for html in pages
    ]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._pick = rng
        self._semantic = rng.random() < 0.5
        self._named = rng.random() < 0.6
        self._styled = self._named or rng.random() < 0.7
        self._paragraph = rng.choice(("p", "p", "p", "div"))
        self._loose_text = rng.random() < 0.1
        self._side_paragraph = rng.choice((self._paragraph, "span"))

    def page(self) -> str:
        heading_tag = "h1" if self._pick.random() < 0.85 else "h2"
        title = f"<{heading_tag}>{self._words(_MAIN_WORD, 2, 12)}</{heading_tag}>"
        is_title_outside = self._pick.random() < 0.12
        article = (
            title + self._article("")
            if is_title_outside
            else self._article(self._maybe(0.85, title))
        )
        main_column = (
            article
            + self._maybe(0.5, self._comments())
            + self._maybe(0.3, self._form())
        )
        columns = [
            self._maybe_wrapped(main_column),
            self._maybe(0.6, self._sidebar()),
            self._maybe(0.4, self._advert()),
        ]
        self._pick.shuffle(columns)
        if self._pick.random() < 0.1:
            columns.insert(
                self._pick.randint(0, 3), self._words(_OTHER_WORD, 5, 40) + "."
            )
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        logo = self._other(self._pick.choice(("div", "div", "p", "h1")), 1, 4)
        header = self._maybe(
            0.6, self._part("header", logo + self._maybe(0.5, self._other("p", 3, 12)))
        )
        header += self._maybe(0.9, self._part("menu", self._links(2))) + self._maybe(
            0.3, self._advert()
        )
        legal_notice = self._other(
            self._side_paragraph, 3, 40, self._maybe(0.6, "&copy; ")
        )
        footer = self._maybe(
            0.9, self._part("footer", self._maybe(0.4, self._links(2)) + legal_notice)
        )
        body = [header, self._maybe_wrapped("".join(columns)), footer]
        body.insert(self._pick.randint(0, 3), self._maybe(0.5, self._notice()))
        return f"<html><body>{self._maybe_wrapped(''.join(body))}</body></html>"

    def _article(self, title: str) -> str:
        parts = [self._passage() for _ in range(self._pick.choice((1, 2, 3, 5, 8, 12)))]
        if self._pick.random() < 0.25:
            tag = "section" if self._semantic else "div"
            section_size = self._pick.randint(1, 4)
            parts = [
                f"<{tag}>{''.join(parts[i : i + section_size])}</{tag}>"
                for i in range(0, len(parts), section_size)
            ]
        if self._pick.random() < 0.2:
            parts.insert(
                self._pick.randint(1, len(parts)),
                f"<div>{self._other('a', 3, 25)}</div>",
            )
        for boilerplate in (
            self._advert(),
            self._sidebar(),
            self._form(),
            self._notice(),
        ):
            parts.insert(
                self._pick.randint(1, len(parts)),
                self._maybe(0.2 * self._styled, boilerplate),
            )
        if self._pick.random() < 0.3:
            title = (
                f"<header>{title}</header>" if self._semantic else f"<div>{title}</div>"
            )
        footer_options = (
            self._comments(),
            self._sidebar(),
            self._part("footer", self._other("p", 3, 15)),
        )
        footer = self._maybe(
            0.4,
            (
                self._pick.choice(footer_options)
                if self._styled or self._semantic
                else footer_options[0]
            ),
        )
        body = self._maybe_wrapped("".join(parts))
        return self._part(
            "content", title + body + self._maybe(0.1, self._links(6)) + footer
        )

    def _passage(self) -> str:
        text = self._words(
            _MAIN_WORD, 1, self._pick.choice((8, 40, 80, 150))
        ) + self._maybe(0.85, ".")
        text_with_link = f"{self._words(_MAIN_WORD, 3, 20)} <a>{self._words(_MAIN_WORD, 1, 4)}</a> {text}"
        items = "".join(f"<li>{self._words(_MAIN_WORD, 2, 25)}</li>" for _ in range(3))
        cells = "".join(f"<td>{self._words(_MAIN_WORD, 1, 8)}</td>" for _ in range(3))
        heading_tag = self._pick.choice(("h2", "h3"))
        list_tag = self._pick.choice(("ul", "ol"))
        rare_variants = (
            f"<{heading_tag}>{self._words(_MAIN_WORD, 2, 8)}</{heading_tag}><{self._paragraph}>{text}</{self._paragraph}>",
            f"<{list_tag}>{items}</{list_tag}>",
            f"<table><tr>{cells}</tr></table>",
            f"<blockquote>{self._pick.choice((text, f'<p>{text}</p>'))}</blockquote>",
            f"<pre>{text}</pre>",
        )
        paragraph = f"<{self._paragraph}>{self._pick.choice((text, text, text_with_link))}</{self._paragraph}>"
        if self._loose_text:
            paragraph = text + self._pick.choice(("<br><br>", "<hr>"))
        return (
            self._pick.choice(rare_variants)
            if self._pick.random() < 0.25
            else paragraph
        )

    def _comments(self) -> str:
        tag = self._pick.choice(
            ("div", "div", "li", "article" if self._semantic else "div")
        )
        has_author = self._pick.random() < 0.7
        has_reply_link = self._pick.random() < 0.4
        posts = [
            f"<{tag}>{has_author * self._other('div', 1, 5)}{self._other('p', 3, 70)}{has_reply_link * '<a>Reply</a>'}</{tag}>"
            for _ in range(self._pick.choice((1, 2, 3, 4, 6, 15)))
        ]
        return self._part(
            "comments",
            self._maybe(0.5, self._other("h3", 0, 1, "Comments ")) + "".join(posts),
        )

    def _sidebar(self) -> str:
        teaser = self._other(self._side_paragraph, 5, 45)
        card_tag = "article" if self._semantic else "div"
        cards = (
            3 * f"<{card_tag}><h3>{self._other('a', 2, 8)}</h3>{teaser}</{card_tag}>"
        )
        body = self._pick.choice(
            (self._links(8), teaser, teaser + self._links(8), cards)
        )
        return self._part(
            "sidebar",
            self._maybe(0.6, self._other(self._pick.choice(("h2", "h3", "h4")), 1, 3))
            + body,
        )

    def _notice(self) -> str:
        text = self._other(self._side_paragraph, 6, 45, self._maybe(0.4, "Cookies "))
        return self._part(
            "notice", text + self._maybe(0.5, self._other("button", 1, 2))
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._other(self._pick.choice(("span", "a", "p")), 2, 30)
        )

    def _form(self) -> str:
        fields = (
            self._maybe(0.5, self._other("p", 4, 25))
            + self._other("label", 1, 4)
            + "<input>"
        )
        return self._part("form", f"<form>{fields}{self._other('button', 1, 2)}</form>")

    def _links(self, max_words: int) -> str:
        links = [
            self._other("a", 1, max_words) for _ in range(self._pick.randint(2, 6))
        ]
        return self._pick.choice(
            (f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>")
        )

    def _part(self, role: str, inner_html: str) -> str:
        tag = self._pick.choice(_TAGS_BY_ROLE[role]) if self._semantic else "div"
        class_name = (
            self._pick.choice(ROLE_KEYWORDS[role])
            if self._named
            else f"x{list(_TAGS_BY_ROLE).index(role)}"
        )
        class_attr = f' class="{class_name}"'
        return f"<{tag}{self._maybe(self._styled * (1 if tag in ('div', 'section') else 0.4), class_attr)}>{inner_html}</{tag}>"

    def _other(self, tag: str, min_words: int, max_words: int, prefix: str = "") -> str:
        return f"<{tag}>{prefix}{self._words(_OTHER_WORD, min_words, max_words)}{self._maybe(0.8 * (max_words > 8), '.')}</{tag}>"

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._pick.randint(min_words, max_words))

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._pick.random() < probability else ""

    def _maybe_wrapped(self, html: str) -> str:
        return f"<div>{html}</div>" if self._pick.random() < 0.35 else html
