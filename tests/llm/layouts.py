"""Synthetic web pages in several markup styles, each paired with its expected article text."""

from __future__ import annotations

import random

from tests.llm.corpora import random_words

STYLES = ("semantic", "named", "unnamed", "bare", "table")

# Maps each page section to its HTML tag ("semantic" style) and CSS class ("named" style).
_PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "page": ("main", "wrapper"),
    "article": ("article", "post"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "comment": ("div", "comment"),
    "footer": ("footer", "site-footer"),
}


class SyntheticSite:
    def __init__(self, seed: int, style: str) -> None:
        self._chance = random.Random(seed)
        self._style = style

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            random_words(self._chance, self._chance.randint(min_words, max_words), 3000)
        )

    def _sometimes(self, markup: str) -> str:
        return markup if self._chance.random() < 0.6 else ""

    def _part(self, section: str, *content: str) -> str:
        tag, css_class = _PARTS[section]
        tag = tag if self._style == "semantic" else "div"
        css_class = {
            "named": css_class,
            "unnamed": f"x{list(_PARTS).index(section)}",
        }.get(self._style)
        start_tag = f'<{tag} class="{css_class}">' if css_class else f"<{tag}>"
        return "\n".join([start_tag, *content, f"</{tag}>"])

    def _links(self, max_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{self._text(1, max_words)}</a></li>'
                for n in range(5)
            )
            + "</ul>"
        )

    def _article(self) -> tuple[str, list[str]]:
        blocks = [self._text(3, 9), self._text(20, 80)]
        heading_tag = self._chance.choice(["h1", "h1", "h2"])
        markup = [f"<{heading_tag}>{blocks[0]}</{heading_tag}>", f"<p>{blocks[1]}</p>"]
        for _ in range(self._chance.randint(0, 8)):
            short_text = self._text(2, 6)
            long_text = self._text(15, 70)
            fragment, fragment_blocks = self._chance.choice(
                [
                    (f"<p>{long_text}</p>", [long_text]),
                    (
                        f'<p>{long_text} <a href="/x">{short_text}</a></p>',
                        [f"{long_text} {short_text}"],
                    ),
                    (
                        f"<h2>{short_text}</h2><p>{long_text}</p>",
                        [short_text, long_text],
                    ),
                    (
                        f"<ul><li>{short_text}<li>{long_text}</ul>",
                        [short_text, long_text],
                    ),
                    (f"<blockquote><p>{short_text}</p></blockquote>", [short_text]),
                    (
                        self._part(
                            "advert", self._text(4, 12), '<a href="/buy">buy now</a>'
                        ),
                        [],
                    ),
                ]
            )
            markup.append(fragment)
            blocks += fragment_blocks
        return self._part("article", *markup), blocks

    def _comments(self) -> str:
        def render_comment() -> str:
            return self._part(
                "comment",
                f'<p><a href="/u">{self._text(1, 2)}</a> 3 May</p><p>{self._text(5, 90)}</p>',
            )

        form = f"<form><p>{self._text(8, 20)}</p><textarea></textarea><button>Send</button></form>"
        comments = [render_comment() for _ in range(self._chance.randint(1, 12))]
        return self._part("comments", f"<h3>{self._text(1, 2)}</h3>", *comments, form)

    def page(self, has_article: bool = True) -> tuple[str, str]:
        article, blocks = self._article() if has_article else (self._links(9), [])
        header = self._part(
            "header", f"<p>{self._text(2, 8)}</p>", self._part("menu", self._links(2))
        )
        notice = self._sometimes(
            self._part("notice", f"<p>{self._text(15, 45)}</p><button>OK</button>")
        )
        teasers = (
            f'<h4><a href="/t">{self._text(3, 8)}</a></h4><p>{self._text(8, 25)}</p>'
            for _ in range(3)
        )
        sidebar = self._part(
            "sidebar", self._links(6), self._sometimes("".join(teasers)) * has_article
        )
        content = article + self._sometimes(self._comments()) * has_article
        footer = self._part(
            "footer", self._links(2), f"<p>&copy; {self._text(5, 30)}</p>"
        )
        main = self._part("page", *self._chance.sample([content, sidebar], 2))
        if self._style == "table":
            main = f"<TABLE><TR><TD>{sidebar}<TD>{content}</TABLE>"
        return f"<html><body>{notice}{header}{main}{footer}</body></html>", "\n\n".join(
            blocks
        )
