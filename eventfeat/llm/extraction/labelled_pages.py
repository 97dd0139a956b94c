"""Generate a small labelled dataset of synthetic pages to train the default block classifier.

The classifier uses only a block's structural features, never its words, so the pages are built from
common site components filled with placeholder text. There are three markup styles: semantic tags,
`div` elements with class names, and plain `div` elements. For better accuracy on your own crawl,
train on labelled pages from it.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUM_PAGES = 600
STYLES = ("semantic", "named", "bare", "bare")

# Word counts for article paragraphs. Most are long, but some are a single word.
PARAGRAPH_WORDS = (1, 3, 6, 10, 16, 22, 30, 38, 45, 55, 70, 90, 130)

# User comment templates, with placeholders for the byline and the comment text.
COMMENT_LAYOUTS = (
    "<div><p>{}</p><p>{}</p></div>",
    '<li><p>{}</p><p>{}</p><a href="/">reply</a></li>',
    "<p>{} {}</p>",
)


def generate_labelled_pages(
    spark: SparkSession, pages: int = NUM_PAGES, seed: int = 0
) -> DataFrame:
    """Generate pages with columns `html` and `main_blocks` (the text of each article block)."""
    rng = random.Random(seed)
    samples = [_SyntheticPage(rng, STYLES[i % len(STYLES)]) for i in range(pages)]
    columns = {
        "html": [page.html for page in samples],
        "main_blocks": [page.main for page in samples],
    }
    return spark.createDataFrame(pa.table(columns))


class _SyntheticPage:
    def __init__(self, rng: random.Random, style: str) -> None:
        self._chance, self._style = rng, style
        self.main: list[str] = []
        before_article = self._some(
            self._notice, self._masthead, self._menu, self._advert
        )
        article = self._article() if rng.random() < 0.92 else ""
        after_article = self._some(
            self._sidebar, self._comments, self._form, self._advert, self._footer
        )
        self.html = (
            f"<html><body>{before_article}{article}{after_article}</body></html>"
        )

    def _article(self) -> str:
        """Render a single untitled block, a short note or (most often) a title with sections."""
        rng = self._chance
        layout_draw = self._chance.random()
        tag = "article" if self._style == "semantic" else "div"
        if layout_draw < 0.1:
            return f"<{tag}>{self._main_block('p', rng.randint(40, 400))}</{tag}>"
        title = self._main_block(
            rng.choice(["h1", "h1", "h2", "p"]), rng.randint(1, 14)
        )
        if layout_draw < 0.35 and tag == "article":
            return f"<{tag}>{title}{self._main_block('p', rng.randint(1, 12))}</{tag}>"
        paragraph_counts = (
            [rng.randint(1, 9)] if layout_draw < 0.88 else [rng.randint(4, 8)] * 2
        )
        sections = [self._paragraphs(count) for count in paragraph_counts]
        if layout_draw > 0.7:
            sections = [f"<div>{section}</div>" for section in sections]
        return f"<{tag}>{title}{''.join(sections)}</{tag}>"

    def _paragraphs(self, count: int) -> str:
        rng, parts = self._chance, []
        for _ in range(count):
            parts.append(self._main_block("p", rng.choice(PARAGRAPH_WORDS)))
            draw = rng.random()
            if draw < 0.1:
                parts += [
                    self._main_block("h2", rng.randint(1, 7)),
                    self._main_block("p", 40),
                ]
            elif draw < 0.15:
                items = [self._main_block("li", rng.randint(2, 14)) for _ in range(3)]
                parts.append(f"<ul>{''.join(items)}</ul>")
            elif draw < 0.22:
                parts.append(self._links(rng.randint(1, 3), most_words=9))
            elif draw < 0.3 and self._style != "bare":
                parts.append(
                    rng.choice([self._advert, self._sidebar, self._comments])()
                )
        return "".join(parts)

    def _main_block(self, tag: str, num_words: int) -> str:
        words = self._words(num_words, num_words).split()
        self.main.append(" ".join(words))
        if num_words >= 3 and self._chance.random() < 0.3:
            num_link_words = self._chance.randint(1, min(8, (num_words + 1) // 2))
            words[:num_link_words] = [_render_link(" ".join(words[:num_link_words]))]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _masthead(self) -> str:
        site_name = self._words(1, 3)
        slogan = self._chance.choice(["", self._words(3, 8)])
        logo = self._chance.choice([f"<h1>{site_name}</h1>", _render_link(site_name)])
        return self._part("header", "masthead", f"{logo}<p>{slogan}</p>")

    def _menu(self) -> str:
        return self._part(
            "nav", "menu", self._links(self._chance.randint(3, 8), most_words=2)
        )

    def _notice(self) -> str:
        return self._part(
            "dialog",
            "cookie",
            f"{self._words(8, 35)} {_render_link(self._words(1, 3))}",
        )

    def _advert(self) -> str:
        ad_text = self._words(3, 14)
        return self._part(
            "aside", "ad", self._chance.choice([ad_text, _render_link(ad_text)])
        )

    def _sidebar(self) -> str:
        teasers = self._links(self._chance.randint(2, 5), most_words=12)
        about = f"<h3>{self._words(1, 3)}</h3><p>{self._words(0, 35)}</p>"
        return self._part("aside", "sidebar", f"{about}{teasers}")

    def _comments(self) -> str:
        layout = self._chance.choice(COMMENT_LAYOUTS)
        render_author = self._chance.choice([_render_link, str])
        comments = [
            layout.format(
                f"{render_author(self._words(1, 2))} {self._words(0, 3)}",
                self._words(3, 60),
            )
            for _ in range(self._chance.randint(1, 4))
        ]
        return self._part(
            "aside", "comments", f"<h3>{self._words(0, 2)}</h3>{''.join(comments)}"
        )

    def _form(self) -> str:
        return self._part(
            "form", "signup", f"<label>{self._words(1, 9)}</label><input>"
        )

    def _footer(self) -> str:
        links = self._links(self._chance.randint(0, 4), most_words=2)
        return self._part("footer", "footer", f"{links}<p>{self._words(3, 16)}</p>")

    def _some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance.random() < 0.7)

    def _part(self, tag: str, class_name: str, content: str) -> str:
        if self._style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        attribute = f' class="{class_name}"' if self._style == "named" else ""
        return f"<div{attribute}>{content}</div>"

    def _links(self, count: int, most_words: int) -> str:
        items = [
            f"<li>{_render_link(self._words(1, most_words))}</li>" for _ in range(count)
        ]
        return f"<ul>{''.join(items)}</ul>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(f"w{self._chance.randrange(10**5)}" for _ in range(count))


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'
