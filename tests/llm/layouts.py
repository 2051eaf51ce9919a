"""Synthetic pages in varied layouts, with their main text, to train and evaluate the block classifier."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_text

FITTED, HELD_OUT = range(600), range(1_000, 1_400)

# Class and id values for each page part: descriptive, generic, non-English or auto-generated.
CLASS_NAMES = {
    "menu": ["menu", "top-nav", "hauptmenue", "css-1x9"],
    "advert": ["ad", "ad-slot", "promo-box", "sponsored", "newsletter", "share-bar"],
    "notice": ["cookie-banner", "notice", "aviso", "jsx-77"],
    "teasers": ["related", "recommended-posts", "social", "lire-aussi", "c-4f"],
    "comments": [
        "comments",
        "comment-list",
        "discussion",
        "commentaires",
        "reacties",
        "sc-bd",
    ],
    "column": ["sidebar", "side", "rail", "spalte", "col-4"],
    "footer": ["site-footer", "copyright", "pied", "u-22"],
    "article": ["post", "entry-content", "story", "inhalt", "col-8"],
    "box": ["note", "highlight", "fact-box", "figure-wrap"],
    "topic": [
        "methods",
        "history",
        "results",
        "side-effects",
        "search-strategy",
        "rail-traffic",
    ],
}


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.draw, self.lines = random.Random(seed), []

    def words(self, min_words: int, max_words: int, suffix: str = "") -> str:
        return (
            generate_text(
                self.draw.getrandbits(40), self.draw.randint(min_words, max_words)
            )
            + suffix
        )

    def sentence(self) -> str:
        max_words = self.draw.choice([8, 25, 70, 70])
        return self.words(2, max_words, self.draw.choice([".", ".", ".", "?", ""]))

    def content(self, tag: str, text: str) -> str:
        self.lines.append(text)
        return f"<{tag}>{text}</{tag}>"

    def named(self, part: str, inner_html: str, tag: str = "div") -> str:
        """Wrap ``inner_html`` in a div with a class or id or, half the time, in a given semantic tag."""
        if tag != "div" and self.draw.random() < 0.5:
            return f"<{tag}>{inner_html}</{tag}>"
        attribute = self.draw.choice(["class", "class", "id"])
        name = self.draw.choice(CLASS_NAMES[part])
        return f'<div {attribute}="{name}">{inner_html}</div>'

    def some(self, generate_html, min_count: int, max_count: int) -> str:
        return "".join(
            generate_html() for _ in range(self.draw.randint(min_count, max_count))
        )

    def links(self) -> str:
        return f"<ul>{self.some(lambda: f'<li><a href=/>{self.words(1, 6)}</a>', 3, 6)}</ul>"

    def remark(self) -> str:
        comment_html = f"<p>{self.sentence()}</p>"
        author_html = f"<h4>{self.words(1, 2)}</h4>"
        return self.draw.choice(
            [comment_html, f'<div class="item">{author_html}{comment_html}</div>']
        )

    def furniture(self, part: str) -> str:
        title = self.draw.choice(["", f"<h3>{self.words(1, 3)}</h3>"])
        if part in ("menu", "teasers"):
            return self.named(part, title + self.links(), "nav")
        if part == "comments":
            return self.named(part, title + self.some(self.remark, 1, 3))
        tag = {"column": "aside", "footer": "footer", "notice": "form"}.get(part, "div")
        return self.named(part, f"{title}<p>{self.sentence()}</p>", tag)

    def perhaps(self, *parts: str) -> str:
        return "".join(
            self.furniture(part) for part in parts if self.draw.random() < 0.45
        )

    def paragraph(self) -> str:
        return self.content("p", self.sentence())

    def passage(self) -> str:
        """Generate an optional random element, such as a list or advert, followed by a paragraph."""
        match self.draw.choice(
            ["list", "link", "links", "box", "advert", "column", "heading", ""]
        ):
            case "list":
                html = f"<ul>{self.some(lambda: self.content('li', self.words(2, 9)), 2, 4)}</ul>"
            case "link":
                html = self.content("p", self.words(2, 6)).replace(
                    "<p>", "<p><a href=/>"
                )
            case "links":
                html = self.links()
            case "box":
                html = self.named("box", self.paragraph())
            case "heading":
                html = self.content("h2", self.words(2, 5))
            case part:
                html = part and self.furniture(part)
        return html + self.paragraph()

    def section(self) -> str:
        tag = self.draw.choice(["section", "div"])
        name = self.draw.choice(CLASS_NAMES["topic"])
        inner_html = self.content("h2", self.words(2, 4)) + self.some(
            self.paragraph, 1, 3
        )
        return f'<{tag} id="{name}">{inner_html}{self.some(self.passage, 0, 1)}</{tag}>'

    def whole(self) -> str:
        headline = self.words(3, 8)
        header = self.content("h1", headline) + self.some(self.paragraph, 0, 1)
        body = self.content("p", self.words(30, 80, ".")) + self.some(
            self.passage, 0, 5
        )
        body += self.some(self.section, 0, 2)
        if self.draw.random() < 0.3:
            body = self.named("article", body)
        boilerplate = self.perhaps("advert", "teasers", "footer", "comments")
        return (
            f"<title>{headline} | Site</title>{self.perhaps('notice', 'menu', 'advert')}"
            + self.named(
                "article",
                header + body + boilerplate,
                self.draw.choice(["article", "main"]),
            )
            + self.perhaps("comments", "column", "teasers", "footer")
        )


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page's HTML and main text deterministically from ``seed``."""
    generator = _PageGenerator(seed)
    return generator.whole(), "\n".join(generator.lines)
