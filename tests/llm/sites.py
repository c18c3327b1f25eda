"""Test sites with articles surrounded by boilerplate. All pages and comments are synthetic."""

from dataclasses import dataclass
from random import Random
from string import ascii_lowercase

from tests.llm.corpora import generate_text

# How page sections are marked up: semantic tags, descriptive classes, generated classes or none.
MARKUP_STYLES = ("tags", "names", "generated", "bare")
# Paragraph layouts for the article body.
SETTINGS = ("plain", "classed", "boxed", "sections", "rich")

_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}


@dataclass
class Site:
    """A host whose pages share one template, but differ in teasers, ads and comments.

    If ``wrapped``, the paragraphs have their own container; otherwise they are headline siblings.
    """

    marking: str
    setting: str
    wrapped: bool
    seed: int = 0

    def __post_init__(self) -> None:
        self.host = (
            f"{self.marking}-{self.setting}-{self.wrapped:d}-{self.seed}.example"
        )
        self._random = Random(self.host)
        self._notice, self._about, self._legal = (self._words(20, 40) for _ in range(3))
        self._adverts = [self._words(6, 14) for _ in range(3)]

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and article text."""
        random, wrap = self._random, self._box
        article, blocks = self._story()
        links = "".join(
            f"<li><a href=/{name}>{name}</a></li>" for name in ("Home", "News", "Shop")
        )
        teasers = "".join(
            wrap(
                "teaser",
                f"<a href=/{n}>{self._words(4, 8)}</a><p>{self._words(8, 16)}</p>",
            )
            for n in range(random.randint(2, 4))
        )
        comments = "".join(
            wrap(
                "comment",
                f"<b>{self._words(1, 1)}</b> wrote:<p>{self._words(5, 60)}</p>",
            )
            for _ in range(random.randint(0, 6))
        )
        parts = [
            wrap("notice", f"<p>{self._notice}</p>") * (random.random() < 0.7),
            wrap("header", f"<h2>{self.host}</h2>") + wrap("menu", f"<ul>{links}</ul>"),
            wrap(
                "columns",
                wrap(
                    "column",
                    article + wrap("comments", f"<h3>Responses</h3>{comments}"),
                )
                + wrap("sidebar", f"<h3>Read on</h3>{teasers}<p>{self._about}</p>"),
            ),
            "<form><label>Your address</label><input><button>Send</button></form>",
            wrap("footer", f"<p>{self._legal}</p>"),
        ]
        return f"<html><body>{''.join(parts)}</body></html>", "\n".join(blocks)

    def _story(self) -> tuple[str, list[str]]:
        random, wrap = self._random, self._box
        blocks, body = [self._words(3, 8)], []
        for index in range(random.randint(1, 10)):
            kind = random.choice(["p", "p", "h2", "list", "quote", "table", "link"])
            kind = kind if self.setting == "rich" and index else "p"
            first = self._words(3, 8)
            second = self._words(10, 60)
            joined = [f"{first} {second}"]
            markup, texts = {
                "p": (f"<p>{first} <em>{second}</em></p>", joined),
                "link": (f"<p><a href=/more>{first}</a> {second}</p>", joined),
                "h2": (f"<h2>{first}</h2><p>{second}</p>", [first, second]),
                "list": (
                    f"<ul><li>{first}</li><li>{second}</li></ul>",
                    [first, second],
                ),
                "quote": (
                    f"<blockquote class=pull><p>{second}</p></blockquote>",
                    [second],
                ),
                "table": (
                    f"<table><tr><td>{first}<td>{second}</table>",
                    [first, second],
                ),
            }[kind]
            if self.setting == "classed":
                markup = f"<p class={'text' if index else 'lead'}>{joined[0]}</p>"
            elif self.setting == "boxed":
                markup = wrap("text", joined[0])
            elif self.setting == "sections":
                markup = wrap("part", wrap("text", markup))
            body.append(markup)
            blocks += texts
        if random.random() < 0.7:
            ad = wrap(
                "advert", f"{random.choice(self._adverts)} <a href=/buy>Buy now</a>"
            )
            body.insert(random.randint(1, len(body)), ad)
        paragraphs = wrap("body", "".join(body)) if self.wrapped else "".join(body)
        return wrap("story", f"<h1>{blocks[0]}</h1>{paragraphs}"), blocks

    def _box(self, role: str, content: str) -> str:
        if self.marking == "tags" and role in _TAGS:
            return f"<{_TAGS[role]}>{content}</{_TAGS[role]}>"
        if self.marking == "bare":
            return f"<div>{content}</div>"
        if self.marking == "generated":
            role = "".join(Random(self.host + role).choices(ascii_lowercase, k=6))
        return f"<div class={role}>{content}</div>"

    def _words(self, fewest: int, most: int) -> str:
        return " ".join(
            generate_text(self._random, self._random.randint(fewest, most)).split()
        )
