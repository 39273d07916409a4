"""Generates labelled synthetic pages from common layouts to train the general model.

The model uses only markup and text lengths, never the words themselves, so the pages are filled
with random letters. Pages vary in how informative their markup is: some use semantic elements,
some only class names, and some only nested ``div`` elements.
"""

import random
import string
from collections.abc import Callable

from starmart.llm.html.outline import HINTS


def generate_labelled_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, where ``main_text`` has one block per line."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).draw() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._semantic, self._named = rng.choice(
            [(1, 0.2), (0.9, 0.9), (0.5, 1), (0, 1), (0, 0), (0, 0)]
        )
        self._paragraph_words = rng.choice([4, 12, 25, 70, 70, 150])
        self._main_blocks: list[str] = []

    def draw(self) -> tuple[str, str]:
        if self._happens(0.06):
            max_words = self._pick(0, 1, 50)
            fragment = (
                self._wrap(self._content(max_words), "p", 0.4)
                if max_words
                else self._article(is_wrapped=False)
            )
            return fragment, "\n".join(self._main_blocks)
        top = self._some_of(0.55, self._notice, self._header, self._menu, self._advert)
        # Without markup hints, a page with no article is indistinguishable from one with a short article.
        is_wrapped = self._happens(0.9)
        article = "" if self._happens(0.05 * self._named) else self._article(is_wrapped)
        # Even sites with good markup may omit class names on the sections after the article element.
        unnamed_prob = 0.4 * is_wrapped * ("<h1" in article)
        centre = self._some_of(0.2, self._menu) + article
        centre += self._some_of(
            0.3,
            lambda: self._comments(unnamed_prob),
            lambda: self._teasers(unnamed_prob),
            self._form,
        )
        columns = [
            self._wrap(centre, "main" if self._happens(self._semantic) else "div", 0.55)
        ]
        columns.insert(self._chance.randrange(2), self._some_of(0.5, self._sidebar))
        if self._happens(0.1):
            middle = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            middle = self._wrap(
                "".join(columns), self._pick("div", "div", 'div id="content"'), 0.4
            )
        page = (
            top
            + middle
            + self._some_of(0.15, self._advert, self._notice)
            + self._some_of(0.9, self._footer)
        )
        return self._wrap(page, self._pick("div", "div", "form"), 0.3), "\n".join(
            self._main_blocks
        )

    def _article(self, is_wrapped: bool) -> str:
        has_markup_hints = bool(self._named or self._semantic)
        title = (
            self._wrap(self._content(12), self._pick("h1", "h1", "h1", "h1", "h2"))
            if self._happens(0.92)
            else ""
        )
        title = self._wrap(
            title, "header", 0.2 * self._semantic * is_wrapped * title.startswith("<h1")
        )
        block_tag = self._pick("p", "p", "p", "p", "p", "div")
        wrap_prob = self._pick(0, 0, 0, 0.3, 1) * is_wrapped
        blocks = []
        for _ in range(self._pick(1, 1, 2, 3, 4, 6, 9)):
            block = self._wrap(
                self._content(self._paragraph_words if self._happens(0.85) else 4),
                block_tag,
            )
            blocks.append(self._wrap(block, self._pick("section", "div"), wrap_prob))
            blocks.append(
                self._some_of(0.25, self._article_part)
                + self._some_of(0.1, self._insertion)
            )
        if (
            has_markup_hints
            and len(blocks) > 2
            and self._happens(0.15 if is_wrapped else 0.5)
        ):
            # Split the article into two parts, with the title in the first.
            part_tag = "div" if is_wrapped else self._element("article", "content")
            title = self._wrap(title + blocks[0], part_tag) + self._some_of(
                0.7, self._insertion
            )
            blocks = [self._wrap("".join(blocks[1:]), part_tag)]
        body = self._wrap(
            "".join(blocks),
            self._element("section" if is_wrapped else "article", "content"),
            0.3,
        )
        body += self._some_of(0.12, self._links, self._form)
        body += self._some_of(
            0.15 * has_markup_hints, lambda: self._comments(unnamed=0), self._footer
        )
        return self._wrap(title + body, self._element("article", "content"), is_wrapped)

    def _article_part(self) -> str:
        outer_tag, inner_tag, count, max_words = self._pick(
            ("", "h2", 1, 8),
            ("", "h3", 1, 6),
            ("", "p", 2, 3),
            ("", "pre", 1, 20),
            ("", "blockquote", 1, 40),
            ("blockquote", "p", 2, 30),
            ("section", "p", 2, 50),
            ("ul", "li", 4, 8),
            ("ol", "li", 3, 20),
            ("dl", "dd", 2, 10),
            ("figure", "figcaption", 1, 12),
            ("tr", "td", 4, 3),
        )
        part = "".join(
            self._wrap(self._content(max_words), inner_tag) for _ in range(count)
        )
        return self._wrap(
            self._wrap(part, outer_tag, bool(outer_tag)), "table", outer_tag == "tr"
        )

    def _content(self, max_words: int) -> str:
        words = self._words(max_words).split()
        self._main_blocks.append(" ".join(words))
        if len(words) > 1 and self._happens(0.3):
            idx = self._chance.randrange(len(words))
            words[idx] = self._wrap(words[idx], self._pick("a", "a", "b", "em"))
        return " ".join(words)

    def _insertion(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup or links."""
        if not (self._named or self._semantic):
            return self._links()
        hint = self._pick("advert", "advert", "extra", "notice", "side")
        text = self._wrap(self._words(25), self._pick("a", "p"), 0.5)
        fallback_tag = "div" if "<p" in text else self._pick("div", "div", "p")
        return self._wrap(text, self._element("aside", hint, fallback_tag))

    def _header(self) -> str:
        name = self._wrap(
            self._wrap(self._words(3), "a", 0.6),
            self._pick("div", "div", "p", "h2", "h1"),
        )
        tagline = self._wrap(self._words(12), "p") if self._happens(0.4) else ""
        return self._wrap(
            name + tagline + self._some_of(0.4, self._menu, self._form),
            self._element("header", "edge"),
        )

    def _menu(self) -> str:
        return self._wrap(self._links(), self._element("nav", "menu"))

    def _links(self) -> str:
        links = [
            self._wrap(self._words(self._pick(2, 2, 8)), "a")
            for _ in range(self._chance.randint(2, 5))
        ]
        if self._happens(0.5):
            return self._wrap(self._pick(" ", " | ").join(links), "div")
        return self._wrap("".join(self._wrap(link, "li") for link in links), "ul")

    def _notice(self) -> str:
        text = self._wrap(
            self._words(35) + self._pick("", " <a>more</a>", "<button>OK</button>"),
            "p",
            0.5,
        )
        return self._wrap(text, self._element("", "notice"))

    def _advert(self) -> str:
        return self._wrap(
            self._wrap(self._words(30), self._pick("a", "p"), 0.4),
            self._element("", "advert"),
        )

    def _sidebar(self) -> str:
        about = self._wrap(self._words(60), "p") if self._happens(0.6) else ""
        return self._wrap(
            self._heading() + about + self._some_of(0.8, self._links),
            self._element("aside", "side"),
        )

    def _teasers(self, unnamed: float) -> str:
        def make_teaser() -> str:
            return self._wrap(self._wrap(self._words(9), "a"), "h3") + self._wrap(
                self._words(25), "p"
            )

        return self._series(make_teaser, "extra", unnamed)

    def _comments(self, unnamed: float) -> str:
        max_words = self._pick(15, 50, 150)

        def make_comment() -> str:
            author = (
                self._wrap(self._wrap(self._words(3), "a", 0.3), "div", 0.6)
                if self._happens(0.7)
                else ""
            )
            return author + self._wrap(self._words(max_words), "p", 0.8)

        return self._series(make_comment, "comment", unnamed)

    def _series(self, make_entry: Callable[[], str], hint: str, unnamed: float) -> str:
        entry_tag = self._pick("div", "li", self._element("article", hint))
        entries = "".join(
            self._wrap(make_entry(), entry_tag)
            for _ in range(self._chance.randint(1, 4))
        )
        container_tag = "div" if self._happens(unnamed) else self._element("", hint)
        return self._wrap(
            self._heading() + self._wrap(entries, "ol", entry_tag == "li"),
            container_tag,
        )

    def _form(self) -> str:
        return f"<form>{self._wrap(self._words(14), self._pick('label', 'p'))}<input><button>Send</button></form>"

    def _footer(self) -> str:
        content = self._some_of(0.4, self._links) + self._wrap(
            self._words(30), "p", 0.5
        )
        return self._wrap(content, self._element("footer", "edge"))

    def _heading(self) -> str:
        return (
            self._wrap(self._words(3), self._pick("h2", "h3"))
            if self._happens(0.6)
            else ""
        )

    def _element(self, semantic_tag: str, hint: str, fallback_tag: str = "div") -> str:
        """Sample a tag name and optional class attribute according to this page's markup style."""
        is_semantic = semantic_tag and self._happens(self._semantic)
        has_class = self._happens(self._named) or not is_semantic and self._semantic
        class_attr = f' class="{self._pick(*HINTS[hint].split())}"' if has_class else ""
        return (semantic_tag if is_semantic else fallback_tag) + class_attr

    def _wrap(self, inner_html: str, start_tag: str, probability: float = 1) -> str:
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if self._happens(probability)
            else inner_html
        )

    def _some_of(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._happens(probability))

    def _words(self, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 10), k=self._chance.randint(1 + max_words // 6, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _pick(self, *choices):
        return self._chance.choice(choices)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
