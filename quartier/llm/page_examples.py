"""Synthetic labelled pages for users without their own training data: common HTML layouts filled with random words."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from quartier.toolkit.literal import create_literal_df

LABELLED_PAGES_SCHEMA = "html string, main_text string"


class _PageGenerator:
    """Generate one page whose sections are marked by semantic HTML tags, by class names, or not at all.

    Flat pages also omit the section containers.
    """

    def __init__(self, rng: Random):
        self.random, self.main_lines = rng, []
        self.style = rng.choice(["elements", "classes", "bare", "bare"])
        self.is_flat = self.style == "bare" and rng.random() < 0.3

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(
            "".join(self.random.choices("aeioulnrst", k=self.random.randint(4, 8)))
            for _ in range(count)
        )

    def part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self.is_flat:
            return f"{inner_html}<hr>"
        if self.style == "elements" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if self.style == "bare"
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 7))
        ]
        return self.random.choice(
            [" | ".join(links), "<ul><li>" + "</li><li>".join(links) + "</li></ul>"]
        )

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a main content block and record its text. Longer blocks sometimes contain a link."""
        self.main_lines.append(text := self.words(min_words, max_words))
        if len(words := text.split()) > 8 and self.random.random() < 0.3:
            n_link_words = self.random.randint(1, len(words) // 3)
            text = f'<a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def advert(self) -> str:
        text = self.words(3, 14)
        return self.part(
            "div", "ad", self.random.choice([text, f'<a href="/">{text}</a>'])
        )

    def comments(self) -> str:
        comments = [
            f'<div><a href="/">{self.words(1, 2)}</a><p>{self.words(3, 50)}</p></div>'
            for _ in range(3)
        ]
        return self.part(
            "div", "comments", f"<h3>{self.words(1, 2)}</h3>" + "".join(comments)
        )

    def article(self) -> str:
        blocks = (
            [self.main(self.random.choice(["h1", "h1", "h2"]), 2, 12)]
            if self.random.random() < 0.75
            else []
        )
        if blocks and self.style != "bare" and self.random.random() < 0.4:
            blocks = [
                self.part(
                    "header", "entry-header", f"{blocks[0]}<p>{self.words(2, 8)}</p>"
                )
            ]
        paragraph_tag = self.random.choice(["p"] * 4 + ["div", "br"])
        for _ in range(self.random.choice([1, 1, 2, 4, 6, 9])):
            random_value = self.random.random()
            if random_value < 0.1:
                blocks.append(self.main("h2", 1, 6))
            elif random_value < 0.2:
                blocks.append(self.advert())
            blocks.append(self.main(paragraph_tag, 15, 90))
            if random_value > 0.9:
                blocks.append(
                    "<ul>" + "".join(self.main("li", 2, 15) for _ in range(3)) + "</ul>"
                )
            elif random_value > 0.6:
                short_block_tag = "br" if paragraph_tag == "br" else "p"
                blocks += [
                    self.main(short_block_tag, 1, 14)
                    for _ in range(self.random.randint(1, 3))
                ]
        boilerplate = [
            self.part("div", "share", self.links(1)),
            f"<div>{self.links(6)}</div>",
            self.comments(),
        ]
        return self.part(
            "article", "content", "".join(blocks + self.some(boilerplate, 0.25))
        )

    def some(self, sections: list[str], probability: float) -> list[str]:
        return [section for section in sections if self.random.random() < probability]

    def write(self) -> tuple[str, str]:
        if self.random.random() < 0.04:
            return self.main("br", 5, 90), self.main_lines[0]
        top_sections = [
            self.part("header", "header", f"<div>{self.words(1, 6)}</div>"),
            self.part(
                "div",
                "cookie-notice",
                f"{self.words(6, 35)} <button>{self.words(1, 1)}</button>",
            ),
            self.part("nav", "menu", self.links(2)),
            self.advert(),
        ]
        bottom_sections = [
            self.part(
                "aside", "sidebar", f"<h3>{self.words(1, 3)}</h3>{self.links(8)}"
            ),
            self.comments(),
            f"<form><p>{self.words(3, 25)}</p><input></form>",
            self.part("footer", "footer", f"{self.links(2)}<p>{self.words(3, 25)}</p>"),
        ]
        # When markup identifies the article, the surrounding boilerplate can be left unmarked.
        for _ in range(0 if self.style == "bare" else 2):
            unmarked_block = f"<div><p>{self.words(3, 70)}</p></div>"
            self.random.choice([top_sections, bottom_sections]).insert(
                self.random.randint(0, 4), unmarked_block
            )
        boilerplate_rate = self.random.choice([0, 0.3, 0.7, 0.7, 1])
        body = "".join(
            [
                *self.some(top_sections, boilerplate_rate),
                self.article(),
                *self.some(bottom_sections, boilerplate_rate),
            ]
        )
        return f"<html><body>{body}</body></html>", "\n".join(self.main_lines)


def generate_example_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages and their main text in ``LABELLED_PAGES_SCHEMA``. Deterministic for a given seed."""
    rng = Random(seed)
    return create_literal_df(
        spark,
        [_PageGenerator(rng).write() for _ in range(n_pages)],
        LABELLED_PAGES_SCHEMA,
    )
