"""A small synthetic dataset of labelled pages, for training the block classifier when no labelled data is available.

The text is filler because the classifier does not use the words themselves. Only the layout varies: which
sections a page has, how long they are, and whether they are marked by tags, by class names or not at all.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_labelled_pages(
    spark: SparkSession, count: int = 600, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `html` and the expected `main_text`, which has one block per line."""
    html, main_text = zip(
        *(_generate_page(Random(f"{seed}/{i}")) for i in range(count)), strict=True
    )
    return spark.createDataFrame(
        pa.table({"html": html, "main_text": main_text})
    ).coalesce(1)


def _generate_page(rng: Random) -> tuple[str, str]:
    markup_probability = rng.choice([1, 1, 0.7, 0])
    use_article_tag = rng.random() < 0.6
    main_lines: list[str] = []

    def make_filler(min_words: int, max_words: int) -> str:
        return " ".join(["filler"] * rng.randint(min_words, max_words))

    def make_links(max_words: int) -> str:
        anchors = [
            f'<a href="/">{make_filler(1, max_words)}</a>'
            for _ in range(rng.randint(1, 6))
        ]
        return (
            " | ".join(anchors)
            if rng.random() < 0.3
            else f"<ul><li>{'<li>'.join(anchors)}</ul>"
        )

    def make_boilerplate(
        probability: float,
        tag: str,
        css_class: str,
        content: str,
        use_markup: bool = False,
    ) -> str:
        if rng.random() >= probability:
            return ""
        use_markup = use_markup or rng.random() < markup_probability
        return (
            f'<{tag} class="{css_class}">{content}</{tag}>'
            if use_markup
            else f"<div>{content}</div>"
        )

    def add_main_block(tag: str, min_words: int, max_words: int) -> str:
        words = ["story"] * rng.randint(min_words, max_words)
        main_lines.append(" ".join(words))
        if rng.random() < 0.2 and (n_link_words := rng.randint(0, len(words) // 2)):
            words[:n_link_words] = [f'<a href="/">{" ".join(words[:n_link_words])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def make_section() -> str:
        kind = rng.choices(
            ["long", "short", "heading", "list", "quote"], [10, 4, 1, 1, 1]
        )[0]
        if kind == "list":
            return f"<ul>{''.join(add_main_block('li', 2, 14) for _ in range(rng.randint(2, 4)))}</ul>"
        if kind == "quote":
            return f"<blockquote>{add_main_block('p', 6, 40)}</blockquote>"
        heading = add_main_block("h2", 1, 8) if kind == "heading" else ""
        return heading + (
            add_main_block("p", 1, 14)
            if kind == "short"
            else add_main_block("p", 15, 160)
        )

    def maybe_wrap_in_div(content: str) -> str:
        return (
            f"<div>{content}</div>"
            if use_article_tag and rng.random() < 0.3
            else content
        )

    article = (
        maybe_wrap_in_div(add_main_block("h1", 1, 14)) if rng.random() < 0.9 else ""
    )
    for _ in range(rng.choice([1, 2, 3, 5, 8, 12])):
        article += maybe_wrap_in_div(make_section()) + make_boilerplate(
            0.06, "div", "advert", make_filler(2, 30), use_markup=True
        )
    article += make_boilerplate(0.3, "div", "share", make_links(2))
    comments = [
        f"<div><div>{make_filler(1, 4)}</div><p>{make_filler(3, 50)}</p></div>"
        for _ in range(rng.randint(1, 4))
    ]
    sidebar = make_boilerplate(
        0.5,
        "aside",
        "sidebar",
        f"<h3>{make_filler(1, 3)}</h3>{make_links(8)}<p>{make_filler(0, 30)}</p>",
    )
    content_parts = [
        f"<article>{article}</article>" if use_article_tag else f"<div>{article}</div>"
    ]
    content_parts.append(
        make_boilerplate(0.4, "section", "comments", "".join(comments))
    )
    content_parts.insert(rng.choice([0, 2]), sidebar)
    parts = [
        make_boilerplate(0.3, "div", "cookie-notice", f"<p>{make_filler(8, 35)}</p>"),
        make_boilerplate(
            0.6,
            "header",
            "masthead",
            rng.choice(["<h1>{}</h1>", "{}", "{}"]).format(make_filler(1, 6)),
        ),
        make_boilerplate(0.9, "nav", "menu", make_links(2)),
        make_boilerplate(0.5, "div", "ad", make_filler(1, 25)),
        *content_parts,
        make_boilerplate(
            0.3,
            "form",
            "newsletter",
            f"<p>{make_filler(3, 20)}</p><button>{make_filler(1, 2)}</button>",
        ),
        make_boilerplate(
            0.9,
            "footer",
            "footer",
            make_filler(2, 30) + rng.choice(["", make_links(3)]),
        ),
    ]
    return f"<html><body>{''.join(parts)}</body></html>", "\n".join(main_lines)
