"""Main text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into text blocks. A decision tree classifies each block using the word count and
link density of the block and its two neighbours, plus four structural features, without which a one-line
paragraph and a one-line advert look the same. Python only flattens the page; Spark derives the neighbours'
features, applies the tree and concatenates the text, all within the page's row.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.batches import map_texts
from tallylake.llm.frames import text_or_empty
from tallylake.llm.markup import Element, parse_page
from tallylake.llm.page_examples import generate_labelled_pages
from tallylake.llm.trees import Tree, predict, read_tree
from tallylake.sources.scratch import materialize

# Tags, and tokens in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure header hgroup li ol p pre ul".split()
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BLOCKS_SCHEMA = (
    "blocks array<struct<text string, words int, link_density double, "
    "heading int, furniture int, article int, container_share double>>"
)


def fit_block_tree(
    labelled_pages: DataFrame, max_pages: int = 5_000, max_depth: int = 9
) -> Tree:
    """Fit the block classifier on at most `max_pages` rows of `html` and `main_text`, sampled by hash.

    A block is labelled as content if it matches a line of the main text.
    """
    pages = labelled_pages.select(
        text_or_empty("html").alias("text"),
        F.split(text_or_empty("main_text"), "\n").alias("wanted"),
    )
    pages = _with_blocks(pages.orderBy(F.xxhash64("text")).limit(max_pages))

    def build_example(block: Column, index: Column) -> Column:
        label = F.array_contains("wanted", block["text"]).cast("int")
        return F.struct(
            label.alias("label"),
            F.array(*_build_block_features(block, index)).alias("values"),
        )

    examples = materialize(pages.select(F.inline(F.transform("blocks", build_example))))
    if examples.isEmpty():
        raise ValueError("the labelled pages hold no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=5, maxBins=64, seed=0
    )
    return read_tree(
        classifier.fit(examples.withColumn("features", array_to_vector("values")))
    )


@lru_cache(maxsize=1)
def default_block_tree(spark: SparkSession) -> Tree:
    """Return the tree fitted on the built-in example pages, cached for the session."""
    return fit_block_tree(generate_labelled_pages(spark))


def extract_main_text(
    pages: DataFrame,
    tree: Tree,
    html_column: str = "html",
    carry: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return the `carry` columns and the main `text` of each row: its content blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space. Null,
    empty or boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis,
    and pages are never truncated. Rows are processed independently, so `carry` values may be null or
    duplicated and no tie-breaking is needed. Other columns are ignored.
    """
    parsed = _with_blocks(
        pages.select(
            F.struct(*carry).alias("carried"), text_or_empty(html_column).alias("text")
        )
    )
    content = F.filter(
        "blocks",
        lambda block, index: predict(
            tree, _build_block_features(block, index).__getitem__
        )
        == 1,
    )
    return parsed.select("carried.*", F.array_join(content["text"], "\n").alias("text"))


def _build_block_features(block: Column, index: Column) -> list[Column]:
    context_blocks = (block, F.get("blocks", index - 1), F.get("blocks", index + 1))
    shallow_features = [
        F.coalesce(b[name], F.lit(0))
        for b in context_blocks
        for name in ("words", "link_density")
    ]
    return [
        *shallow_features,
        *(
            block[name]
            for name in ("heading", "furniture", "article", "container_share")
        ),
    ]


def _with_blocks(pages: DataFrame) -> DataFrame:
    return map_texts(
        pages,
        lambda batch: [list(map(_describe_blocks, batch.to_pylist()))],
        _BLOCKS_SCHEMA,
    )


def _describe_blocks(html: str) -> list[tuple]:
    """Return each block's text, word count, link density and structural features.

    `article` is 1 inside the region that the page marks as its article, -1 outside it and 0 if none is
    marked. `container_share` is the fraction of the page's unlinked prose in the block's container.
    """
    page = parse_page(html)
    word_counts = [block.text.count(" ") + 1 for block in page.blocks]
    unlinked_counts = [
        max(0, word_count - block.link_words)
        for word_count, block in zip(word_counts, page.blocks, strict=True)
    ]
    element_word_counts: Counter[Element] = Counter()
    for block, unlinked_count in zip(page.blocks, unlinked_counts, strict=True):
        element_word_counts[block.element] += unlinked_count
    classifications = _classify_elements(page.elements, element_word_counts)

    prose_counts: Counter[Element] = Counter()
    max_article_score = 0
    for element, unlinked_count in element_word_counts.items():
        is_boilerplate, article_score, container = classifications[element]
        if unlinked_count and not is_boilerplate:
            prose_counts[container] += unlinked_count
            max_article_score = max(max_article_score, article_score)

    block_rows = []
    total = max(1, prose_counts.total())
    for block, word_count, unlinked_count in zip(
        page.blocks, word_counts, unlinked_counts, strict=True
    ):
        is_boilerplate, article_score, container = classifications[block.element]
        article = max_article_score and (
            1 if article_score == max_article_score else -1
        )
        is_heading = int(block.element.name in _HEADINGS)
        container_share = prose_counts[container] / total
        block_rows.append(
            (
                block.text,
                word_count,
                1 - unlinked_count / word_count,
                is_heading,
                int(is_boilerplate),
                article,
                container_share,
            )
        )
    return block_rows


def _classify_elements(
    elements: list[Element], element_word_counts: Counter[Element]
) -> dict[Element, tuple[bool, int, Element]]:
    """Map each element to its boilerplate flag, the strength of its article markup and its container.

    An element that contains the headline or the article and most of the words is a page wrapper rather
    than boilerplate, even if it is a form or is named `with-sidebar`.
    """
    subtree_counts = element_word_counts.copy()
    content_ancestors = set()
    first_article = next(
        (element for element in elements if element.name == "article"), None
    )
    for element in reversed(elements[1:]):
        subtree_counts[element.parent] += subtree_counts[element]
        if (
            element in content_ancestors
            or element is first_article
            or element.name in ("h1", "main")
        ):
            content_ancestors.update((element, element.parent))

    classifications = {elements[0]: (False, 0, elements[0])}
    for element in elements[1:]:
        is_boilerplate, article_score, container = classifications[element.parent]
        tokens = _get_name_tokens(element)
        boilerplate_hints = (tokens & _BOILERPLATE_NAMES) | (
            {element.name} & _BOILERPLATE_TAGS
        )
        is_article_header = (
            boilerplate_hints == {"header"}
            and article_score > 0
            and element in content_ancestors
        )
        is_wrapper = (
            element in content_ancestors
            and 2 * subtree_counts[element] > subtree_counts[elements[0]]
            and not boilerplate_hints & {"comment", "comments"}
        )
        is_boilerplate |= (
            bool(boilerplate_hints) and not is_article_header and not is_wrapper
        )
        article_score = max(
            article_score,
            2 * (element.name == "article"),
            int(element.name == "main" or bool(tokens & _ARTICLE_NAMES)),
        )
        classifications[element] = (
            is_boilerplate,
            article_score,
            container if element.name in _PROSE_TAGS else element,
        )
    return classifications


def _get_name_tokens(element: Element) -> set[str]:
    if not element.attributes or element.name in ("html", "body"):
        return set()
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return {token.lower() for token in _NAME_PART.findall(attribute_text)}
