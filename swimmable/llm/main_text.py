"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A linear classifier scores each block's log odds of being content, which sets the capacity of its
edge to the source or sink. Adjacent blocks and blocks with the same parent element are joined by
edges that penalize different labels. Maximum flow then finds the labelling with the lowest total
cost: a single link between two paragraphs is kept, while a list of links is dropped.
"""

from __future__ import annotations

import itertools
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import map_slices, sanitize_utf8
from swimmable.llm.html_blocks import HEADINGS, Block, Element, split_blocks
from swimmable.llm.min_cut import source_side
from swimmable.workspace import materialize

# Scale log odds to integer capacities so that flow arithmetic is exact.
_UNITS = 100
# The length feature saturates at this many non-link characters.
_FULL_LENGTH = 200
_CONTAINERS = ("article", "center", "div", "form", "main", "section", "td")
_BOXES = ("div", "ol", "section", "ul")


class Features(NamedTuple):
    """A block's classifier features, each in [0, 1]. Also used to hold the per-feature weights."""

    length: float
    ends_sentence: float
    link_share: float
    headline: float
    in_main_area: float
    in_landmark: float
    plainly_named: float
    vaguely_named: float
    in_section: float
    in_box: float
    in_closing_box: float


@dataclass(frozen=True)
class BlockWeights:
    """Coefficients of the content classifier, and weights for the two edge types.

    The default classifier was trained on pages in many synthetic layouts. For better accuracy on
    a particular kind of site, ``fit`` it to pages from that site.
    """

    bias: float = -4.33
    features: Features = Features(
        length=0.83,
        ends_sentence=0.55,
        link_share=-3.73,
        headline=3.27,
        in_main_area=6.64,
        in_landmark=-6.53,
        plainly_named=-6.32,
        vaguely_named=-0.51,
        in_section=0.54,
        in_box=-2.44,
        in_closing_box=-3.35,
    )
    adjacency: float = 0.5
    same_parent: float = 0.5

    @classmethod
    def fit(cls, examples: DataFrame) -> BlockWeights:
        """Train the classifier on pages' ``html`` and their ground-truth main ``text``."""

        def featurize_batch(pages: pa.Array) -> pa.Array:
            page_features = [
                _extract_block_features(page) for page in pages.to_pylist()
            ]
            rows = [
                [(block.text, features) for block, features in page]
                for page in page_features
            ]
            fields = {"line": pa.string(), "seen": pa.list_(pa.float64())}
            return pa.array(rows, pa.list_(pa.struct(fields)))

        schema = "array<struct<line: string, seen: array<double>>>"
        blocks = examples.select(
            F.split(sanitize_utf8("text"), "\n").alias("lines"),
            F.inline(map_slices(sanitize_utf8("html"), featurize_batch, schema)),
        )
        labelled = blocks.select(
            array_to_vector("seen").alias("features"),
            F.array_contains("lines", F.col("line")).cast("double").alias("label"),
        )
        if (
            len(
                (labelled := materialize(labelled)).select("label").distinct().collect()
            )
            < 2
        ):
            raise ValueError("the examples must have both content and boilerplate")
        model = LogisticRegression(regParam=1e-3).fit(labelled)
        return cls(model.intercept, Features(*model.coefficients.toArray().tolist()))

    def log_odds(self, feature_values: Features) -> float:
        return self.bias + sum(map(operator.mul, self.features, feature_values))


def main_text(html: Column | str, weights: BlockWeights = BlockWeights()) -> Column:
    """Extract each page's content blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. The result is
    empty for null or empty HTML and for pages with no content. Unclosed and unmatched tags are
    tolerated, and plain text is treated as a single block. Blocks whose two labels tie in cost are
    dropped. There is no limit on page length or nesting depth.

    Rows are processed independently: duplicate rows get the same result, other columns are
    ignored, and empty input gives empty output.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(page, weights) for page in pages.to_pylist()], pa.string()
        )

    return map_slices(sanitize_utf8(html), extract_batch, "string")


def extract(html: str, weights: BlockWeights = BlockWeights()) -> str:
    """Extract the main text of a single page."""
    block_features = _extract_block_features(html)
    blocks = [block for block, _ in block_features]
    terminal_capacities = [
        round(_UNITS * weights.log_odds(features)) for _, features in block_features
    ]
    is_content = source_side(terminal_capacities, _edges(blocks, weights))
    return "\n".join(block.text for block in itertools.compress(blocks, is_content))


def _extract_block_features(html: str) -> list[tuple[Block, Features]]:
    title, blocks, elements = split_blocks(html)
    find_boilerplate = _make_boilerplate_finder(blocks, elements)
    landmarks, strong_matches, weak_matches = map(
        find_boilerplate, ("landmark", "plainly_named", "vaguely_named")
    )
    boilerplate = landmarks | strong_matches | weak_matches
    candidates = [block for block in blocks if block.element not in boilerplate]
    main_area = _find_main_area(candidates, elements, _find_headline(candidates, title))
    sections = _find_sections(blocks)
    boxes = _find_boxed_elements(candidates, elements, main_area, sections)
    body = main_area - boxes - landmarks
    last_body_index = max(
        (i for i, b in enumerate(blocks) if b.element in body), default=len(blocks)
    )
    trailing_boxes = boxes & {block.element for block in blocks[last_body_index:]}

    def build_features(block: Block) -> Features:
        return Features(
            length=min(_non_link_length(block) / _FULL_LENGTH, 1.0),
            ends_sentence=float(block.text[-1] in ".!?…。！？"),
            link_share=block.link_share,
            headline=float(block.element.tag == "h1"),
            in_main_area=float(block.element in main_area),
            in_landmark=float(block.element in landmarks),
            plainly_named=float(block.element in strong_matches),
            vaguely_named=float(block.element in weak_matches),
            in_section=float(
                block.element in main_area and block.element.parent in sections
            ),
            in_box=float(block.element in boxes),
            in_closing_box=float(block.element in trailing_boxes),
        )

    return [(block, build_features(block)) for block in blocks]


def _edges(
    blocks: Sequence[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, int]]:
    last_child_index: dict[Element | None, int] = {}
    for index, (_, _, element) in enumerate(blocks):
        if index:
            distance = max(_tree_distance(blocks[index - 1].element, element) - 1, 1)
            yield index - 1, index, round(_UNITS * weights.adjacency / distance)
        if element.parent in last_child_index:
            yield last_child_index[element.parent], index, round(
                _UNITS * weights.same_parent
            )
        last_child_index[element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _make_boilerplate_finder(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Callable[[str], set]:
    """Return a function that finds the subtrees with a boilerplate flag, except article wrappers."""
    text_lengths = _subtree_totals(
        elements, ((block.element, _non_link_length(block)) for block in blocks)
    )
    titles = [element for element in elements if element.tag in ("h1", "main")]
    title_counts = _subtree_totals(elements, ((element, 1) for element in titles))
    article_title_counts = _subtree_totals(
        elements, ((element, element.in_article) for element in titles)
    )

    def wraps_article(element: Element) -> bool:
        if article_title_counts[elements[0]]:
            return article_title_counts[element] == article_title_counts[elements[0]]
        return (
            title_counts[element] > 0
            and text_lengths[element] > text_lengths[elements[0]] / 2
        )

    def find_boilerplate(flag: str) -> set[Element]:
        roots = {e for e in elements if getattr(e, flag) and not wraps_article(e)}
        return roots and _subtrees(elements, roots)

    return find_boilerplate


def _find_sections(blocks: Sequence[Block]) -> set[Element]:
    """Return the elements that directly contain a subheading and have no CSS class."""
    heading_parents = (
        b.element.parent for b in blocks if b.element.tag in HEADINGS - {"h1"}
    )
    return {element for element in heading_parents if not element.classes}


def _find_boxed_elements(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    main_area: set[Element],
    sections: set[Element],
) -> set[Element]:
    """Return subtrees of named containers whose (tag, class) has under half the main area's text."""
    text_lengths = _subtree_totals(
        elements,
        ((b.element, _non_link_length(b)) for b in blocks if b.element in main_area),
    )
    containers = (
        e
        for e in elements
        if e.parent in main_area and e.tag in _BOXES and e not in sections
    )
    named_containers = [
        e for e in containers if e.classes or (e.has_id and e.tag != "section")
    ]
    length_by_selector = Counter()
    for element in named_containers:
        length_by_selector[element.tag, element.classes] += text_lengths[element]
    box_roots = {
        e
        for e in named_containers
        if length_by_selector[e.tag, e.classes] < text_lengths[elements[0]] / 2
    }
    return box_roots and _subtrees(elements, box_roots)


def _find_headline(blocks: Sequence[Block], title: str) -> Element | None:
    """Pick the headline, preferring one in an article, then the longest title match, then the first."""

    def title_overlap(block: Block) -> int:
        return len(block.text) * (
            len(block.text) > len(title) / 2 and block.text in title
        )

    headings = (block for block in blocks if block.element.tag in HEADINGS)
    candidates = [
        b
        for b in headings
        if title_overlap(b) or (b.element.tag == "h1" and _non_link_length(b))
    ]
    best = max(
        candidates, key=lambda b: (b.element.in_article, title_overlap(b)), default=None
    )
    return best and best.element


def _find_main_area(
    blocks: Sequence[Block], elements: Sequence[Element], headline: Element | None
) -> set[Element]:
    """Return the subtrees of the likeliest article container and siblings with its tag and class."""
    body = [block for block in blocks if block.element.tag not in HEADINGS]
    text_lengths = _subtree_totals(
        elements, ((block.element, _non_link_length(block)) for block in body)
    )
    total_length = text_lengths[elements[0]]
    headline_ancestors = list(_ancestors(headline))
    articles = [element for element in elements if element.tag == "article"]
    containers = [element for element in elements if element.tag in _CONTAINERS]

    # In priority order: the headline's <article>, a large <article>, the headline's nearest
    # ancestor with enough of the text, and the innermost container with most of the text.
    main = next(
        itertools.chain(
            (e for e in headline_ancestors if e.tag == "article"),
            (
                e
                for e in sorted(articles, key=lambda e: -text_lengths[e])
                if text_lengths[e] > total_length / 3
            ),
            (
                e
                for e in headline_ancestors
                if e.tag == "main" or text_lengths[e] > total_length / 5
            ),
            (e for e in reversed(containers) if text_lengths[e] > total_length * 2 / 3),
            elements,
        )
    )
    sibling_key = (main.parent, main.tag, main.classes)
    roots = {
        e
        for e in elements
        if main.classes and (e.parent, e.tag, e.classes) == sibling_key
    }
    if headline and (headline.in_article or headline.parent is main.parent):
        roots.add(headline)
    return _subtrees(elements, {main, *roots})


def _non_link_length(block: Block) -> float:
    """Return the number of characters outside links."""
    return len(block.text) * (1 - block.link_share)


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element and (element := element.parent):
        yield element


def _subtree_totals(
    elements: Sequence[Element], amounts: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum ``amounts`` over each element and its descendants."""
    totals: Counter = Counter()
    for element, amount in amounts:
        totals[element] += amount
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _subtrees(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
