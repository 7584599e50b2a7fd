"""Main-text extraction using tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

Blocks with the same root-to-leaf tag path have the same role on a page, and article paths concentrate a lot of
text and punctuation in few elements. Both are aggregated per path, and their ratios are combined into one score.
Scores are then smoothed over the path tree, and paths above a threshold are classified as content. This keeps a
short paragraph with its longer siblings, and a subheading or list with the surrounding paragraphs.
"""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from ringmeter.llm.batches import make_text_udf
from ringmeter.llm.frames import text_or_empty
from ringmeter.llm.pages.blocks import HEADINGS, Block, Element, parse_blocks

_PUNCTUATION = ".,;:!?。，、！？"
# Damping factors for propagating a score up to the parent path and down into a child region.
_UPWARD, _INTO_REGION = 0.1, 0.4
# Headlines often sit just outside the article body, so they only need this fraction of the threshold.
_HEADLINE_THRESHOLD = 0.15
# Weights for text in a main or article element or next to the headline, and in the article containing the headline.
_IN_LANDMARK, _IN_LEAD_ARTICLE = 4, 64
_MAX_LINK_DENSITY = 0.6


@dataclass(eq=False, slots=True)
class _Path:
    """A node in the tag-path tree, with aggregate statistics for the blocks that have this path."""

    parent: "_Path | None"
    tag: str
    is_region: bool = False
    is_furniture: bool = False
    weight: int = 1
    article: "_Path | None" = None
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    punctuation: int = 0
    elements: set[Element] = field(default_factory=set)
    holders: set[Element] = field(default_factory=set)
    score: float = 0.0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.characters += len(block.text)
        self.linked += 0 if self.tag == "h1" else block.linked
        self.punctuation += sum(map(block.text.count, _PUNCTUATION))
        self.elements.add(block.element)
        self.holders.add(block.element.parent)

    def may_be_content(self) -> bool:
        return (
            self.blocks > 0
            and not self.is_furniture
            and self.linked <= _MAX_LINK_DENSITY * self.characters
        )

    def fused_ratio(self) -> float:
        """Return the geometric mean of text and punctuation, normalised by parent and block counts (weighted 3:1)."""
        geometric_mean = (
            (self.characters - self.linked) * (self.punctuation + 1)
        ) ** 0.5
        return (
            self.weight
            * geometric_mean
            / (len(self.holders) ** 0.75 * self.blocks**0.25)
        )


def _is_boilerplate(element: Element, root: Element) -> bool:
    """Return whether an element is a link list, or is flagged as boilerplate and does not wrap the content."""
    if (
        element.tag in ("ul", "ol")
        and element.linked > _MAX_LINK_DENSITY * element.characters
    ):
        return True
    is_page_wrapper = (
        element.tag in ("div", "form") and 2 * element.characters > root.characters
    )
    wraps_content = element.has_main or (
        element.has_headline and (is_page_wrapper or element.tag == "article")
    )
    return element.is_furniture and not wraps_content


def _is_region(element: Element, parent: _Path) -> bool:
    """Return whether an element is a layout region, as opposed to text structure or a single-paragraph wrapper."""
    if element.tag in ("div", "main"):
        return element.blocks > 1 or bool(element.label) or parent.parent is None
    if element.tag == "section":
        return parent.weight < _IN_LANDMARK
    return element.tag == "article" or (element.tag == "td" and element.blocks > 1)


def _create_path(
    element: Element, parent: _Path, is_region: bool, is_boilerplate: bool
) -> _Path:
    path = _Path(
        parent, element.tag, is_region, is_boilerplate, parent.weight, parent.article
    )
    if element.tag == "article":
        path.weight, path.article = (
            _IN_LEAD_ARTICLE if element.has_headline else _IN_LANDMARK
        ), path
    elif is_region and (element.tag == "main" or element.has_headline):
        path.weight = max(parent.weight, _IN_LANDMARK)
    return path


def _build_tag_paths(elements: list[Element]) -> dict[Element, _Path]:
    """Map each element with text to its path, parents first. A segment is a tag plus, for regions, the class or id."""
    root = elements[0]
    paths = {root: _Path(None, root.tag)}
    path_by_key = {}
    for element in (node for node in elements[1:] if node.blocks):
        parent = paths[element.parent]
        is_region = _is_region(element, parent)
        is_boilerplate = parent.is_furniture or _is_boilerplate(element, root)
        # Unlabelled regions can only be distinguished by position.
        path_key = (
            parent,
            element.tag,
            is_boilerplate,
            (element.label or element) if is_region else None,
        )
        if path_key not in path_by_key:
            path_by_key[path_key] = _create_path(
                element, parent, is_region, is_boilerplate
            )
        paths[element] = path_by_key[path_key]
    return paths


def _smooth_scores(paths: list[_Path]) -> None:
    """Propagate the maximum score to each path, undamped within a region and damped across region boundaries."""
    for path in reversed(paths):
        if path.may_be_content():
            path.score = max(path.score, path.fused_ratio())
        if path.parent:
            # Treat repeated sibling regions that directly contain text as paragraphs.
            is_repeated = len(path.elements) > len(path.holders)
            is_region_boundary = (
                path.is_region and path.article in (None, path) and not is_repeated
            )
            path.parent.score = max(
                path.parent.score, path.score * (_UPWARD if is_region_boundary else 1)
            )
    for path in paths[1:]:
        inherited_score = path.parent.score
        if path.is_region:
            inherited_score = min(
                inherited_score, path.score + _INTO_REGION * inherited_score
            )
        path.score = max(path.score, inherited_score)


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the text blocks, one per line, whose paths score at least ``threshold`` times the highest score."""
    elements, blocks = parse_blocks(html)
    path_by_element = _build_tag_paths(elements)
    for block in blocks:
        path_by_element[block.element].add(block)
    paths = list(dict.fromkeys(path_by_element.values()))
    _smooth_scores(paths)

    min_score = threshold * max(path.score for path in paths)

    def is_content(path: _Path) -> bool:
        is_headline = path.tag == "h1" or (
            path.tag in HEADINGS and path.article and path.article.score >= min_score
        )
        return path.may_be_content() and path.score >= min_score * (
            _HEADLINE_THRESHOLD if is_headline else 1
        )

    content_paths = set(filter(is_content, paths))
    return "\n".join(
        block.text
        for block in blocks
        if path_by_element[block.element] in content_paths
    )


def with_main_text(
    pages: DataFrame, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add the main ``text`` extracted from each full page and its length ``n_chars``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character
    references are decoded. Null, empty and boilerplate-only pages produce an empty string. There is no limit
    on page length or nesting depth, and duplicate rows are preserved.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, threshold) for html in documents.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(text_or_empty(html_column))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
