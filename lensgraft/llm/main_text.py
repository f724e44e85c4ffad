"""Main text extraction from web pages by scoring DOM nodes.

Boilerplate and comments are removed first. Each remaining block is scored by its length and comma count, and the score
is propagated to its ancestors with weights that decay with distance. A container's score is discounted by its link
density. The highest-scoring container is kept, along with siblings that appear to continue its text. If a page has an
article containing its title, or a main element, only containers within that element are candidates.

A null page, or one without main text, yields an empty string. Malformed markup is parsed on a best-effort basis, with
no limit on page length or depth. Ties go to the first container. Rows are processed independently and without a
shuffle, so duplicates are preserved. Empty input returns no rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lensgraft.llm.documents import TEXT_BYTES_PER_TASK
from lensgraft.llm.page_furniture import remove_boilerplate
from lensgraft.llm.page_outline import HEADING_TAGS, PARAGRAPH_TAGS, Outline, TextBlock
from lensgraft.operators.sizing import spread

# Tag names and class, id and role tokens that commonly mark a page's main content.
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}

# Weights for propagating a block's score to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
# Score multiplier, applied once if a container is marked as content and once if it contains the page title.
CONTENT_BONUS = 1.5
# A sibling is kept if it reaches both this fraction of the best score and this absolute score.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 8
# Text with a higher link density is treated as a navigation menu.
MAX_LINK_DENSITY = 0.5
# Minimum lengths for a block to get its full score, and for a sibling paragraph of the best container to be kept.
SENTENCE_CHARS, PARAGRAPH_CHARS = 25, 80


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the main text: one whitespace-normalized block per line, in page order."""

    @arrow_udf("string")
    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text((html.as_py() or b"").decode(errors="replace"))
                for html in documents
            ],
            pa.string(),
        )

    return spread(pages, TEXT_BYTES_PER_TASK).withColumn(
        text_col, extract_batch(col(html_col).cast("binary"))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = remove_boilerplate(Outline.of(html))
    n_chars = page.totals(lambda block: len(block.text))
    n_link_chars = page.totals(lambda block: block.n_link_chars)
    link_density = [
        link_chars / max(chars, 1) for link_chars, chars in zip(n_link_chars, n_chars)
    ]
    node_stats = zip(_score_containers(page), link_density, _get_candidate_mask(page))
    scores = [
        score * (1 - density) if is_candidate else 0.0
        for score, density, is_candidate in node_stats
    ]

    best_id = _find_article_root(page, scores.index(max(scores)), n_chars)
    content_mask = page.inside(
        {best_id, *_find_related_siblings(page, best_id, scores, n_chars, link_density)}
    )
    container_ids = page.tagged("div", "ol", "section", "ul") - {best_id}
    menu_ids = {
        node_id
        for node_id in container_ids
        if content_mask[node_id] and link_density[node_id] > MAX_LINK_DENSITY
    }
    return "\n".join(
        block.text
        for block in page.without(menu_ids).blocks
        if content_mask[block.container]
    )


def _get_candidate_mask(page: Outline) -> list[bool]:
    n_blocks = page.totals(lambda block: 1)
    n_titles = page.titles()
    article_ids = {
        node_id
        for node_id in page.tagged("article")
        if 0 < n_titles[node_id] < n_blocks[node_id]
    }
    return page.inside(
        article_ids
        or {node_id for node_id in page.tagged("main") if n_blocks[node_id]}
        or {0}
    )


def _score_block(block: TextBlock) -> float:
    n_commas = sum(map(block.text.count, ",，、،"))
    return (1 + n_commas + min(len(block.text) / 100, 3)) * min(
        len(block.text) / SENTENCE_CHARS, 1
    )


def _score_containers(page: Outline) -> list[float]:
    scores = [0.0] * len(page.tree)
    for block in page.blocks:
        block_score = _score_block(block)
        for weight, node_id in zip(ANCESTOR_WEIGHTS, page.lineage(page.holder(block))):
            scores[node_id] += weight * block_score
    bonus_counts = (
        node.is_called(CONTENT_NAMES) + bool(n_titles)
        for node, n_titles in zip(page.tree, page.titles())
    )
    return [
        score * CONTENT_BONUS**n_bonuses
        for score, n_bonuses in zip(scores, bonus_counts)
    ]


def _find_article_root(page: Outline, best_id: int, n_chars: list[int]) -> int:
    """Return the article element enclosing the best container, or else its outermost wrapper that adds no text."""
    tree = page.tree
    for node_id in page.lineage(best_id):
        if tree[node_id].tag == "article":
            return node_id
    while (
        best_id
        and tree[best_id].tag != "main"
        and n_chars[tree[best_id].parent] == n_chars[best_id]
    ):
        best_id = tree[best_id].parent
    return best_id


def _find_related_siblings(
    page: Outline,
    best_id: int,
    scores: list[float],
    n_chars: list[int],
    link_density: list[float],
) -> set[int]:
    """Find siblings continuing the best container's text, except before its title or if it is an article or main."""
    best_node = page.tree[best_id]
    n_titles = page.titles()
    min_score = max(SIBLING_SHARE * max(scores), SIBLING_POINTS)
    if best_id == 0 or best_node.tag in ("article", "main"):
        return set()

    def is_related(node_id: int) -> bool:
        node = page.tree[node_id]
        if node.tag in PARAGRAPH_TAGS:
            return (
                node.tag in HEADING_TAGS
                or n_chars[node_id] >= PARAGRAPH_CHARS
                and link_density[node_id] < MAX_LINK_DENSITY
            )
        has_same_markup = node == best_node and (node.tag == "section" or node.names)
        return (
            has_same_markup
            or scores[node_id] >= min_score
            or n_titles[node_id]
            and not n_titles[best_id]
        )

    candidate_ids = range(best_id if n_titles[best_id] else 1, len(page.tree))
    return {
        node_id
        for node_id in candidate_ids
        if page.tree[node_id].parent == best_node.parent and is_related(node_id)
    }
