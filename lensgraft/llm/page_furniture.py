"""Boilerplate removal: exclude navigation, ads, comments and the like from the main text, even if they contain prose."""

from __future__ import annotations

from collections import defaultdict

from lensgraft.llm.page_outline import HEADING_TAGS, Container, Outline, TextBlock

# Tags and class, id and role tokens that commonly mark boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr masthead menu"
    " menubar modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related"
    " replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " topnav trending widget widgets".split()
)
# The tag and name tokens that commonly mark an article.
ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Unmarked comments are detected by structure: at least MIN_POSTS sibling containers with the same tag and names, each
# starting with a byline of at most BYLINE_CHARS characters.
MIN_POSTS, BYLINE_CHARS = 2, 60


def remove_boilerplate(page: Outline) -> Outline:
    """Return the page without the blocks in marked boilerplate and comment threads.

    If that leaves neither a title nor prose, names on the ancestors of the article's headline are assumed to describe
    layout or topic instead, as in ``has-sidebar`` or ``category-social``.
    """
    body = page.without(page.tagged(*BOILERPLATE_TAGS))
    candidates = _find_boilerplate_candidates(page)
    cleaned = body.without(candidates)
    if not any(map(_is_prose, cleaned.blocks)) and not cleaned.titles()[0]:
        cleaned = body.without(candidates - _find_headline_ancestors(body))
    return cleaned.without(_find_comment_threads(cleaned))


def _is_prose(block: TextBlock) -> bool:
    return len(block.text) - block.n_link_chars > BYLINE_CHARS


def _find_boilerplate_candidates(page: Outline) -> set[int]:
    """Find forms, nested articles, site headers and containers with boilerplate names.

    Containers that wrap ``<main>``, or the title and most of the text, are exempt unless they are a ``<header>``.
    """
    n_chars = page.totals(lambda block: len(block.text) - block.n_link_chars)
    in_main, in_article = (page.inside(page.tagged(tag)) for tag in ("main", "article"))
    n_main_blocks = page.totals(lambda block: in_main[block.container])
    n_titles = page.titles()
    headers = _find_site_headers(page)

    def is_candidate(index: int, container: Container) -> bool:
        is_nested = container.tag == "article" and in_article[container.parent]
        is_marked = (
            container.tag == "form"
            or is_nested
            or index in headers
            or container.names & BOILERPLATE_NAMES
        )
        wraps_page = (
            n_main_blocks[index]
            and not in_main[index]
            or n_titles[index]
            and 2 * n_chars[index] > n_chars[0]
        )
        return is_marked and (container.tag == "header" or not wraps_page)

    return {
        index
        for index, container in enumerate(page.tree)
        if is_candidate(index, container)
    }


def _find_site_headers(page: Outline) -> set[int]:
    """Find headers that are outside any article or ``<main>`` and do not share a non-root parent with prose."""
    articles = {
        index
        for index, container in enumerate(page.tree)
        if container.is_called(ARTICLE_NAMES)
    }
    in_content = page.inside(articles | page.tagged("main"))
    prose_containers = {
        page.holder(block) for block in page.blocks if _is_prose(block)
    } - {0}
    headers = (
        index
        for index, container in enumerate(page.tree)
        if container.is_called({"header"})
    )
    return {
        index
        for index in headers
        if not in_content[index] and page.tree[index].parent not in prose_containers
    }


def _find_headline_ancestors(page: Outline) -> set[int]:
    """Find the containers enclosing the first article headline. In articles with boilerplate names, only h1 counts."""
    articles = {
        index
        for index, container in enumerate(page.tree)
        if container.is_called(ARTICLE_NAMES)
    }
    content_articles = {
        index for index in articles if not page.tree[index].names & BOILERPLATE_NAMES
    }
    eligible_by_tag = {"h1": page.inside(articles), "h2": page.inside(content_articles)}
    for block in page.blocks:
        tag = page.tree[block.container].tag
        if tag in eligible_by_tag and eligible_by_tag[tag][block.container]:
            return set(page.lineage(block.container))
    return set()


def _find_comment_threads(page: Outline) -> set[int]:
    """Find groups of sibling posts that follow a prose section, along with wrappers that contain no other prose."""
    n_prose = page.totals(lambda block: len(block.text) > BYLINE_CHARS)
    n_blocks = page.totals(lambda block: 1)
    last_prose = {
        page.holder(block): position
        for position, block in enumerate(page.blocks)
        if _is_prose(block)
    }
    sibling_groups = defaultdict(list)
    visited = {0}
    prose_end = None
    for position, block in enumerate(page.blocks):
        index = block.container
        is_label = len(block.text) <= BYLINE_CHARS and block.text[-1] not in ".!?"
        is_byline = (
            prose_end is not None
            and prose_end < position
            and is_label
            and page.tree[index].tag not in HEADING_TAGS
        )
        while index not in visited:
            container = page.tree[index]
            if (
                is_byline
                and container.tag in ("div", "li", "article")
                and n_blocks[index] > 1
            ):
                sibling_groups[container].append(index)
            visited.add(index)
            index = container.parent
        if _is_prose(block):
            # Prose directly under the root could be anything, so don't assume that it continues later in the page.
            enclosing_index = page.holder(block)
            prose_end = max(
                prose_end or 0,
                last_prose[enclosing_index] if enclosing_index else position,
            )

    comment_containers = set()
    for container, posts in sibling_groups.items():
        if len(posts) >= MIN_POSTS:
            comment_containers.update(posts)
            wrapper = container.parent
            n_thread_prose = sum(n_prose[post] for post in posts)
            while n_prose[wrapper] == n_thread_prose:
                comment_containers.add(wrapper)
                wrapper = page.tree[wrapper].parent
    return comment_containers
