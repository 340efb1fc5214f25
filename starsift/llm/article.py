"""Main content extraction: find a wrapper's article slots using markup and per-host statistics.

For each slot, a wrapper tracks whether its text varies across pages, its link density, and whether
it repeats. The article is the region that contains the title and most of the variable text.
"""

import math
from collections.abc import Iterator
from itertools import takewhile

from starsift.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    SUSPECT,
    Label,
)
from starsift.llm.wrappers import GROUP, PAGE, TEXT, VARIABLE_TEXT, Term, hash_text

# Template text must be identical on at least this many pages, and on most of the host's pages.
# The first or last text in a run is more likely to be content, so its threshold is higher.
_MIN_TEMPLATE_PAGES, _MIN_EDGE_PAGES = 3, 6
# Weights of constant text and of text in repeated records (e.g. comments) when scoring a region.
_CONSTANT_WEIGHT, _RECORD_WEIGHT = 0.01, 0.2
# Minimum weight share for an article region: on its own, with a title, or with semantic markup.
_DOMINANT_SHARE = 0.6
_TITLED_SHARE = 0.3
_DECLARED_SHARE = 0.2
# Link density above which a slot is a menu, and maximum byline weight relative to its comment.
_MENU_SHARE, _BYLINE_SHARE = 0.6, 0.2

_CONTAINER_TAGS = frozenset(
    "article body center div form main section table td tr".split()
)
_RECORD_TAGS = frozenset("article div li".split())
_PARAGRAPH = Label("p")


def _contains_tag(term: Term, tag: str) -> bool:
    return any(node.label.tag == tag for node in term.walk())


def _is_on_page(term: Term) -> bool:
    return any(node.blocks for node in term.walk())


def _is_constant(slot: Term) -> bool:
    """Check whether the slot's text is identical across distinct pages."""
    return (
        slot.usage.text_digest != VARIABLE_TEXT
        and slot.usage.page_digest == VARIABLE_TEXT
    )


def _titles(term: Term, *tags: str) -> list[Term]:
    """Return headings with the given tags, excluding constant ones such as the site name."""
    headings = (node for node in term.walk() if node.label.tag in tags)
    return [heading for heading in headings if not any(map(_is_constant, heading.body))]


def _is_record(term: Term) -> bool:
    """Check whether a term is a repeated record: multi-field, or an item in an optional list."""
    is_record_like = len(term.body) > 1 or (
        term.is_optional and term.label.tag in _RECORD_TAGS
    )
    return term.is_repeated and is_record_like and term.label != GROUP


def _content_weight(term: Term, record_weight: float = _RECORD_WEIGHT) -> float:
    """Return a term's weighted count of non-link characters across the host's pages."""
    if term.label == TEXT:
        n_chars = max(0, term.usage.n_chars - term.usage.n_link_chars)
        return n_chars * (_CONSTANT_WEIGHT if _is_constant(term) else 1)
    total = sum(_content_weight(child, record_weight) for child in term.body)
    return total * (record_weight if _is_record(term) else 1)


def _contains_article(term: Term, min_weight: float) -> bool:
    """Check whether a term has article markup, or has a title and reaches `min_weight`."""
    if _contains_tag(term, "main") or (
        _contains_tag(term, "h1") and _contains_tag(term, "p")
    ):
        return True
    return bool(_titles(term, "h1", "h2")) and _content_weight(term) >= min_weight


def _remove_boilerplate(
    term: Term, min_weight: float, ancestor_roles: frozenset[str] = frozenset()
) -> Term:
    role, body = term.label.role, term.body
    if role == HEADER:
        headings = (node for node in term.walk() if node.label.tag in HEADINGS)
        body = headings if ancestor_roles & {ARTICLE, MAIN} else ()
    elif role == SUSPECT or (role == ARTICLE and ARTICLE in ancestor_roles):
        body = body if _contains_article(term, min_weight) else ()
    elif role == FURNITURE:
        body = ()
    ancestor_roles |= {role}
    return term._replace(
        body=tuple(
            _remove_boilerplate(child, min_weight, ancestor_roles) for child in body
        )
    )


def _extract_content(page: Term) -> Term:
    """Remove boilerplate from the page.

    If no title remains, retry less strictly: a form or similar element may wrap the whole page.
    """
    content = _remove_boilerplate(page, math.inf)
    if _titles(content, "h1", "h2"):
        return content
    return _remove_boilerplate(page, _DOMINANT_SHARE * _content_weight(page))


def _find_by_role(page: Term, role: str) -> list[Term]:
    """Find elements with `role` that have a title, falling back to those with enough weight.

    If the title is elsewhere on the page, repeated elements are skipped as teasers or comments.
    """
    matches = [
        term for term in page.walk() if term.label.role == role and _is_on_page(term)
    ]
    if titled := [term for term in matches if _contains_tag(term, "h1")]:
        return titled
    candidates = (
        term for term in matches if not (term.is_repeated and _titles(page, "h1"))
    )
    return [
        term
        for term in candidates
        if _content_weight(term) >= _DECLARED_SHARE * _content_weight(page)
    ]


def _find_inner_container(region: Term) -> Term | None:
    """Return the child container with the article, or None if `region` is already the innermost."""
    children = list(filter(_is_on_page, region.body))
    total = sum(map(_content_weight, children))
    prose_weight = sum(
        _content_weight(term) for term in children if term.label.tag in ("p", GROUP.tag)
    )
    containers = [term for term in children if term.label.tag in _CONTAINER_TAGS]
    titled = (
        t
        for t in containers
        if _titles(t, "h1") and _content_weight(t, 1) >= _TITLED_SHARE * total
    )
    dominant = (t for t in containers if _content_weight(t) >= _DOMINANT_SHARE * total)
    return next(
        titled,
        None if prose_weight > _CONSTANT_WEIGHT * total else next(dominant, None),
    )


def _find_article_regions(page: Term) -> list[Term]:
    """Return elements marked up as the article, else the innermost dominant region and titles."""
    if articles := _find_by_role(page, ARTICLE):
        return articles
    region = next(iter(_find_by_role(page, MAIN)), page)
    titles = _titles(page, "h1")
    while child := _find_inner_container(region):
        preceding = takewhile(lambda term: term is not child, region.body)
        titles += [
            term for term in preceding if term.label.tag == "h2" and _titles(term, "h2")
        ]
        region = child
    return [region, *titles]


def _is_comment(term: Term) -> bool:
    """Check whether a term is a repeated article, or a repeated record led by a short byline."""
    if not (term.is_repeated and term.label.tag in _RECORD_TAGS):
        return False
    if term.label.role == ARTICLE or len(term.body) < 2:
        return term.label.role == ARTICLE
    byline, *rest = term.body
    # A list item that starts with plain text is an outline entry, not a comment.
    is_outline = term.label.tag == "li" and byline.label in (TEXT, _PARAGRAPH)
    if is_outline or byline.is_repeated or byline.label.tag in ("h1", "h2", "h3"):
        return False
    return _content_weight(byline) < _BYLINE_SHARE * sum(map(_content_weight, rest))


def _is_comment_section(term: Term) -> bool:
    """Check whether a term consists only of comments, ignoring headings and constant text."""
    if _is_comment(term):
        return True
    children = (child for child in term.body if child.label.tag not in HEADINGS)
    variable_terms = [
        child
        for child in children
        if any(slot.label == TEXT and not _is_constant(slot) for slot in child.walk())
    ]
    return (
        term.label != GROUP
        and bool(variable_terms)
        and all(map(_is_comment_section, variable_terms))
    )


def _slots(
    term: Term, parent_label: Label = PAGE, follows_prose: bool = False
) -> Iterator[tuple[Label, Term]]:
    """Yield (parent label, text slot) pairs, skipping comment sections after the body text."""
    if term.label == TEXT:
        yield parent_label, term
    for child in term.body:
        if not (follows_prose and _is_comment_section(child)):
            yield from _slots(
                child,
                parent_label if term.label == GROUP else term.label,
                follows_prose,
            )
        follows_prose = (
            follows_prose or child.label == TEXT or _contains_tag(child, "p")
        )


def _get_template_hashes(regions: list[Term], n_host_pages: int) -> set[int]:
    """Return the hashes of texts in the article regions that belong to the host's template."""
    terms = [term for region in regions for term in region.walk()]
    n_constant_chars = sum(term.usage.n_chars for term in terms if _is_constant(term))
    # If most of the article is constant, the pages are duplicates and all of it is content.
    if 2 * n_constant_chars >= sum(term.usage.n_chars for term in terms):
        return set()
    digests = set()
    for usage in (term.usage for term in terms):
        if usage.page_digest == VARIABLE_TEXT and 2 * usage.n_pages > n_host_pages:
            if usage.n_pages >= _MIN_TEMPLATE_PAGES:
                digests.add(usage.text_digest)
            if usage.n_pages >= _MIN_EDGE_PAGES:
                digests |= {usage.first_digest, usage.last_digest}
    return digests


def find_article_blocks(aligned_page: Term, texts: list[str]) -> list[int]:
    """Return the sorted indices of the article's `texts` for a page aligned with its wrapper."""
    regions = _find_article_regions(_extract_content(aligned_page))
    template_hashes = _get_template_hashes(regions, aligned_page.usage.n_pages)
    blocks = set()
    for parent_label, slot in (slot for region in regions for slot in _slots(region)):
        if parent_label.tag in HEADINGS:
            blocks.update(slot.blocks)
        elif (
            parent_label == _PARAGRAPH
            or slot.usage.n_link_chars <= _MENU_SHARE * slot.usage.n_chars
        ):
            blocks.update(
                block
                for block in slot.blocks
                if hash_text(texts[block]) not in template_hashes
            )
    return sorted(blocks)
