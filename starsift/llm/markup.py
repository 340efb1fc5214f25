"""Tokenize HTML, even if malformed, into a balanced stream of block tags and text."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Roles inferred from an element's own markup. FURNITURE is boilerplate; SUSPECT is treated as
# boilerplate unless it wraps the article.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags and ARIA roles whose text is never part of an article.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video "
    "alert alertdialog banner complementary contentinfo menubar navigation search".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure form header hgroup hr li main ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keywords in a class or id that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright foot footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements beyond this depth still separate blocks, but are flattened.
_MAX_DEPTH = 60

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Label(NamedTuple):
    """The key on which elements are aligned: tag, first stable class or id, and role."""

    tag: str
    name: str = ""
    role: str = ""


class Block(NamedTuple):
    """The decoded text between two block tags, with an approximate count of link characters."""

    text: str
    n_link_chars: int


def _parse_label(tag: str, raw_attrs: str) -> Label:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
    names = [name for name in names.split() if not _MODIFIER_PREFIX_PATTERN.match(name)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    tag_and_role = {tag, attributes.get("role", "").lower()}
    style = attributes.get("style", "").replace(" ", "").lower()
    if tag in ("html", "body"):
        return Label(tag)
    if (
        tag_and_role & _BOILERPLATE_TAGS_AND_ROLES
        or "hidden" in attributes
        or "display:none" in style
    ):
        role = FURNITURE
    elif MAIN in tag_and_role:
        role = MAIN
    elif tag == "form" or words & _BOILERPLATE_KEYWORDS:
        role = SUSPECT
    elif tag == HEADER or (HEADER in words and tag not in HEADINGS):
        role = HEADER
    else:
        role = ARTICLE if ARTICLE in tag_and_role else ""
    return Label(
        tag, next((name for name in names if not re.search(r"\d", name)), ""), role
    )


_BARE_LABELS = {
    tag: _parse_label(tag, "") for tag in _BLOCK_TAGS | _BOILERPLATE_TAGS_AND_ROLES
}


def tokenize(page: str) -> Iterator[Label | Block | None]:
    """Yield a `Label` at each element start, None at each end, and a `Block` for non-empty text.

    Inline tags are stripped, `<br>` becomes a space, and comments, scripts and styles are skipped.
    """
    parts = _MARKUP_PATTERN.split(page)
    open_tags: list[str] = []
    text_buffer: list[str] = []
    n_link_chars, in_link = 0, False
    # Append a sentinel end tag, which matches no open element, to flush the last block.
    for text, slash, tag, raw_attrs in zip(
        parts[::5], [*parts[2::5], "/"], [*parts[3::5], "hr"], [*parts[4::5], ""]
    ):
        if text:
            text_buffer.append(html.unescape(text))
            n_link_chars += in_link * len(text_buffer[-1].strip())
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not slash and "href" in raw_attrs.lower()
            continue
        if tag == "br":
            text_buffer.append(" ")
        label = None
        # In preformatted text, a class such as "comment" is only syntax highlighting.
        if (
            not slash
            and tag not in _VOID_TAGS
            and not (tag == "span" and "pre" in open_tags)
        ):
            label = (
                _BARE_LABELS[tag]
                if not raw_attrs and tag in _BARE_LABELS
                else _parse_label(tag, raw_attrs)
            )
        if not (
            tag in _BLOCK_TAGS
            or tag in open_tags
            or label
            and label.role
            and raw_attrs[-1:] != "/"
        ):
            continue

        if words := "".join(text_buffer).split():
            yield Block(" ".join(words), n_link_chars)
        text_buffer, n_link_chars = [], 0
        if slash:
            n_closed = open_tags[::-1].index(tag) + 1 if tag in open_tags else 0
            del open_tags[len(open_tags) - n_closed :]
            yield from [None] * n_closed
            continue
        while open_tags and open_tags[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            open_tags.pop()
            yield None
        if label and len(open_tags) < _MAX_DEPTH + 4 * bool(label.role):
            open_tags.append(tag)
            yield label
    yield from [None] * len(open_tags)
