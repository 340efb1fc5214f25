"""Union-free regular expressions over block tags, inferred by alignment (Crescenzi et al., 2001).

Each page is parsed into an expression that matches it. Aligning two expressions produces one that
matches everything either input does. Mismatched texts become variable fields. Unmatched terms are
treated as repeats if they are similar to adjacent terms, and as optional otherwise.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from xxhash import xxh64_intdigest

from starsift.llm.markup import Block, Label

TEXT, GROUP, PAGE = Label("#text"), Label("#group"), Label("#page")
VARIABLE_TEXT = 0

_MAX_GROUP_LENGTH = 4
# Layout regions and constant texts score higher in an alignment than the prose blocks between them.
_ANCHOR_GAIN = 2
# Without a class, a short run of these tags is as likely to be layout regions as a list.
_LAYOUT_TAGS = frozenset("center div section table td tr".split())
_MAX_REGIONS = 12
# Larger inputs fall back to greedy alignment, which is valid but may mark more terms optional.
_MAX_ALIGNMENT_CELLS = 50_000


class Usage(NamedTuple):
    """Content statistics for a term: counts, and digests of content that is constant across pages.

    The digests cover each text in the term, the whole page, and the term's first and last text on
    a page.
    """

    n_pages: int = 1
    n_chars: int = 0
    n_link_chars: int = 0
    text_digest: int = VARIABLE_TEXT
    page_digest: int = VARIABLE_TEXT
    first_digest: int = VARIABLE_TEXT
    last_digest: int = VARIABLE_TEXT

    def plus(self, other: "Usage", same_pages: bool) -> "Usage":
        """Merge with statistics from other pages, or from later repeats if `same_pages` is set."""
        digests = [a if a == b else VARIABLE_TEXT for a, b in zip(self[3:], other[3:])]
        if same_pages and self.n_pages == other.n_pages:
            digests[2:] = self.first_digest, other.last_digest
        return Usage(
            (
                max(self.n_pages, other.n_pages)
                if same_pages
                else self.n_pages + other.n_pages
            ),
            self.n_chars + other.n_chars,
            self.n_link_chars + other.n_link_chars,
            *digests,
        )


class Term(NamedTuple):
    """An expression node: a text, element or group. `blocks` indexes the current page's blocks."""

    label: Label
    body: tuple["Term", ...] = ()
    is_optional: bool = False
    is_repeated: bool = False
    usage: Usage = Usage()
    blocks: tuple[int, ...] = ()

    def __str__(self) -> str:
        name = (
            ".".join(filter(None, dict.fromkeys(self.label)))
            if self.label != GROUP
            else ""
        )
        body = f"({' '.join(map(str, self.body))})" if self.label != TEXT else ""
        return (
            name + body + ("", "?", "+", "*")[self.is_optional + 2 * self.is_repeated]
        )

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.body


def hash_text(text: str) -> int:
    """Return a hash of the text that fits a signed 64-bit column."""
    return xxh64_intdigest(text.encode()) >> 1


def build_page_expression(
    tokens: Iterable[Label | Block | None],
) -> tuple[Term, list[str]]:
    """Return a page's expression, with unambiguous lists collapsed, and its block texts."""
    tokens = list(tokens)
    texts = [token.text for token in tokens if isinstance(token, Block)]
    page_digest = hash_text(" ".join(texts))
    n_blocks = 0
    open_terms: list[tuple[Label, list[Term]]] = [(PAGE, [])]
    for token in tokens:
        if isinstance(token, Label):
            open_terms.append((token, []))
        elif isinstance(token, Block):
            digest = hash_text(token.text)
            char_counts = len(token.text), token.n_link_chars
            usage = Usage(1, *char_counts, digest, page_digest, digest, digest)
            open_terms[-1][1].append(Term(TEXT, usage=usage, blocks=(n_blocks,)))
            n_blocks += 1
        else:
            label, body = open_terms.pop()
            if body:
                open_terms[-1][1].append(_build_element(label, body))
    return _build_element(*open_terms[0]), texts


def _build_element(label: Label, body: list[Term]) -> Term:
    is_list = len(body) > _MAX_REGIONS
    may_repeat = [
        is_list or bool(term.label.name) or term.label.tag not in _LAYOUT_TAGS
        for term in body
    ]
    first, last = (body[0].usage, body[-1].usage) if body else (Usage(), Usage())
    usage = Usage(
        1, 0, 0, VARIABLE_TEXT, first.page_digest, first.first_digest, last.last_digest
    )
    return Term(label, _collapse_repeats(body, may_repeat), usage=usage)


def generalise(first: Term, second: Term, same_pages: bool = False) -> Term:
    """Merge two expressions with the same label into one that matches everything either does."""
    return Term(
        first.label,
        (
            ()
            if first.label == TEXT
            else _generalise_bodies(first.body, second.body, same_pages)
        ),
        first.is_optional or second.is_optional,
        first.is_repeated or second.is_repeated,
        first.usage.plus(second.usage, same_pages),
        first.blocks + second.blocks,
    )


def _generalise_bodies(
    first: Sequence[Term], second: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    if len(first) == len(second) == 1 and first[0].label == second[0].label:
        return (generalise(first[0], second[0], same_pages),)
    pairs = _align(
        _wrap_matching_groups(first, second), _wrap_matching_groups(second, first)
    )
    terms = [
        (
            generalise(left, right, same_pages)
            if left and right
            else (left or right)._replace(is_optional=True)
        )
        for left, right in pairs
    ]
    return _collapse_repeats(terms, [not (left and right) for left, right in pairs])


def _wrap_matching_groups(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> Sequence[Term]:
    """Wrap single occurrences of the groups in `other_terms` so both sequences can be aligned."""
    for group in (other for other in other_terms if other.label == GROUP):
        start, width, wrapped = 0, len(group.body), []
        while start < len(terms):
            is_match = _all_similar(terms[start : start + width], group.body)
            wrapped.append(
                Term(GROUP, tuple(terms[start : start + width]))
                if is_match
                else terms[start]
            )
            start += width if is_match else 1
        terms = wrapped
    return terms


def _similarity(first: Term, second: Term) -> float:
    """Score same-label terms from 0 to 1 by child label overlap and a matching first child."""
    if first.label != second.label:
        return 0.0
    if first.label == TEXT:
        return 1.0
    a = {term.label for term in first.body}
    b = {term.label for term in second.body}
    return (
        len(a & b) / min(len(a), len(b)) + (first.body[0].label == second.body[0].label)
    ) / 2


def _all_similar(first: Sequence[Term], second: Sequence[Term]) -> bool:
    return len(first) == len(second) and all(
        _similarity(a, b) > 0.5 for a, b in zip(first, second)
    )


def _alignment_gain(first: Term, second: Term) -> float:
    """Score the alignment of two terms, with an anchor bonus for matching leading tags or text."""
    if first.label != second.label:
        return 0.0
    gain = _similarity(first, second) + bool(first.label.name or first.label.role)
    depth = 0
    while first.body and second.body and first.label == second.label:
        gain += _ANCHOR_GAIN * depth
        depth += first.label != GROUP
        first, second = first.body[0], second.body[0]
    return gain + _ANCHOR_GAIN * (
        first.usage.text_digest == second.usage.text_digest != VARIABLE_TEXT
    )


def _align(
    first: Sequence[Term], second: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences to maximise total gain, pairing unmatched terms with None."""
    if _all_similar(first, second):
        return list(zip(first, second))
    n, m = len(first), len(second)
    scores = (
        [[0.0] * (m + 1) for _ in range(n + 1)]
        if n * m <= _MAX_ALIGNMENT_CELLS
        else None
    )
    for i in reversed(range(n if scores else 0)):
        for j in reversed(range(m)):
            match_score = scores[i + 1][j + 1] + _alignment_gain(first[i], second[j])
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < n and j < m:
        gain = _alignment_gain(first[i], second[j])
        take_both = gain > 0 and (
            not scores or scores[i][j] == scores[i + 1][j + 1] + gain
        )
        take_first = take_both or (
            scores[i][j] == scores[i + 1][j] if scores else n - i > m - j
        )
        take_second = take_both or not take_first
        pairs.append(
            (first[i] if take_first else None, second[j] if take_second else None)
        )
        i, j = i + take_first, j + take_second
    return (
        pairs
        + [(term, None) for term in first[i:]]
        + [(None, term) for term in second[j:]]
    )


def _collapse_repeats(terms: list[Term], may_repeat: list[bool]) -> tuple[Term, ...]:
    """Collapse runs of similar terms into repeated groups.

    Two adjacent occurrences merge only if at least one is fully flagged in `may_repeat`.
    """
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if 2 * width > len(terms) or not any(may_repeat):
            break
        collapsed, repeat_flags, start = [], [], 0
        while start < len(terms):
            end = start + width
            while (
                end < len(terms)
                and terms[start].label == terms[end].label
                and (
                    all(may_repeat[end - width : end])
                    or all(may_repeat[end : end + width])
                )
                and _all_similar(terms[start : start + width], terms[end : end + width])
            ):
                end += width
            has_repeats = end > start + width
            collapsed.append(
                _build_repeated_term(terms[start:end], width)
                if has_repeats
                else terms[start]
            )
            repeat_flags.append(may_repeat[start])
            start = end if has_repeats else start + 1
        terms, may_repeat = collapsed, repeat_flags
    return tuple(terms)


def _build_repeated_term(run: list[Term], width: int) -> Term:
    groups = (Term(GROUP, tuple(run[n : n + width])) for n in range(0, len(run), width))
    repeats = list(groups) if width > 1 else run
    while len(repeats) > 1:
        merged = [
            generalise(a, b, same_pages=True)
            for a, b in zip(repeats[::2], repeats[1::2])
        ]
        repeats = merged + repeats[2 * len(merged) :]
    return repeats[0]._replace(
        is_optional=all(term.is_optional for term in run), is_repeated=True
    )


def to_bytes(wrapper: Term) -> bytes:
    """Serialise a wrapper to compressed JSON, omitting page-specific block indices."""

    def encode_term(term: Term) -> list:
        return [
            term.label,
            list(map(encode_term, term.body)),
            term.is_optional,
            term.is_repeated,
            term.usage,
        ]

    return zlib.compress(json.dumps(encode_term(wrapper)).encode())


def from_bytes(stored: bytes) -> Term:
    """Deserialise a wrapper produced by `to_bytes`."""

    def decode_term(
        label: list, body: list, is_optional: bool, is_repeated: bool, usage: list
    ) -> Term:
        children = tuple(decode_term(*fields) for fields in body)
        return Term(Label(*label), children, is_optional, is_repeated, Usage(*usage))

    return decode_term(*json.loads(zlib.decompress(stored)))
