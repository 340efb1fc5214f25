"""Tests for wrapper induction and main-text extraction on synthetic pages with known articles."""

import html
import random
import re
from functools import reduce

import pytest

from starsift.llm import extraction, queries
from starsift.llm.markup import tokenize
from starsift.llm.tables import read_corpus_table
from starsift.llm.wrappers import (
    from_bytes,
    generalise,
    build_page_expression,
    to_bytes,
)
from starsift.sources.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_text, with_conflicting_columns

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{noise}</aside><footer>Filed</footer>
        </article><section id=comments><article>{noise}</article></section></main><form>Join""",
    "classes": """<div class="cookie-notice">{noise}</div><div class="content-sidebar-wrap">
        <div class="post has-comments"><h1>{title}</h1>{body}
        <span class=ad><span>x</span>{noise}</span>
        </div><div class=sideBar>{noise}</div></div><div id=comments>{comments}</div>""",
    "bare": """<div>{menu}</div><div>{legal}</div><div><h1>{title}</h1>{body}
        <div>Tell a friend</div></div><div>{comments}</div><div>{legal}</div>""",
    "neutral": """<div class=a1>{menu}</div><main><div class=b2><h1>{title}</h1><div class=c3>{body}
        </div><div class=d4>{comments}</div></div><div class=e5>{noise}</div></main>""",
    "inside": """<ul><li>{menu}</ul><div><h1>{title}</h1>{body}<section>{comments}</section></div>
        <p>{legal}""",
    "talkative": """<div><h1>{title}</h1>{body}</div><div><p>{noise} {noise} {noise} {noise}</div>
        <div><p>{noise} {noise} {noise}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<p>Thanks for reading
        <td>{legal}<tr><td>{legal}</table>""",
    "form": """<form><div class=top>{menu}</div><div class=text><h2>{title}</h2>{body}</div>
        <div class=bottom>{legal}</div></form>""",
    "framed": """<h1>Site</h1><div class="layout sidebar-right"><div class=text><h2>{title}</h2>
        <div class=words>{body}</div></div><div class=sidebar><h2>{noise}</h2></div></div>""",
    "teasers": """<div id=content><h1>{title}</h1>{body}</div>
        <div class=more><article><p>{noise} {noise}</article><article><p>{noise}</article></div>""",
    "listed": """<article><h1>{title}</h1>{body}<p class=also>See <a href=/>{noise}</a></p>
        <div class=talk><h3>Readers say</h3><ol><li><div>Ann</div><p>{noise}
        <li><div>Bob</div><p>{noise}</ol></div></article>""",
}


def generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    title = generate_text(rng, 4)
    blocks = [generate_text(rng, 40) for _ in range(rng.randint(2, 6))]
    tags = ["p", *rng.choices(["p", "p", "h2", "blockquote"], k=len(blocks) - 1)]
    body_html = LAYOUTS[layout].format(
        title=title,
        body="".join(
            f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, blocks, strict=True)
        ),
        menu="".join(f"<a href=/{n}>{generate_text(rng, 1)}</a> " for n in range(30)),
        comments="".join(
            f"<div><h4>{generate_text(rng, 1)}</h4><p>{generate_text(rng, 25)}</div>"
            for _ in range(rng.randrange(5))
        ),
        noise=generate_text(rng, 30),
        legal="We keep all rights. " * 80,
    )
    return f"<html><head><title>T</title></head><body>{body_html}", " ".join(
        [title, *blocks]
    )


def induce_page_wrapper(pages):
    return reduce(
        generalise, (build_page_expression(tokenize(page))[0] for page in pages)
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b", "<p>c<p>d"], "h1(#text)? p(#text)+"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "div(#text) div(#text)",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"], "div(#text)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"], "(dt(#text) dd(#text)+)+"),
        (["<h1>a</h1>", "<h1>a</h1><p>b<p>c"], "h1(#text) p(#text)*"),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, expected):
    assert str(from_bytes(to_bytes(induce_page_wrapper(pages)))) == f"#page({expected})"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_every_page_of_host(layout):
    rng = random.Random(0)
    pages = dict(generate_page(layout, rng) for _ in range(30))
    wrapper = from_bytes(to_bytes(induce_page_wrapper(list(pages)[:20])))
    assert [extraction.extract_main_text(page, wrapper) for page in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b>\n c<br>d &amp;lt; &#x41;&nbsp;<p title='>'>1 < 2",
            "ab c d &lt; A 1 < 2",
        ),
        ('<SCRIPT>x="</p>"</script><!-- <p>no --><P>yes<style>p{}', "yes"),
        (
            "<p>a <a href=x>link</a><p hidden>b<p>c<button>d</button><svg/>e</nope><p",
            "a link c e",
        ),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
        ("<article>" + "<p>a<h2>b</h2>" * 3000, " ".join(["a b"] * 3000)),
        ("<pre>a = 1 <span class=comment># why</span></pre>", "a = 1 # why"),
        (
            "<p>a<ul><li>b<ul><li>cccccc</ul><li>d<ul><li>eeeeee</ul></ul>",
            "a b cccccc d eeeeee",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div class=ad><p>only an advert</div>", ""),
        ("no markup", "no markup"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_extreme_markup(page, text):
    assert extraction.extract_main_text(page) == text
    assert (
        extraction.extract_main_text(
            page, from_bytes(to_bytes(induce_page_wrapper([page] * 3)))
        )
        == text
    )


def test_alignment_preserves_every_text_block():
    rng = random.Random(1)
    parts = "<p> <div> </div> <h2> </h2> <li> <ul> </ul> <td> a b c".split()
    pages = ["".join(rng.choices(parts, k=60)) for _ in range(40)]
    wrapper = from_bytes(to_bytes(induce_page_wrapper(pages)))
    for expression, texts in (build_page_expression(tokenize(page)) for page in pages):
        aligned_blocks = [
            block
            for term in generalise(wrapper, expression).walk()
            for block in term.blocks
        ]
        assert sorted(aligned_blocks) == list(range(len(texts)))


def test_extract_text_uses_per_host_wrappers_and_handles_edge_cases(
    corpus, cluster_like
):
    rng = random.Random(2)
    hosts = ["bare"] * 150 + [*LAYOUTS] * 20
    rows = [
        (n, f"https://{host}.test/{n}", *generate_page(host, rng))
        for n, host in enumerate(hosts)
    ]
    rows += [
        (None, None, "<p>x", "x"),
        (-1, "https://bare.test/", None, ""),
        (-2, "", "", ""),
        rows[0],
    ]
    result_df = extraction.extract_text(
        with_conflicting_columns(corpus("pages", rows, cluster_like))
    )
    assert_rows_equal(
        result_df.select("page_id", "text", "host"),
        [(row[0], row[3], "mine") for row in rows],
    )
    assert extraction.extract_text(corpus("pages", [])).collect() == []


def test_splitting_host_across_wrappers_preserves_extracted_text(corpus, monkeypatch):
    rng = random.Random(3)
    rows = [(-1, "https://small.test/", "<p>x", "x"), (-2, None, None, "")]
    for n in range(96):
        layout = "abcdefghijkl"[n % 12]
        title = generate_text(rng, 4)
        body = generate_text(rng, 40)
        # Half of the layouts use a different class name on every page.
        class_name = generate_text(rng, 1) if n % 2 else "words"
        page = f"""<div class={layout}><h1>Site</h1><div class=text><h2>{title}</h2>
            <p class={class_name}>{body}</div><div class=end>{"We keep all rights. " * 80}</div></div>"""
        rows.append((n, f"https://large.test/{n}", page, f"{title} {body}"))
    pages_df = corpus("pages", rows)
    expected = [(row[0], row[3]) for row in rows]
    monkeypatch.setattr(extraction, "_SHAPES_PER_RUN", 20, raising=False)
    for max_terms in (10**6, 25):
        wrappers_df = materialize(extraction.infer_wrappers(pages_df, max_terms))
        assert_rows_equal(
            extraction.extract_text(pages_df, wrappers_df).select("page_id", "text"),
            expected,
        )
    assert wrappers_df.filter("host = 'large.test'").count() > 2


def test_query_extracts_article_text_from_stored_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_corpus_table(spark, medium_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.extract_page_texts(spark, medium_dir), expected)
