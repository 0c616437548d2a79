"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabweave.llm import html_extraction, html_lines
from tabweave.llm.html_extraction import (
    high_cluster,
    extract_main_text,
    gaussian_smooth,
    with_main_text,
)
from tabweave.sources.tables import read_table, create_small_table
from tests.llm.corpora import add_conflicting_columns
from tests.support import physical_plan

BLOCKS = [
    "Brief.",
    "The river rose for days. " * 12 + "End.",
    "No.",
    "Boats came at dawn. " * 15 + "End.",
    "Bye.",
]
ARTICLE = "\n".join(["The flood", *BLOCKS])
HEADLINE = "<h1>The flood</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "<p>" + "I do not agree with any of this. " * 30 + "</p>"
BOILERPLATE_HTML = (
    "<p>A small paper, printed since the year of the comet by the same family.</p>"
)
FRAGMENTS = "< > </ <![ <!-- &# x9 p> div> a> li> br> h1> td> tr> table> b> svg> body> article> /> word".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>{BODY}
        <aside>{BOILERPLATE_HTML}</aside><footer>Filed away</footer></article><section id="comments"><article>{COMMENTS_HTML}</article>
        </section></main><footer>{BOILERPLATE_HTML}</footer>""",
    "named divs": f"""<div class="cookieNotice">{BOILERPLATE_HTML}</div><div class="page has-sidebar"><div class="post">{HEADLINE}
        <div class="ad-slot">Buy now</div>{BODY}<form><label>Mail</label><input><button>Go</button></form></div>
        <div id="sidebar">{BOILERPLATE_HTML}</div><div class="comment-list">{COMMENTS_HTML * 3}</div></div>""",
    "nameless divs": f"""<div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div>{LINKS}{BOILERPLATE_HTML}{LINKS}</div>
        <div><div><b>Sam</b>{COMMENTS_HTML}</div></div><div>© Paper</div>""",
    "headline above the body": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}</div></div><div>{LINKS}{BOILERPLATE_HTML}</div>",
    "div per paragraph": f"<div>{LINKS}</div><div>{HEADLINE}{BODY.replace('p>', 'div>')}</div><div>© Paper</div>",
    "sections": f"<div>{HEADLINE}{BODY.replace('<p>', '<section><p>').replace('</p>', '</section>')}</div>{LINKS}",
    "headline from the title": f"""<title>The flood - Paper</title><div class="k1"><h1>Paper</h1></div>
        <div class="k2">{BOILERPLATE_HTML}</div><div class="k3"><h2>The flood</h2>{BODY}</div><div>{COMMENTS_HTML * 5}</div>""",
    "post header": f'<div class="k1"><div class="post-header">{HEADLINE}</div><div class="k2">{BODY}</div></div>',
    "boxed advert": f'<div>{HEADLINE}<div><p><a href="/buy">Buy boots now</a></p></div>{BODY}</div>',
    "closing table": f"<div>{HEADLINE}{BODY.replace('<p>Bye.</p>', '<table><tr><td>Bye.</table>')}</div>{BOILERPLATE_HTML}",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{'<br><br>'.join(BLOCKS)}<td>{LINKS}<tr><td>© Paper</table>",
    "form around the page": f'<form><div class="sidebar-layout">{LINKS}<div>{HEADLINE}{BODY}</div></div></form>',
    "unclosed": f"<nav><ul><li><a href=x>Home</nav>{HEADLINE}{BODY.replace('</p>', '<i>')}<footer>Paper",
    "state classes": f'<article class="post format-aside comments-open"><h2>The flood</h2>{BODY}</article>{BOILERPLATE_HTML}',
    "furniture within": f"""<article>{HEADLINE}<div role="alertdialog">{BOILERPLATE_HTML}</div><video>No player</video>{BODY}
        <div aria-label="Advertisement">Buy</div><section id="reader-comments">{COMMENTS_HTML}</section>
        <ol class="commentlist"><li>{COMMENTS_HTML}</ol></article>""",
    "section named by its topic": f'<article>{HEADLINE}<section id="side-effects">{BODY}</section></article>',
    "link never closed": f"<a href=/>Home<div>{HEADLINE}{BODY.replace('p>', 'div>')}</div>",
    "misnested inline": f"<span><article>{HEADLINE}<b>{BODY.replace('rose', '</b>rose</span>')}</article>",
    "body ended early": f"<article>{HEADLINE}{BODY.replace('<p>No.', '</body><p>No.')}</article>",
    "stray end in a cell": f"<div>{HEADLINE}{BODY.replace('<p>No.</p>', '<table><td>No.</div></table>')}</div>{BOILERPLATE_HTML}",
    "body with a vague name": f'{HEADLINE}<div class="long-form">{BODY}</div><div>© Paper</div>',
    "body named after a sidebar": f'{LINKS}{HEADLINE}<div class="layout sidebar-right">{BODY}</div><div>© Paper</div>',
    "topic classes": f'{HEADLINE}<article class="post topic-social-policy">{BODY}</article><div>{BOILERPLATE_HTML}</div>',
    "wrapper without h1": f"""{LINKS}<div class="content-sidebar-wrap"><article><h2>The flood</h2>{BODY}</article>
        <aside>{BOILERPLATE_HTML}</aside></div><div>{BOILERPLATE_HTML}</div>""",
    "entries": f"<article>{HEADLINE}<article>{BODY.replace('<p>No', '</article><article><p>No')}</article></article>",
    "nameless comments": f"{LINKS}<article>{HEADLINE}{BODY}<div><div><b>Sam</b>{COMMENTS_HTML}</div></div></article>",
    "captioned comments": f"<article>{HEADLINE}{BODY}<div><h3>2 Comments</h3>{COMMENTS_HTML * 2}</div></article>",
    "marked words": f"""<div>{HEADLINE}{BODY.replace("rose", '<span class="search-highlight comment">rose</span>')}
        <p><span class="ad"><b>Buy now</b></span></p></div>""",
    "teasers": f"<div><article>{BOILERPLATE_HTML}</article>{LINKS}</div><article>{HEADLINE}{BODY}{LINKS}</article>",
    "unseen": f"""<title>Tab</title><script>let p = "<p>x</p>"</script><style>p {{}}</style><div>{HEADLINE}<!-- note -->
        <p hidden>a</p><div style="display: none"><p>b</p></div><noscript><p>c</p></noscript>{BODY}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(f"<html><body>{LAYOUTS[layout]}</body></html>") == ARTICLE


@pytest.mark.parametrize("wrong", [np.logical_not, np.zeros_like])
def test_every_layout_requires_correct_clustering(monkeypatch, wrong):
    monkeypatch.setattr(
        html_extraction, "high_cluster", lambda values: wrong(high_cluster(values))
    )
    assert [
        name
        for name, body in LAYOUTS.items()
        if extract_main_text(f"<html><body>{body}</body></html>") == ARTICLE
    ] == []


@pytest.mark.parametrize(
    "count, length",
    [(1, 3), (5, 40), (6, 40), (8, 199), (8, 200), (60, 20), (2, 30_000)],
)
def test_extraction_is_independent_of_paragraph_count_and_length(count, length):
    intro_texts = [f"{i} " + "x" * length for i in range(count)]
    paragraphs = "".join(f"<p>{text}</p>" for text in intro_texts)
    page = f'{LINKS}<div>{HEADLINE}<div class="k1">{paragraphs}</div><div class="k2">{BODY * 9}</div></div>{LINKS}'
    assert extract_main_text(page).split("\n") == [
        "The flood",
        *intro_texts,
        *BLOCKS * 9,
    ]
    assert extract_main_text(
        f"<form>{LINKS}<div>{HEADLINE}{paragraphs}</div></form>"
    ).split("\n") == ["The flood", *intro_texts]


def test_preserves_links_in_content_lists():
    items = '<ul><li>Bring a rope<li><a href="/map">The map</a><li>Wait</ul><ul><li><a href="/log">The log</a></ul>'
    assert (
        extract_main_text(f"<div>{HEADLINE}{BODY}{items}</div>")
        == f"{ARTICLE}\nBring a rope\nThe map\nWait\nThe log"
    )


def test_extracts_article_without_headline_using_ratios_only():
    assert extract_main_text(
        f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}{BOILERPLATE_HTML}{LINKS}</div>"
    ) == "\n".join(BLOCKS)


def test_handles_entities_whitespace_and_inline_markup(monkeypatch):
    monkeypatch.setattr(html_lines, "FEED_CHARS", 7)
    page = "<article><p> A&amp;B\n\t&lt;i&gt; caf&#233; un<b>bro</b>ken <a href=x>link</a> &amp;amp;<ul><li>x<li>y</ul>"
    assert extract_main_text(page) == "A&B <i> café unbroken link &amp;\nx\ny"


def test_smoothing_and_clustering():
    np.testing.assert_allclose(gaussian_smooth(np.full(4, 3.0)), 3)
    np.testing.assert_allclose(
        gaussian_smooth(np.eye(7)[3])[1:4], [0.0545, 0.2442, 0.4026], atol=1e-4
    )
    assert high_cluster(np.array([1.0, 9, 2, 8, 0])).tolist() == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert high_cluster(np.ones(3)).all()


@given(st.lists(st.integers(0, 30), min_size=1))
def test_cluster_threshold_minimizes_squared_error(numbers):
    values = np.array(numbers, float)

    def squared_error(is_high):
        return np.square(values - np.where(is_high, values[is_high].mean(), 0)).sum()

    assert squared_error(high_cluster(values)) == pytest.approx(
        min(squared_error(values >= threshold) for threshold in values)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_extracts_sample_pages_without_shuffle(spark, data_dir):
    extracted_df = with_main_text(read_table(spark, data_dir, "pages"))
    assert "Exchange" not in physical_plan(extracted_df)
    for page in extracted_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text.split("\n") == [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]


def test_extracts_sample_pages_without_classes_or_semantic_tags(data_dir):
    for page in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist():
        stripped_page = re.sub(
            r"<(/?)(?:nav|article|header|footer|aside|main)\b",
            r"<\1div",
            re.sub(' class="[^"]*"', "", page),
        )
        assert extract_main_text(stripped_page) == extract_main_text(page)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases += [
        (
            f'{LINKS}<div class="ad">{BOILERPLATE_HTML}</div><article><h1></h1></article><footer>{BOILERPLATE_HTML}</footer>',
            "",
        )
    ]
    cases += [
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>line" * 50_000, "\n".join(["line"] * 50_000)),
    ]
    pages_df = add_conflicting_columns(
        create_small_table(spark, cases, "html string, expected string"), "text"
    )
    assert [row.text == row.expected for row in with_main_text(pages_df).collect()] == [
        True
    ] * len(cases)
    assert with_main_text(pages_df.limit(0)).count() == 0
