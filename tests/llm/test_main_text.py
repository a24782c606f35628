"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from tallyhouse.llm.main_text import extract_main_text, main_text
from tallyhouse.llm.queries import page_texts
from tests.llm.support import generate_text, table, with_extra_columns
from tests.support import assert_rows, read_table_rows

ONE, TWO, THREE, OTHER = (
    generate_text(seed, 60).replace("\n", " ") for seed in range(4)
)
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title {ONE} {TWO} {THREE}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1><a href=x>Title</a></h1></header>{PARAGRAPHS}<footer>Filed</footer></article>
        <aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>""",
    "no hints at all": f"""<div>{LINKS}</div><div>We use small files.</div>
        <div><h1>Title</h1>{PARAGRAPHS}</div><div><h3>More</h3>{LINKS}</div><div>(c) 2020</div>""",
    "title above the body": f"""<div>{LINKS}</div>
        <div class="a"><h1>Title</h1><div class="b">{PARAGRAPHS}</div><div>{LINKS}</div></div>""",
    "body in two boxes": f"""<div>{LINKS}</div><div><h1>Title</h1><div class="t"><p>{ONE}</p></div>
        <div><a href="/shop">Buy this.</a></div>
        <div class="t"><p>{TWO}</p><p>{THREE}</p></div></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h2>Title</h2>{ONE}<br>{TWO}<br><br>{THREE}
        <tr><td colspan=2>Last changed in May.</table>""",
    "longer comments": f"""<div id="story"><h1>Title</h1>{PARAGRAPHS}</div>
        <section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>""",
    "unmarked comments": f"""<div class="a"><h1>Title</h1>{PARAGRAPHS}</div>
        <div class="b">{f"<p>{OTHER}</p>" * 6}</div>""",
    "comments under a heading": f"""<div><h1>Title</h1>{PARAGRAPHS}
        <div> <h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div></div>""",
    "sections": f"""<div>{LINKS}</div><div><div><h1>Title</h1></div><p>{ONE}</p>
        <section id="x"><p>{TWO}</p></section><section><p>{THREE}</p></section></div>""",
    "furniture inside": f"""<article><h1>Title</h1><p>{ONE}</p><div class="ad-slot">Buy</div>
        <p>{TWO}</p><div>{LINKS}</div><form><label>Mail</label><input></form><p hidden>x</p>
        <script>var a = "<p>b</p>";</script><!-- <p>c</p> --><p>{THREE}</p></article>""",
    "all in a wrapper": f"""<form><div class="sidebar-layout has-ads"><div class="menu">x</div>
        <div><h1>Title</h1>{PARAGRAPHS}</div></div></form>""",
    "unclosed tags": f"<div>{LINKS}</div><div><h1>Title</h2><p><b>{ONE}<p><i>{TWO}<br><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head><body>"
    )
    assert main_text(head + LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;</p>", "a&b <i> é😀 &amp;"),
        (
            "<p> un<b>bro</b>ken \n\t <a href=x>link</a>. </p><p>next</p>",
            "unbroken link. next",
        ),
        ("just text", "just text"),
        (
            f"<p>{ONE}</p><div>A short line.</div><p>{TWO}</p>",
            f"{ONE} A short line. {TWO}",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>a</span></div> < b<![if x]></p>", "a < b"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "spaces",
        "no tags",
        "short block",
        "no article",
        "stray tags",
        "deep",
    ],
)
def test_handles_html_edge_cases(page, text):
    assert main_text(page) == text


def test_extracts_article_element_from_sample_pages(spark, sample_warehouse):
    expected = []
    for row in read_table_rows(sample_warehouse, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_warehouse), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join([ONE] * 3000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>😀"),
        (None, "<p>😀"),
        (3, f"<p>{ONE}" * 3000),
    ]
    pages = with_extra_columns(
        table(spark, "page_id bigint, html string", rows), "text n_chars"
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "😀", 1),
        (None, "😀", 1),
        (3, long_text, len(long_text)),
    ]
    assert_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(pages.limit(0)).collect() == []
