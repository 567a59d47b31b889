"""Tests for HTML extraction. The pages in this file, including their notices and comments, are synthetic."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classiflora.llm.html_extraction import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)
from classiflora.llm.queries import html_extraction
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

LINES = ["The headline", prose(1, 70), "Short.", prose(2, 40), prose(3, 90)]
PARTS = {
    "h1": f"<h1>{LINES[0]}</h1>",
    "first": f"<p>{LINES[1]}</p><p>{LINES[2]}</p>",
    "rest": f"<p>{LINES[3][:20]}<a href='/x'>{LINES[3][20:40]}</a>{LINES[3][40:]}</p><p><b>{LINES[4]}</b></p>",
    "broken": "<br><br>".join(LINES[1:]),
    "links": "<ul>"
    + "".join(f"<li><a href='/{i}'>{prose(10 + i, 2)}</a>" for i in range(8))
    + "</ul>",
    "note": prose(4, 25),
    "talk": "".join(
        f"<div><a href='/u'>user</a><p>{prose(20 + i, 30)}</p></div>" for i in range(4)
    ),
    "signed_talk": "".join(
        f"<div><b>user {i}</b><p>{prose(40 + i, 200)}</p></div>" for i in range(12)
    ),
    "long_talk": "".join(
        f"<article><p>{prose(30 + i, 300)}</p></article>" for i in range(9)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{h1}{first}{rest}</article>"
    "<aside>{note}</aside></main><footer>{note}</footer>",
    "unnamed divisions": "<div>{links}</div><div>{note}</div><div><div>{h1}{first}{rest}</div><div>{links}</div>"
    "<div>{talk}</div></div><div>{note}</div>",
    "table": "<table><tr><td>{links}<td>{h1}{broken}<td>{note}<tr><td>{note}</table>",
    "comments longer than the article": "<div class=post>{h1}{first}{rest}</div><div id=userComments>{long_talk}</div>",
    "long thread without a name": "<div><div>{h1}<div>{first}{rest}</div></div><div>{signed_talk}</div></div>",
    "comments under a heading": "<div>{h1}{first}{rest}<div><h3>9 Comments</h3>{long_talk}</div></div>",
    "comments without a wrapper": "<div>{h1}{first}{rest}<h3>Comments</h3>{talk}<h3>Leave a reply</h3><p>{note}</div>",
    "counted comments as paragraphs": "<div>{h1}{first}{rest}<div><h3>2 comments</h3><p>{note}<p>{note}</div></div>",
    "names run together": "<article>{h1}<div id=cookiebar>{note}</div>{first}<p class=adslot>{note}{rest}"
    "<ol class=commentlist><li>{note}</ol><div id=sitefooter>{note}</div></article>",
    "labels and properties": "<article>{h1}{first}<section aria-label=Advertisement>{note}</section>"
    "<section aria-label='Social policy' class=commentary>{rest}</section><div itemprop=comment>{note}</div></article>",
    "stray end tag in a cell": "<div><table><tr><td>{h1}{first}</div>{rest}</table></div><footer>{note}</footer>",
    "markup in a text field": "<article>{h1}{first}<textarea><p>{note}</article></textarea>{rest}</article>",
    "headline known by the title": "<title>The headline | Site</title><article><header><h2>The headline</h2>"
    "<p>by someone</p></header>{first}{rest}</article><div>{signed_talk}</div>",
    "furniture inside": "<article><header>{h1}<p>by someone</p></header>{first}<div class='ad-slot'>{note}</div>"
    "<div>{links}</div>{rest}<form>{note}</form><p hidden>{note}<section class=comments>{talk}</section></article>",
    "article by class": "<div class=header><h1>Site</h1></div><div class='post wide'><div class=post-header>{h1}"
    "<p>by someone</p></div><div class=entry>{first}{rest}</div></div>",
    "article by role": "<div class=content-sidebar><div role=main><div role=article><header>{h1}</header>{first}"
    "<aside><h1>See also</h1>{note}</aside>{rest}</div></div></div><div id=comments>{long_talk}</div>",
    "split body": "<div>{links}</div><div>{h1}<div>{first}</div><div>{links}</div><div>{rest}</div></div>",
    "sections": "<nav>{links}</nav><article>{h1}<section>{first}</section><section>{rest}</section></article>",
    "wrapped in a form": "<form><div class='has-sidebar'><div>{links}</div><div>{h1}{first}{rest}</div></div></form>",
    "bare": "<title>Site</title><script>var p='</p>';</script><style>p{{}}</style>{h1}<!-- {note} -->{first}{rest}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout].format(**PARTS)).split("\n") == LINES


def test_includes_dense_siblings_with_same_tag_and_class():
    first = [prose(seed, 60) for seed in range(8)]
    rest = [prose(8, 60)]
    parts = (
        "<div class=text><p>" + "<p>".join(lines) + "</div>" for lines in (first, rest)
    )
    page = (
        f"<div>{PARTS['links']}</div><h2>Title</h2>"
        + f"<div class=x>{PARTS['note']}</div>".join(parts)
    )
    assert main_text(page).split("\n") == ["Title", *first, *rest]


def test_keeps_articles_that_resemble_comments():
    article_page = f"<article>{PARTS['h1']}{PARTS['first']}<section><h2>Comments</h2>{PARTS['rest']}</section></article>"
    assert main_text(article_page).split("\n") == [*LINES[:3], "Comments", *LINES[3:]]
    interview_page = f"<div>{PARTS['note']}</div><div>{PARTS['h1']}<div>{PARTS['signed_talk']}</div></div>"
    interview_lines = [
        line for i in range(12) for line in (f"user {i}", prose(40 + i, 200))
    ]
    assert main_text(interview_page).split("\n") == [LINES[0], *interview_lines]


def test_composite_density_matches_published_formula():
    node_stats = SubtreeStats(chars=200, tags=5, link_chars=20, link_tags=2)
    body_stats = SubtreeStats(chars=1000, link_chars=250)
    base = math.log(200 / 180 * 20 + 250 / 1000 * 200 + math.e)
    assert composite_density(node_stats, body_stats) == pytest.approx(
        200 / 5 * math.log(200 / 20 * 5 / 2) / math.log(base)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b \n\t&#233;&lt;i&gt; c<i>d</i>e<p>f", "a&b é<i> cde\nf"),
        ("plain text", "plain text"),
        ("<b><p>one</b> line</p>", "one line"),
        ("<div>a</p>b</br>c</div>", "a\nb\nc"),
        (
            "<h2 id=cookies>Cookies</h2><pre>bake() <i class=comment># slowly</i></pre>",
            "Cookies\nbake() # slowly",
        ),
        ("<p>cut off</p><a href='/unfinished", "cut off"),
        ("</div></p><![odd[ x ]]><p>stray", "stray"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{PARTS['links']}</nav><footer>{PARTS['note']}</footer>", ""),
        (f"<div>{PARTS['links']}</div>", ""),
        (
            f"<div class=ad>{PARTS['note']}</div><article><h1>A.</h1><p><b>A.<br></article>",
            "A.\nA.",
        ),
        (
            f"<article><h1>A.</h1><p>B.</p><div class=comments>{PARTS['long_talk']}</div></article>",
            "A.\nB.",
        ),
    ],
    ids=range(12),
)
def test_handles_small_and_malformed_pages(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- --> &# &#x ; a p td h1 nav script = ' 9 é".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_produces_normalised_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(5, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, f"<p>{long_text}"),
        (3, f"<p>{long_text}"),
        (4, "&#" + "9" * 5000 + ";"),
    ]
    pages = extract_main_text(
        with_clashing_columns(table(spark, rows, "page_id", "html"))
    ).collect()
    assert sorted(page.text for page in pages) == sorted(
        ["", "", "x", long_text, long_text, "�"]
    )
    assert_clashing_columns_unchanged(pages)
    assert extract_main_text(table(spark, [], "page_id", "html")).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    expected = {}
    for page in read_parquet_rows(data_root / "sf0.1", "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    rows = html_extraction(spark, str(data_root / "sf0.1")).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
