"""Tests for main-text extraction on handwritten HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.extraction import extract_main_text, extract_article_text
from tests.llm.texts import collect_sorted_by_id, get_physical_plan, prose

A, B, C, OTHER = (prose(seed, 40).replace(". ", ", ") for seed in range(4))
MENU = "".join(f'<li><a href="/{n}">{prose(n, 6)}</a>' for n in range(20))

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article><h1>Title</h1>"
        f"<p>{A}<p>Ok.</p><aside><p>{OTHER}</aside></article></main><footer><p>{OTHER}</footer>",
        f"Title\n{A}\nOk.",
    ),
    "nameless boxes": (
        f"<div><ul>{MENU}</ul></div><div><div><h2>Title</h2><p>{A}</p><p>{B}</p><p>{C}</p></div>"
        "<div><p>Buy now.</p></div></div><div>All rights reserved.</div>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "comments longer than the article": (
        f'<div class="post"><p>{A}</p></div><div id="readerComments">'
        + f"<p>{OTHER}</p>" * 30,
        A,
    ),
    "a nameless thread and notice": (
        f'<div><h2 id="related-work">Title</h2><p>{A}<p>{B}<p>{C}</div><div>We use cookies, too.'
        + "</div><div>"
        + "<div><p>Thanks, that was a good read.</p></div>" * 12,
        f"Title\n{A}\n{B}\n{C}",
    ),
    "a long thread known only by its heading": (
        f"<div><h2>Title</h2><p>{A}</div><div><div><h3>12 Comments</h3></div>"
        + f"<div><p>{OTHER}</div>" * 12,
        f"Title\n{A}",
    ),
    "such a heading in the course of the article": (
        f"<div><p>{A}<h2>Comments</h2><p>{B}</div>",
        f"{A}\nComments\n{B}",
    ),
    "comments as articles inside the article": (
        f"<article><p>{A}<section>" + f"<article><p>{B}<p>{OTHER}</article>" * 3,
        A,
    ),
    "an article that only wraps another": (
        f"<article><article><p>{A}</article></article>",
        A,
    ),
    "adverts and fields inside a line": (
        f'<div><p>{A} <span class="small ad">Buy now</span><p>{B} <label>Mail <input></label>',
        f"{A}\n{B}",
    ),
    "a box named for content and sidebar": (
        f'<div class="content-sidebar-wrap"><div><p>{A}</div><div class="sidebar"><p>{B}</div>'
        "</div><div>Imprint</div>",
        A,
    ),
    "a short last section": (
        f"<div><section><p>{A}<p>{B}<p>{C}</section><section><h2>End</h2><p>Bye.</section></div>",
        f"{A}\n{B}\n{C}\nEnd\nBye.",
    ),
    "an article split by an advert": (
        f'<div><h1>Title</h1><div><p>{A}<p>{B}</div><div class="ad-slot">{OTHER}</div>'
        f"<div><p>{C}</div></div>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "sections of one article": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><section><p>{A}<p>{B}<p>{C}"
        f"</section><section><h2>End</h2></section><ul>{MENU}</ul></article>",
        f"Title\n{A}\n{B}\n{C}\nEnd",
    ),
    "a table layout": (
        f"<table><tr><td><ul>{MENU}</ul><td>{A}<br><br>{B}<tr><td>Imprint</table>",
        f"{A}\n{B}",
    ),
    "lists, quotes and tables inside": (
        f"<div><p>{A}<ul><li>one<li>two<ul><li>three</ul></ul><blockquote><p>{B}</blockquote>"
        '<table><tr><th>k<td>v</table><p>See <a href="/x">the whole report</a></div>',
        f"{A}\none\ntwo\nthree\n{B}\nk\nv\nSee the whole report",
    ),
    "a page inside a form": (
        f'<form><div class="has-sidebar"><h1>Title</h1><p>{A}</div><div class="sidebar">{B}</div>',
        f"Title\n{A}",
    ),
    "an article inside a badly named box": (
        f'<p>Skip</p><div class="nav-offset"><article><h1>Title</h1><p>{A}</article></div>',
        f"Title\n{A}",
    ),
    "boxes as paragraphs": (
        f"<div><div>{A} {B}</div><div>Yes.</div><div>The end.</div></div><div>Imprint</div>",
        f"{A} {B}\nYes.\nThe end.",
    ),
    "markup, references and white space": (
        "<title>No</title><style>p{}</style><article><p> a&amp;b\n\t<b>c</b>d &lt;p&gt; &#x1F600;"
        '<script>"</p>"</script><!-- no --><span hidden>no</span><button>no</button> &amp;lt;',
        "a&b cd <p> 😀 &lt;",
    ),
    "only furniture": (
        f'<nav>{A}</nav><div class="ad">{B}</div><article></article>',
        "",
    ),
    "plain text": ("just  words", "just words"),
    "cut off inside a tag": (f'<![odd]><p>{A}</p><p>{B} <a href="/x', f"{A}\n{B}"),
    "the first of a tie": (
        f"<div><div><p>{A}</div>x</div><div><div><p>{A.upper()}</div>x",
        A,
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_article_text(name):
    html, expected = PAGES[name]
    assert extract_article_text(html) == expected


def test_handles_deeply_nested_and_long_pages():
    assert extract_article_text("<div><b>" * 20_000 + f"<p>{A}" + "</i>" * 20_000) == A
    assert extract_article_text(f"<p>{A}</p>" * 10_000) == "\n".join([A] * 10_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <div> </div> <td> <![ <!-- < > &# ; x 9".split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    for line in extract_article_text("".join(fragments)).splitlines():
        assert line and line == " ".join(line.split())


def test_handles_edge_case_inputs(spark):
    rows = [(None, "<p>é😀</p>", 5)] * 2 + [(1, None, None), (2, "", 5)]
    rows.append((3, f"&#{'9' * 5_000};", 5))
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    extracted = collect_sorted_by_id(extract_main_text(pages), "page_id")
    assert [(row.text, row.n_chars) for row in extracted] == [
        *[("é😀", 2)] * 2,
        *[("", 0)] * 2,
        ("�", 1),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert "Exchange" not in get_physical_plan(extract_main_text(pages))
