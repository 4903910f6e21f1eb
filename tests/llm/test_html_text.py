import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewake.llm import queries
from changewake.llm.html_text import find_dense_spans, extract_text, extract_main_text
from tests.llm.corpora import frame, make_prose

FIRST = make_prose(40, 1)
SECOND = make_prose(30, 2)
CHATTER = make_prose(60, 3)
HTML_FRAGMENTS = '< > </ <p> </p> <article> </div> <![ <!-- & &#0; x " <li>'.split()


def test_dense_spans_start_when_density_rises_and_end_when_it_drops():
    lengths = np.array([9, 0, 0, 0, 5, 90, 0, 0, 4, 0, 0, 0, 20, 0, 0, 0, 50, 50])
    actual = [
        length
        for span in find_dense_spans(lengths, 3, 86)
        for length in lengths[span]
        if length
    ]
    assert actual == [5, 90, 4, 50, 50]


def test_text_density_finds_main_content_without_semantic_markup():
    page = f"""<div><div>Example Daily</div><div><a href=/a>Home</a> <a href=/b>News</a></div></div>
        <div><div><h1>Title</h1><p>{FIRST}<p>Short.<div><p>{SECOND}</div></div></div>
        <div><div>Weather: fair</div></div><div><div><a href=/c>{CHATTER}</a></div></div>
        <div><div>All rights reserved</div></div>"""
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"


@pytest.mark.parametrize("box", ["div", "td"])
def test_drops_dense_text_outside_headline_container(box):
    notice = make_prose(20, 4)
    comment = make_prose(25, 5)
    contents = [notice, f"<h1>Title</h1><p>{FIRST}<p>{SECOND}", f"<p>{comment}"]
    page = "".join(f"<{box}>{content}</{box}>" for content in contents)
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_extracts_article_spanning_multiple_containers():
    expected = f"Title\n\n{SECOND}\n\n{FIRST}\n\n{CHATTER}"
    assert (
        extract_main_text(
            f"<div><h1>Title</h1>{SECOND}</div><div>{FIRST}<p>{CHATTER}</div>"
        )
        == expected
    )
    intro = f"<h1>Title</h1>{SECOND}<p>{FIRST}"
    assert (
        extract_main_text(f"<section>{intro}</section><section>{CHATTER}</section>")
        == expected
    )
    assert (
        extract_main_text(f"<article><div>{intro}</div><div>{CHATTER}</div></article>")
        == expected
    )


def test_prefers_article_with_boilerplate_markup_over_non_article_text():
    assert (
        extract_main_text(f"<form><article>{FIRST}</article></form><p>Imprint") == FIRST
    )
    assert (
        extract_main_text(
            f'<article class="post tag-social">{FIRST}</article><p>{CHATTER}'
        )
        == FIRST
    )
    assert (
        extract_main_text(f"<article>Brief</article><aside><article>{FIRST}</article>")
        == "Brief"
    )


def test_removes_boilerplate_inside_and_outside_article():
    page = f"""<title>Tab</title><body class="has-sidebar"><header>{CHATTER}</header>
        <div id="cookieNotice">{CHATTER}</div><main><p>{CHATTER}</p><article>
        <header><h1 id="comments-on-tea">Title</h1></header><p>{FIRST}</p>
        <div class="ad-slot"><div><div>{CHATTER}</div></div></div><script>let p = "</p>"</script>
        <form><p>{CHATTER}</form><p style="display: none">x</p><p>End.</p>
        <section class="comments"><article><p>{CHATTER}</p></article></section></article></main>
        <aside>{CHATTER}</aside><footer>{CHATTER}</footer>"""
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\nEnd."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp; &lt;b&gt;\n\t&#x1F600;&eacute; </p>", "a &amp; <b> 😀é"),
        ("<p>un<b>bro</b>ken<br>line<!-- <p>no --></p>", "unbroken line"),
        ("<p>list<ul><li>x<li>y</ul>", "list\n\nx\n\ny"),
        (
            '<form class="sidebar-left"><nav>menu</nav><article>wrapped</article></form>',
            "wrapped",
        ),
        ('<div class="ad">advert</div><article></article>', ""),
        ("<article><p>cut here<a hre", "cut here"),
        ('<p title="a > b">1 < 2<![odd]></p>', "1 < 2"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long references"
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><script>never closed", ""),
    ],
)
def test_strips_markup_and_normalises_whitespace(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert (
        extract_main_text("".join(fragments))
        == extract_main_text("".join(fragments)).strip()
    )


def test_handles_edge_case_rows(spark):
    schema = "page_id bigint, html string, text string"
    long_html = "<div>" * 20_000 + "<p>word</p>" * 20_000
    rows = [(1, None, "old"), (2, ""), (3, long_html), (None, "<p>a"), (None, "<p>a")]
    actual = extract_text(frame(spark, rows, schema)).orderBy("page_id").collect()
    long_text = "\n\n".join(["word"] * 20_000)
    assert actual == [(None, "a"), (None, "a"), (1, ""), (2, ""), (3, long_text)]
    assert extract_text(frame(spark, [], schema)).collect() == []


def test_query_extracts_article_text(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>", " ", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, medium_dir).collect()) == sorted(expected)
