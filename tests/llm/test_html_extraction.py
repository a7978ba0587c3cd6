"""Tests that text extracted from synthetic HTML pages matches what a browser would render."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_sorted
from tillcast.llm import queries
from tillcast.llm.html_extraction import extract_text, extract_page

BLOCK_CASES = [
    (
        "<h1>A</h1><p>b <b>c</b>d\n e<p>f<br>g<div>h</div><div>i</div>",
        "A\n\nb cd e\n\nf\ng\n\nh\ni",
    ),
    ("<p>a<br><p>b<br><br>c</p><hr></p>d</br>e", "a\n\nb\n\nc\n\nd\ne"),
    ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
    (
        "x<pre>\n a  b\n\n  c</pre><blockquote>d<br>e</blockquote>",
        "x\n\n a  b\n\n  c\n\n  d\n  e",
    ),
    ("<p style='white-space: pre-line'>a   b\nc</p>", "a b\nc"),
    (
        "<span style=display:block>a</span><div style='display: inline'>b</div>c",
        "a\nbc",
    ),
    (
        "1 < 2 &amp; 3&nbsp;&gt; 2 &#x1F642; &copy &bogus; &#00000000065;",
        "1 < 2 & 3 > 2 🙂 © &bogus; A",
    ),
    (
        "<A HREF='a>b' title=\"<p>\">x</A><input value=Go><input type=hidden value=no><button>y</button>z",
        "x Go y z",
    ),
    ("a<!-- <p>b --><?xml c?>d<!-->e<a href='f", "ade"),
]
VISIBILITY_CASES = [
    (
        "<head><title>t</title><script>'</p><b>'</script><style>p{}</style>a<noscript>b</noscript>",
        "a",
    ),
    (
        "<p hidden>a<p>b<ul><li hidden>c<li>d</ul><template><td>e</template>f",
        "b\n\n- d\n\nf",
    ),
    ("<div style='DISPLAY : none'>a<b style=display:block>b</b></div>c", "c"),
    ("<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>", "b"),
    (
        "<p class='x ad'>a<p id=k class=ad>b<style>/* c */ #k {display: block} .ad, i {display: none}</style>",
        "b",
    ),
    (
        "<style>@media print {p {display: none}} b {display: none !important}</style><p>a<b style=display:inline>b",
        "a",
    ),
    (
        "<details><summary>a</summary>b<p>c</details><details open>d</details><dialog>e</dialog>",
        "a\nd",
    ),
    ("<svg><title/><defs/><text>a</text></svg><span hidden/>b</span>c", "ac"),
]
SELECTOR_CASES = [
    (
        "<style>nav .more {display: none}</style><nav>a<p><i class=more>b</i></nav><i class=more>c</i>",
        "a\n\nc",
    ),
    ("<style>div>b {display: none}</style><div><b>a</b><i><b>b</b></i></div>", "b"),
    (
        "<style>.tab {display: none} .on.tab {display: block}</style><p class=tab>a<p class='tab on'>b",
        "b",
    ),
    (
        "<style>.s {display: none} #m > .s {display: block}</style><div id=m><p class=s>a</div><p class=s>b",
        "a",
    ),
    (
        "<style>[data-off], I[LANG='x y'] {display: none}</style><b data-off>a</b><i lang='x y'>b</i><i lang=x>c",
        "c",
    ),
    (
        "<style>html body.home > * {display: none} body > i {display: inline !important}</style>"
        "<body class=home><b>a</b><i>b",
        "b",
    ),
    (
        "<style>p:hover, p + p, > p, p >, , p::after, b {display: none}</style><p>a<p>b<b>c",
        "a\n\nb",
    ),
    (
        "<style>p {display: none} @media only screen and (min-width: 48em) {.wide {display: block}}"
        "@media print, (max-width: 600px) {p {display: block}}</style><p class=wide>a<p>b",
        "a",
    ),
    (
        "<style>@media print {@media all {p {display: none}}} } b {display: none}</style><p>a<b>b",
        "a",
    ),
    (
        "<style media=print>p {display: none}</style><style media=screen>b {display: none}</style><p>a<b>b",
        "a",
    ),
]
MISNESTED_CASES = [
    ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    ("<b hidden>a<p>b</b>c</p>d", "c\n\nd"),
    ("<a style=visibility:hidden>a<ul><li>b</a>c<li>d</ul>", "- c\n- d"),
    ("<b hidden>a<p hidden>b</b>c</p>d", "d"),
    ("<b hidden>a<table><td>b</b>c</table></b>d", "d"),
]
LIST_CASES = [
    (
        "<ul style='list-style: none'><li>a<li style='list-style-type: disc'>b</ul>",
        "a\n- b",
    ),
    (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>",
        "- a\n- b\n  9. c\n     d\n  10. e\n- f",
    ),
    (
        "<ol reversed><li>a<li>b</ol><ol type=I><li value=14>c</ol><ol type=a start=27><li>d",
        "2. a\n1. b\n\nXIV. c\n\naa. d",
    ),
    ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
]
TABLE_CASES = [
    (
        "<table><th>Item<th>Sum<tr><td>Tea<td align=right>7<tr><td>漢字漢<td>12</table>",
        "Item    Sum\nTea       7\n漢字漢  12",
    ),
    (
        "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g",
        "aa  b  c\n    d  e\nf      g",
    ),
    (
        "<table><tfoot><td>z<tbody><td>b<br>c<td>d<thead><td>aaa</thead><caption>T</caption>s</table>",
        "T\ns\naaa\nb    d\nc\nz",
    ),
    (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table><td>f",
        "a  b  c  e\n   d\n\nf",
    ),
    ("<div><table><td>a</div>b<td hidden>c<td>d</table>", "ab  d"),
]


@pytest.mark.parametrize(
    ("page", "text"),
    BLOCK_CASES
    + VISIBILITY_CASES
    + SELECTOR_CASES
    + MISNESTED_CASES
    + LIST_CASES
    + TABLE_CASES,
)
def test_extracts_rendered_text(page, text):
    assert extract_page(page)["text"] == text


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "<p><span></i>"],
)
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(opening):
    words = [f"w{i}" for i in range(3000)]
    text = extract_page(
        "".join(f"{opening}{word} " for word in words) + "<i hidden>secret"
    )["text"]
    assert [word for word in text.split() if word != "-"] == words


def test_svg_title_is_not_used_as_page_title():
    assert extract_page("<svg><title>icon</title></svg>a") == {
        "title": None,
        "text": "a",
    }


def test_handles_large_stylesheet_on_large_page():
    rules = (
        "".join(f".c{i} b {{display: none}}" for i in range(20_000))
        + "i " * 5000
        + "{display: none}"
    )
    page = f"<style>{rules}</style>" + "".join(
        f"<div class=c{i}>a<b>b</b></div>" for i in range(20_000)
    )
    assert extract_page(page)["text"].split() == ["a"] * 20_000


def test_long_cell_does_not_pad_every_row():
    text = extract_page(
        f"<table><tr><td>{'x' * 100_000}<td>a" + "<tr><td>b<td>c" * 1000
    )["text"]
    assert text.startswith("x" * 100_000 + "  a\nb") and len(text) < 200_000


HTML_TAGS = "p div b a li ul ol dd table tr td th thead caption pre h1 br select option button".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(HTML_TAGS)), max_size=40
    ),
    st.text(),
)
def test_extracts_each_word_once_from_malformed_html(tags, noise):
    page = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    extracted_words = [
        word for word in extract_page(page)["text"].split() if word.startswith("w")
    ]
    assert sorted(extracted_words) == sorted(f"w{i}" for i in range(len(tags)))
    assert isinstance(extract_page(page + noise)["text"], str)


def test_null_and_empty_pages(spark):
    pages = create_df(
        spark,
        "page_id bigint, html string",
        [(1, None), (2, ""), (3, "<title> a &amp;\nb</title>c")],
    )
    assert collect_sorted(extract_text(pages), "page_id", "title", "text") == [
        (1, None, ""),
        (2, None, ""),
        (3, "a & b", "c"),
    ]


def test_keeps_headlines_and_strips_scripts_from_sample_pages(spark, sample_dir):
    pages = (
        queries.page_texts(spark, sample_dir)
        .join(queries.read(spark, sample_dir, "pages"), "page_id")
        .collect()
    )
    assert pages
    for page in pages:
        headline = html.unescape(page.html.partition("<h1>")[2].partition("</h1>")[0])
        assert " ".join(headline.split()) in page.text and "track(" not in page.text
