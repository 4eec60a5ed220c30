"""Test visible text extraction on synthetic HTML pages, many of them deliberately malformed."""

import random
import re
from collections import Counter

import pytest

from tests.llm.made_up import with_conflicting_columns
from tests.support.compare import tuples
from tests.support.datasets import create_df
from tillwise.llm import html_text, queries
from tillwise.llm.html_layout import render
from tillwise.llm.html_tree import parse_html

PAGE_SCHEMA = "page_id long, url string, html string"


def html_to_text(html: str) -> str:
    return render(parse_html(html)[0])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("a  b\n<b> c</b><i>d </i> e", "a b cd e"),
        (
            "<h1>T</h1>a<div>b</div><div><div>c</div></div><p>d</p><p></p>e",
            "T\n\na\nb\nc\n\nd\n\ne",
        ),
        ("a<br>b<br><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
        ("x<pre>\n a  b\n\n  <b>c</b></pre>y", "x\n\n a  b\n\n  c\n\ny"),
        ("<blockquote>a<br>b</blockquote>", "  a\n  b"),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; a&nbsp;&nbsp;b &no;",
            "<p> &amp; ééé a  b &no;",
        ),
        ('1 < 2 <a title="a > b" href=x/>link</a> <', "1 < 2 link <"),
        (
            "<span style='display:block'>a</span>b<div style='display: inline'>c</div>",
            "a\nbc",
        ),
    ],
)
def test_spacing(html, expected):
    assert html_to_text(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<p><b>b<div>c</b>d</div>", "a\n\nb\n\ncd"),
        ("<b>a<div>b</b>c</div>d", "a\nbc\nd"),
        ("<head><title>t</title><meta charset=x>a</p>b</div></body>c", "a\n\nbc"),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", "b\n\n* d"),
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
            "* a\n  9. b\n  10. c\n      d\n* e",
        ),
        ("<ol><li>a<li value=7>b<li>c", "1. a\n7. b\n8. c"),
        ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
        ("<select><option>a<option>b</select>", "a\nb"),
    ],
)
def test_implied_tags_and_lists(html, expected):
    assert html_to_text(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<!DOCTYPE html><script>"</p>"</SCRIPT ><!-- <p>x -->a<style>p{}</style><!-- open',
            "a",
        ),
        ("<template><p>x</template><noscript>x</noscript><dialog>x</dialog>a", "a"),
        (
            "<div STYLE='color:red; DISPLAY : none'><p style='display:block'>x</div>a",
            "a",
        ),
        ("<p style='visibility:hidden'>x<b style='visibility:visible'>a</b>x", "a"),
        ("<details><summary>a</summary>x</details><details open>b</details>", "a\nb"),
        (
            "<i class='k j'>x</i><b id=z>x</b><b class=k>a</b><style>i.j,#z{display:none}</style>",
            "a",
        ),
        (
            "<style>@media print{p{display:none}} /* p{display:none} */</style><p aria-hidden>a",
            "a",
        ),
        ("<svg><title>x</title><defs/><text>a</text></svg>", "a"),
    ],
)
def test_visibility(html, expected):
    assert html_to_text(html) == expected


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        ("nav b {display:none}", "a d"),
        ("nav > b {display:none}", "a c d"),
        ("nav > * > b, u > i {display:none}", "a b d"),
        (".x.y {display:none}", "a c d"),
        ("[data-state='off'] {display:none}", "a b d"),
        ("B[data-state] {display:none}", "a b"),
        ("#top b {display:inline} .x {display:none}", "a b c"),
        (".y {display:none} .x {display:inline}", "a b c d"),
        ("b {display:none !important} #top .x {display:inline}", "a"),
        (
            "@media screen {i {display:none}} @media (max-width:9px) {b {display:none}}",
            "a b d",
        ),
        ("@import 'more.css'; <!-- i {display:none} -->", "a b d"),
        ("u:not(.k, .x, .j), i {display:none}", "a b d"),
        ("b:hover, b + i, b::after, {display:none}", "a b c d"),
    ],
)
def test_css_selectors_and_cascade(sheet, expected):
    body = """<nav id=top>a <b class="x y">b</b> <i><b class=x data-state=off>c</b></i></nav>
        <b class=x data-state=on>d</b>"""
    assert html_to_text(f"<style>{sheet}</style>{body}").split() == expected.split()


@pytest.mark.parametrize(
    "html",
    [
        "<style media=print>p {display:none}</style><p>a",
        "<template><style>p {display:none}</style></template><p>a",
        "<style>p {display:block !important}</style><p style='display:none'>a",
        "<style>#k {display:none}</style><p id=k style='display:block'>a",
        "<svg><title/><style/></svg>a",
        "<svg><defs><p>a",
        "<desc>a</desc>",
        "<math><mi>a</mi><annotation>x</annotation></math>",
        "<input type=submit value=a><input type=Hidden value=x><input type=password value=x>",
    ],
)
def test_visible_text_is_not_treated_as_hidden(html):
    assert html_to_text(html) == "a"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<ol reversed><li>a<li hidden>x<li>b", "2. a\n1. b"),
        ("<ol type=a start=26><li>a<li>b<li value=0>c", "z. a\naa. b\n0. c"),
        ("<ol type=I start=1994><li>a<ul><li>b", "MCMXCIV. a\n         * b"),
        ("<ul style='list-style-type: none'><li>a<li>b", "a\nb"),
        ("<p style='white-space: pre-line'>a   b\n  c", "a b\nc"),
    ],
)
def test_list_styles_and_preserved_line_breaks(html, expected):
    assert html_to_text(html) == expected


def test_long_selector_on_deeply_nested_page_does_not_backtrack():
    assert (
        html_to_text(f"<style>p {'div ' * 40}{{display:none}}</style>{'<div>' * 100}a")
        == "a"
    )


def test_table_cells_are_aligned():
    html = """<table><caption>Stock</caption>
        <tr><th>Item<th>Size<th>Price
        <tr hidden><td>a very long hidden row
        <tr><td rowspan=2>Kettle<td>large<br>steel<td>40
        <tr><td>小<td>9
        <tr><td colspan=2>All together now<td>49
    </table>after"""
    assert html_to_text(html).split("\n") == [
        "Stock",
        "Item    Size      Price",
        "Kettle  large     40",
        "        steel",
        "        小        9",
        "All together now  49",
        "",
        "after",
    ]


def test_nested_tables_text_outside_cells_and_oversized_cells():
    nested_html = (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></td>stray</table>"
    )
    assert html_to_text(nested_html) == "stray\na  b   c\n   dd  e"
    wide_text = html_to_text(
        f"<table><td>{'x' * 5000}<td>y<tr><td colspan=999999999>a<td>b"
    )
    assert wide_text.split("\n") == ["x" * 5000 + "  y", "a" + " " * 84 + "b"]


@pytest.mark.parametrize(
    "markup",
    ["<div>", "<ul><li>", "<table><td>", "<b>", "</i>", "<a href='", "<!--", "&#9"],
)
def test_handles_deep_nesting_and_unclosed_markup(markup):
    assert html_to_text("first " + markup * 5_000 + "9" * 5_000).startswith("first")


def test_tag_soup_preserves_all_words():
    rng = random.Random(10)
    tags = "p div b a h1 h2 ul ol li dl dd pre br select option".split()
    tags += "table caption tbody tr td th".split()
    for length in [*range(300), 3_000, 3_000]:
        tag_prefixes = ["", "", "/"] if length < 3_000 else [""]
        html = "".join(
            f"<{rng.choice(tag_prefixes)}{rng.choice(tags)}> w{n} "
            for n in range(length)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", html_to_text(html)))) == list(
            range(length)
        ), html


@pytest.mark.parametrize("copies", [0, 2])
def test_extracts_text_for_every_row(spark, copies):
    long_page = "<title> A\n title </title>" + "<p>word" * 30_000
    rows = [
        (1, "u", long_page),
        (2, None, None),
        (None, "u", ""),
        (4, "u", "plain\0"),
    ] * copies
    result_df = html_text.extract_text(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    )
    expected = [
        (1, "u", "A title", "\n\n".join(["word"] * 30_000)),
        (2, None, None, ""),
        (None, "u", None, ""),
        (4, "u", None, "plain"),
    ]
    assert Counter(tuples(result_df)) == Counter(expected * copies)


def test_strips_markup_and_preserves_headings_in_sample_pages(spark, sample):
    pages = queries.page_texts(spark, sample).collect()
    assert len(pages) == spark.read.parquet(f"{sample}/pages.parquet").count()
    assert all(page.title in page.text and "</" not in page.text for page in pages)
