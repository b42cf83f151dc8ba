"""The layout of pages: table cells, visibility, and time in proportion to the page."""

import time

import pytest

from tandem.llm.html_text import extract_text, page_text


def test_cells_keep_their_lines():
    page = "<table><tr><td><h1>Title</h1><p>First<p>Second<ul><li>x<li>y</ul></td><td>side<br>bar</td></tr><tr><td>end<td>1</table>"
    assert page_text(page) == "\n".join(
        ["Title   side", "        bar", "First", "", "Second", "", "- x", "- y", "end     1"]
    )


def test_cells_span_columns():
    page = "<table><tr><td colspan=2>both<td>c<tr><td>a<td>bbb<td>ccc<tr><td colspan=900>a row as wide as the table<tr><td>1<td>2<td>3</table>"
    assert page_text(page) == "both    c\na  bbb  ccc\na row as wide as the table\n1  2    3"


def test_nested_tables():
    page = "<table><tr><td>out<td><table><tr><td>a<td>b<tr><td>c<td>d</table><tr><td>x<td>y</table> after"
    assert page_text(page) == "out  a  b\n     c  d\nx    y\n\nafter"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div style='visibility: hidden'>no <b style='visibility:visible'>yes</b> no</div>", "yes"),
        ("<div style='display:none'>no <b style='visibility:visible'>no</b></div>yes", "yes"),
        ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
        ("</p></td>yes</b><td colspan=x>no table", "yes\nno table"),
    ],
)
def test_visible_text(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("part", ["<blockquote>a", "<font><br>a", "<div><p>a", "<ul><li>a", "<table><tr><td>", "<b></i>"])
def test_deep_nesting_takes_no_quadratic_time(part):
    start = time.process_time()
    page_text(part * 8000)
    assert time.process_time() - start < 10


def test_pages_in_spark(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>a<p>b", "x"), (3, "<p>a<p>b", "x"), (None, "é&amp;", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "text", "text_"]
    assert sorted((r.text_ for r in found.collect())) == ["", "", "a\n\nb", "a\n\nb", "é&"]
    assert extract_text(pages.limit(0)).count() == 0
