"""Odd markup: tags left open, nested visibility and cells that span columns."""

import time

import pytest

from cdrlens.llm.page_text import parse, render


def text(html):
    return render(parse(html))


@pytest.mark.parametrize("piece", ["<a ", "<a title='x ", '<a title="', "<p ='", "</a ", "< a", "<!x "])
def test_a_page_of_open_tags_takes_no_time(piece):
    start = time.perf_counter()
    text("Hello" + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 2


def test_text_before_an_open_tag_stays():
    assert text("One<p>Two<a href='x'>three</a> <b class=") == "One\n\nTwothree"
    assert text("<p class=it's>One<p title=\"a>b\">Two") == "One\n\nTwo"


def test_visible_text_inside_hidden_text_stays():
    page = "a <div style='visibility:hidden'>b <i style='visibility: visible'>c</i> d<ul><li>e</ul></div>f"
    assert text(page) == "a\nc\n\nf"
    assert text("a <div style='display:none'>b <i style='visibility:visible'>c</i></div>") == "a"


def test_cells_over_several_columns():
    page = "<table><tr><th colspan=2>Name<th>Qty<tr><td>Fig<td>dried<td>3<tr><td colspan=9>In all: four kinds of fruit</table>"
    assert text(page) == "Name        Qty\nFig  dried  3\nIn all: four kinds of fruit"
    assert text("<table><tr><td colspan=0>a<td colspan=x>b</table>") == "a  b"
