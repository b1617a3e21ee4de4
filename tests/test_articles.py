"""Encyclopedia pages: made-up pages with missing end tags, nested tables and spans."""

from __future__ import annotations

import pytest

from tablecraft.functions.elements import read_elements
from tablecraft.functions.html import read_page
from tablecraft.plans import articles


def cells(html: str) -> list[tuple]:
    return [tuple(cell.values()) for cell in articles.page_cells(html)]


def test_facts_of_a_page_with_missing_end_tags():
    page = """<HTML><TITLE> An\n&Eacute;cole </TITLE><title>no</title><!-- <table class=toccolours><td>a<td>b<td>c<td>d</table> -->
    <script>'<i lang="la">no</i>'</script><i lang="fr">non</i><p><i LANG="la-x">Schola</i>
    <ul><li class="x toclevel-1"><span class=toctext>One</span><ul><li class=toclevel-2><b class=toctext>1.1</b></ul>
    <li class=toclevel-1><i><b class="toctext y">Two  &amp; more</i><li class=toclevel-11><b class=toctext>no</b></ul>
    <table class="my toccolours"><tr><td>Key<td>Value<tr><td>a<td>1<td>b<table><tr><td>inner</table><td>2</tr><td>a<td>3<td>odd</table>"""
    assert articles.page_facts(page) == {
        "title": "An École", "latin_name": "Schola", "headings": ["One", "Two & more"],
        "facts": [{"key": "a", "value": "3"}, {"key": "b", "value": "2"}]}
    assert articles.page_facts(None) == {"title": None, "latin_name": None, "headings": [], "facts": []}


def test_cells_in_every_place_they_span():
    page = """<table><tr></tr><tr><th>A<th colspan=2>B [1]</tr>
    <tr><td rowspan=2>x[12][]<td>1[a]<td></tr><tr><td colspan=3>y<tr><td>z</table>"""
    assert cells(page) == [
        (0, 1, 0, "A", "x"), (0, 1, 1, "B [1]", "1[a]"), (0, 1, 2, "B [1]", None),
        (0, 2, 0, "A", "x"), (0, 2, 1, "B [1]", "y"), (0, 2, 2, "B [1]", "y"), (0, 2, 3, None, "y"), (0, 3, 0, "A", "z")]


def test_spans_end_with_their_section_and_header_cells_reach_down():
    page = """<table><thead><tr><td rowspan=9>H<td>I<tbody><tr><td>a<td rowspan=0>b<tr><td>c<tbody><tr><td>d</table>
    <table><tr><th rowspan=2>H<th>I<tr><td>e</table>"""
    assert cells(page) == [(0, 1, 0, "H", "a"), (0, 1, 1, "I", "b"), (0, 2, 0, "H", "c"), (0, 2, 1, "I", "b"), (0, 3, 0, "H", "d"),
                           (1, 1, 0, "H", "H"), (1, 1, 1, "I", "e")]


def test_a_table_in_a_cell_is_a_table_of_its_own():
    page = "<table><tr><td>H<tr><td>out <table><tr><td>h<tr><td>in</table>er<tr><td>last</table><td>stray"
    assert cells(page) == [(0, 1, 0, "H", "out er"), (0, 2, 0, "H", "last"), (1, 1, 0, "h", "in")]


@pytest.mark.parametrize("page,text", [("<p>a</p><<![x>![y[ z>", "a<![y[ z>"), ("a<![if x]>b<![endif]>c", "abc"), ("a<!-- b <i>c</i>", "a"),
                                       ("a<![b", "a"), ("<b>" * 5000 + "deep", "deep"), ("a</td></li></table><li>b", "ab")])
def test_broken_pages_are_read(page, text):
    assert read_elements(page).text() == text
    assert read_page(page).title is None


def test_rows_of_the_tables(spark):
    page = "<title>t</title><table><tr><td>H<tr><td>v</table>"
    df = spark.createDataFrame([(1, page), (None, page), (2**60 + 1, None)], "article_id long, html string")
    facts = {r.article_id: r.title for r in articles.extract_facts(df).collect()}
    assert facts == {1: "t", None: "t", 2**60 + 1: None}
    assert sorted(map(tuple, articles.extract_cells(df).fillna(0).collect())) == [(0, 0, 1, 0, "H", "v"), (1, 0, 1, 0, "H", "v")]
    assert articles.extract_facts(df.limit(0)).count() == articles.extract_cells(df.limit(0)).count() == 0
