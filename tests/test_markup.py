"""Tests for the HTML parsing rules. These run without Spark."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.tree import parse
from wakeline.functions.markup import REPLACEMENT_CHAR, PageBatch, ParseCache
from wakeline.functions.selectors import (
    CONCATENATED_TEXT,
    TEXT_NODES,
    SPACE_JOINED_TEXT,
    Elements,
    extract_fields,
    with_class,
)

TR = Elements("tr")
TD = Elements("td")
LINKS = Elements("a", "href")
HREFS = LINKS.each(LINKS.value_of("href"))


def read(extractor, *html):
    pages = PageBatch(pa.array(html, pa.binary()), ParseCache())
    return extractor.read(pages, pages.roots).to_pylist()


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        ("<TD> a <b>b</B>　c&nbsp;</Td>d", ["a b c"]),
        ("<td>a<td>b</td>c", ["a b c", "b"]),
        ("<b><td>a</b>b</td>", ["a"]),
        ("<td>a</p>b</td>", ["a b"]),
        ("<td/>a<td x=y/>b", ["", "b"]),
        ("<td>a<br>b</br>c<img></td>d", ["a b c"]),
        ("<td>a<!-- <td>x</td> -->b</td>", ["a b"]),
        ("<td>a<script>'</td><td>'</script>b<style>td>b{}</style></td>", ["a b"]),
        ("<script src='x'/><td>a</td><script><td>b", ["a"]),
        ("<td title='<!-- a>b <td>'>c</td>", ["c"]),
        ("<td>1 < 2 <3 &lt;b&gt; &yen;5 &#65; & x</td>", ["1 < 2 <3 <b> ¥5 A & x"]),
        ("<td>a<span class='cut", ["a"]),
        ("<td>a<!-- never closed </td><td>b", ["a"]),
        ("", []),
        (None, []),
    ],
)
def test_extracts_cell_text(html, cells):
    assert read(TD.each(SPACE_JOINED_TEXT), html) == [cells]


def test_link_targets_are_decoded_but_not_trimmed():
    html = """<A HREF=a/b><a href=' b '><a name=x><a href><a href="?a=1&amp;b&copy=2"><a href="c"""
    assert read(HREFS, html) == [["a/b", " b ", "", "?a=1&b&copy=2"]]


def test_class_tokens_match_whole_words():
    html = "<p class='x\tgood'>1</p><p class='goods'>2</p><p class=good>3</p><p id=good>4</p>"
    assert read(with_class("p", "good").each(CONCATENATED_TEXT), html) == [["1", "3"]]


def test_missing_element_returns_empty_values():
    third_row_extractor = TR.nth(
        2,
        extract_fields(
            text=CONCATENATED_TEXT, cells=TD.each(CONCATENATED_TEXT), count=TD.count()
        ),
    )
    assert read(third_row_extractor, "<tr><td>a</td></tr>") == [
        {"text": "", "cells": [], "count": 0}
    ]


def test_unclosed_elements_end_at_page_boundary():
    assert read(TD.each(CONCATENATED_TEXT), "<td>a<!--", "b--><td>c<", "td>d") == [
        ["a"],
        ["c<"],
        [],
    ]


def test_undecodable_text_is_replaced_without_affecting_adjacent_text():
    # Deliberately corrupt input: invalid UTF-8 and a 5,000-digit numeric character reference.
    html = b"<td>a\xff</td><td>&#" + b"9" * 5_000 + b";</td><td>\xc3</td><td>b</td>"
    assert read(TD.each(CONCATENATED_TEXT), html) == [
        ["a" + REPLACEMENT_CHAR, REPLACEMENT_CHAR, REPLACEMENT_CHAR, "b"]
    ]


FRAGMENTS = [
    *(
        "<tr>",
        "</tr>",
        "<td>",
        "<TD class='a > b'>",
        "</td >",
        "<td/>",
        "<b>",
        "</b>",
        "<br>",
    ),
    *('<a href="x&amp;y">', "<a title='<tr>' HREF=z>", "</a>", "<!DOCTYPE html>"),
    *(
        "<!-- <td> -->",
        "<script>a<b</td></script>",
        "text",
        " 1 < 2 ",
        "&nbsp;",
        "&#x31;",
        "一",
    ),
]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_selectors_match_reference_parser_on_malformed_html(documents):
    expected = [
        {
            "rows": [[cell.pieces for cell in row.all("td")] for row in tree.all("tr")],
            "hrefs": [link.attributes["href"] for link in tree.all("a")],
        }
        for tree in map(parse, documents)
    ]
    assert (
        read(extract_fields(rows=TR.each(TD.each(TEXT_NODES)), hrefs=HREFS), *documents)
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(list(b"<</>>!-='\" &#;atd\xff\xe3")), max_size=40).map(
        bytes
    )
)
def test_random_bytes_do_not_affect_next_page(random_bytes):
    assert read(TD.each(CONCATENATED_TEXT), random_bytes, "<td>a</td>")[1] == ["a"]
