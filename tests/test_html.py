"""Plain pages give the same tree whichever way they are read. The pages are made up for the tests."""

import gc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from venuekit.functions import html

PIECES = st.sampled_from([
    "<div>", "</div>", '<DIV class="a b"  ID="x">', "<br>", "<br/>", "<p/>", '<a href="/m?a=1&amp;b=2&copy" href="z">', "</a>", "</x>", "<input disabled>", "</div >",
    '<use xlink:href="#i"></use>', "text ", "&lt;b&gt; &amp; &eacute;", "a > b", " ", "\n", "&", "&amp", "<h1\nid=\"q\"\t>", "</h1>", "<b data-a=\"\">", "é", "<title>A &amp; b</title>", "</title>",
])
ODD = st.sampled_from(["<!-- <div> -->", "<script>if (a<b) '<p>'</script>", "<a href=x/>", "<a href='y'>", "a < b", "<", "<title>&lt;<b></title>", "<title>", "<title/>", "<![CDATA[x]]>", '<p title="a>b">', "<!doctype html>"])


def outline(node):
    """The tree as nested tuples, neighbouring texts joined."""
    children = []
    for child in node.children:
        if isinstance(child, str) and children and isinstance(children[-1], str):
            children[-1] += child
        else:
            children.append(child if isinstance(child, str) else outline(child))
    return node.tag, node.attrs, children


@settings(max_examples=1500, deadline=None)
@given(st.sampled_from(["", "<!DOCTYPE html>"]), st.lists(PIECES, max_size=12).map("".join))
def test_plain_pages_are_read_alike(start, page):
    page = start + page
    plain = html._parse_plain(page)
    assert plain is not None and outline(plain) == outline(html._parse_any(page))


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECES | ODD, max_size=8).map("".join))
def test_any_page_gives_the_tree_of_the_full_parser(page):
    assert outline(html.parse(page)) == outline(html._parse_any(page))


@pytest.mark.parametrize("page", ["<div><p>a<b>b</b></p></div>", "<!-- note --><div><p>a<b>b</b></p></div>"])
def test_a_tree_is_freed_without_the_cycle_collector(page):
    html.parse(page)
    gc.collect()
    gc.disable()
    try:
        html.parse(page)
        assert gc.collect() == 0
    finally:
        gc.enable()
