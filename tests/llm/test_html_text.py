import time

import pytest
from rivulet.llm.html_text import extract_text, html_to_text

CASES = {
    "<title>T</title><p>One <b>two<p>three": "One two\n\nthree",
    "<div>a</div><div>b</div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z": "- a\n- b\n  1. x\n  2. y\n\nz",
    "<table><tr><td>a<td>bbb<tr><th>cccc<td>漢字</table>": "a     bbb\ncccc  漢字",
    "<table><tr><td>a<table><tr><td>in</table><td>b</table>": "a   b\n\nin",
    "a<script>if (1 < 2) '</p>'</script><style>x</style><!-- <p>no --><div hidden>no</div><p style='display: none'>no</p>b": "ab",
    "<pre>a\n  b</pre>&lt;&amp;&eacute;&#x41;": "a\n  b\n\n<&éA",
    "x < y <b>bold</b": "x < y bold",
    "": "",
    "  \n <p> </p> ": "",
    "<dl><dt>t<dd>d</dl>": "t\n  d",
    "<td>stray</td> text</div></p>": "stray text",
    "<head><title>T</title><p>Hello<p>you": "Hello\n\nyou",
    "<html><head>\n<meta charset=x><style>s</style>\n<template><p>no</template> Hello <b>you</b>": "Hello you",
    "<head><head><td>Hello": "Hello",
    "<div class=\"a\"\">text <a href=\"x\">link</a> end": "text link end",
    "<table><tr><th colspan=2>two<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>e<td>f</table>": "two   C\na  b  c\n   e  f",
    "<table><tr><td>" + "word " * 12 + "<td>x<tr><td>a<td>y</table>":
        "word word word word word word word word  x\nword word word word\na                                        y",
    "<svg><title>t</title><defs><text>no</text></defs><text>Label</text></svg><dialog>no</dialog><dialog open>yes</dialog>": "Label\nyes",
    "<a href=/o'brien>one</a> two <a href='x'>three</a>": "one two three",
    "<a title = \"x > y\" rel='>'>one</a> <a b==\">two</a> <a b=>\"three\"</a>": "one two \"three\"",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert html_to_text(html) == CASES[html]


def test_deep_and_broken_markup():
    deep = html_to_text("<div><b>" * 20_000 + "text" + "<table><tr><td>" * 300 + "cell")
    assert deep.split() == ["text", "cell"]
    assert html_to_text("<a href=\"x" + "<p>y" * 50).count("y") > 0


@pytest.mark.parametrize("part", ["<b><div>a</div> ", "<li><i>x", "<table><tr><td>x", "<p><b>x", "</i>x<i>", "<tr><td rowspan=99>x<td colspan=9>"])
def test_time_grows_with_the_page_whatever_is_left_open(part):
    def steps(times):
        start = time.process_time()
        html_to_text("<table>" * ("<t" in part) + part * times)
        return time.process_time() - start

    steps(100)
    assert steps(6000) < 3 * 4 * steps(1500) + 0.5


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None), (None, "", "")],
                                  "page_id bigint, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted(
        [(1, "a"), (1, "a"), (2, ""), (None, "")], key=str)
    assert extract_text(pages.limit(0)).count() == 0
