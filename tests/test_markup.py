"""Tests that the parser's fast path for plain tags matches the standard HTML parser."""

import subprocess
import sys
from collections import defaultdict
from html.parser import HTMLParser
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tenderlake.operators import markup
from tenderlake.operators.markup import Region, Selector

# Synthetic HTML fragments, both well-formed and malformed.
HTML_FRAGMENTS = [
    *"<div> </div> <P> </p> <span> </SPAN> <br> <br/> <td> <table> <li> </b>".split(),
    *"<script> </script> <style> </style> <title> </title> <!-- --> <![ <? </".split(),
    *"< > & \" ' = &amp; &#65; &nbsp я".split(),
    *[
        '<div class="a  b">',
        '<a HREF="1" href="2" >',
        '<a\ntitle="x=y">',
        '<a title="">',
        " ",
    ],
    *[
        '<a title="&lt;">',
        '<a title="a>b">',
        '<a title="<b>">',
        "<a b c='d'>",
        '<a b="',
        "</p >",
    ],
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_fast_path_matches_standard_parser(html):
    with mock.patch.object(markup._Parser, "_plain_tags", defaultdict(lambda: None)):
        expected = Region.of_page(html)
    assert Region.of_page(html) == expected


def test_only_irregular_tags_fall_back_to_standard_parser():
    rows_html = '<div class="row"><span>я</span></div>' * 100
    with mock.patch.object(
        HTMLParser,
        "parse_starttag",
        autospec=True,
        side_effect=HTMLParser.parse_starttag,
    ) as mock_parse_starttag:
        page = Region.of_page(f"{rows_html}<input disabled>{rows_html}")
    assert [page.text(row) for row in page.find(Selector("div", "row"))] == ["я"] * 200
    assert mock_parse_starttag.call_count == 1


def test_pickled_parser_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['tenderlake'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<p><b>a</b></p>').texts)"
    )
    parser = cloudpickle.dumps(Region.of_page)
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=parser).strip()
        == b"['a']"
    )
