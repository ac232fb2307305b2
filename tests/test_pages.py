"""Tests for link extraction against Python's HTML parser and RFC 3986. All pages are synthetic."""

import random
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

from pyspark.sql.functions import col

from linkloom.functions.markup import extract_hrefs, extract_link_tags
from linkloom.jobs.conversions import extract_page_links
from linkloom.operators.pages import extract_links
from linkloom.sources.edge_lists import split_valid_edge_lines
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.text import read_lines
from tests.support import to_multiset, frame, physical_plan

BASE_URL = "http://a.example/b/c/d;p?q"
HTML_FRAGMENTS = [
    *(
        "<a href=/1>",
        '<A HREF = "/2>">',
        "<a\nid='href=no'href='/3' href=/no/>",
        "<a/href=/4>",
    ),
    *(
        "<a name=x>",
        "<a x-href=/no hreflang=en>",
        "<a href>",
        "<abbr href=/no>",
        "</a href=/no>",
    ),
    *(
        "<!-- <a href=/no> -->",
        "<!DOCTYPE html>",
        "<?x <a href=/no>",
        "<p title='<a href=/no>'>",
    ),
    *(
        "<script>'<a href=/no></scripts><!--'</SCRIPT >",
        "<style media=a><a href=/no></style>",
    ),
    *(
        "<scripted>",
        "1 < 2 ",
        "it's \"text",
        "<base href=/no>",
        "<a href=a'b>",
        "<a href=''>",
    ),
]


class AnchorHrefParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.found = []
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        if tag == "a":
            self.found += [value or "" for name, value in attributes if name == "href"][
                :1
            ]


def collect_hrefs(spark, pages):
    pages_df = frame(spark, enumerate(pages), "n INT, html STRING")
    href_rows = pages_df.select(
        "n", extract_hrefs(extract_link_tags(col("html")), "a")
    ).collect()
    return [hrefs for _, hrefs in sorted(href_rows)]


def resolve_link_targets(spark, references):
    rows = [
        (n, BASE_URL, f'<a href="{reference}">')
        for n, reference in enumerate(references)
    ]
    link_rows = extract_links(frame(spark, rows, SCHEMAS["pages"])).collect()
    return dict.fromkeys(references) | {
        references[row.page_id]: row.dst for row in link_rows
    }


def test_extracted_hrefs_match_html_parser(spark):
    rng = random.Random(0)
    suffixes = ["", "<a href='/cut>", "<!-- <a href=/no>", "<script><a href=/no>"]
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=8)) + rng.choice(suffixes)
        for _ in range(500)
    ]
    assert collect_hrefs(spark, pages) == [
        AnchorHrefParser(page).found for page in pages
    ]


def test_character_references_are_decoded_once(spark):
    decoded_by_href = {
        "&amp;amp;&AMP&eacute;&NotEqualTilde;": "&amp;&é≂̸",
        "?a=1&copy=2&copyright&copy 3&unknown;&": "?a=1&copy=2&copyright© 3&unknown;&",
        "&#65;&#x1F600;&#X42&#00067z&#128;": "A\U0001f600BCz€",
        "&#0;&#xD800;&#99999999999999999999;&#;": "���&#;",
    }
    actual = collect_hrefs(spark, [f"<a href='{href}'>" for href in decoded_by_href])
    assert actual == [[decoded] for decoded in decoded_by_href.values()]


def test_references_resolve_per_rfc_3986(spark):
    examples = """g ./g g/ /g //g/ ?y g?y #s g#s ;x . ./ .. ../ ../g ../.. ../../g ../../../../g
        /./g /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h g;x=1/../y g?y/../x g#s/../x""".split()
    expected = {
        reference: urldefrag(urljoin(BASE_URL, reference)).url for reference in examples
    }
    expected |= dict.fromkeys(
        ["g:h", "http:g", "mailto:x", "//", "http://u@:80/", "ftp://h/"]
    )
    expected |= {
        "": BASE_URL,
        "?": "http://a.example/b/c/d;p?",
        "x//y/../z": "http://a.example/b/c/x//z",
        " \tHTTPS://User@B.Example:443?Q=É#f\n": "https://User@b.example:443/?Q=É",
        "//[::1]/A b\tc/../D e": "http://[::1]/D%20e",
    }
    assert resolve_link_targets(spark, list(expected)) == expected


def test_huge_tags_and_comments_do_not_cause_stack_overflow(spark):
    pages = [
        "<a " + "x='1' " * 50_000 + "href=/1>",
        "<!--" + "- " * 200_000 + "--><a href=/2>",
    ]
    assert collect_hrefs(spark, [*pages, "<a " * 100_000]) == [["/1"], ["/2"], []]


def test_extract_page_links_writes_edge_list_and_quarantines_invalid_pages(
    spark, tmp_path
):
    html_with_base = (
        "<a href=x><base target=t><base href=//b.example/d/><base href=/no><a href=x#2>"
    )
    valid_rows = [
        (1, "HTTP://A.example#top", html_with_base),
        (2, "http://a.example/", "<a href=#>"),
    ]
    invalid_rows = [
        (3, None, ""),
        (4, "ftp://a.example", "<a href=http://b.example>"),
        (5, BASE_URL, None),
    ]
    pages_df = frame(spark, valid_rows + invalid_rows, SCHEMAS["pages"])
    version = extract_page_links(pages_df, str(tmp_path))
    home_url = "http://a.example/"
    expected_links = [
        (1, home_url, "http://b.example/d/x", 2),
        (2, home_url, home_url, 1),
    ]
    assert to_multiset(version.read("links")) == Counter(expected_links)
    edges_df = split_valid_edge_lines(
        read_lines(spark, version.folder("edges")), for_state=True
    ).accepted
    assert to_multiset(edges_df) == {link[1:3]: link[3] for link in expected_links}
    assert to_multiset(version.read("quarantine").drop("problem")) == Counter(
        invalid_rows
    )
    assert "Exchange" not in physical_plan(extract_links(pages_df))
