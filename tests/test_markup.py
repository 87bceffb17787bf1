"""Test HTML extraction on handwritten pages and against a full parse tree built with Python's HTMLParser."""

import random
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from tests.support import assert_rows, at, card, page, table
from townsift.operators import extract
from townsift.plans.crawl_health import card_field_coverage
from townsift.sources.markup import VOID_ELEMENTS, Field, Selection, read_pages
from townsift.sources.tables import create_local_table

RESULT_PAGE = """
<span class="results-context-header__job-count">1,024+</span>
<ul class="nav"><li>Home</li></ul>
<ul class="wide jobs-search__results-list">
  <li><div class="base-card featured" data-entity-urn="urn:x:job:101">
    <a class="base-card__full-link" href="https://jobs.example.com/101?a=1&amp;b=2"></a>
    <h3 class="base-search-card__title"> Data Engineer </h3>
    <h4 class="base-search-card__subtitle"><a>Nuts &amp; Bolts</a></h4><br>
    <span class="job-search-card__location">Paris</span>
  </div></li>
  <li><h3 class="base-search-card__title">Analyst</h3></li>
  <li></li>
</ul>
"""

# Synthetic fragments for generating deliberately malformed HTML.
FRAGMENTS = [
    *("<li>", "<li>", "<LI class=x>", "</li>", "</Li >", "<li/>"),
    *("<ul>", '<ul class="a\tk">', "<ul class='K'>", "</ul>"),
    *(
        "<div>",
        "</div>",
        "<b>",
        "</b>",
        "</em>",
        "<br>",
        "<br/>",
        "</br>",
        '<img alt="a > b">',
        "<a>",
        "</a>",
    ),
    *(
        '<a class="k" HREF="/x?a=1&amp;b=&#50;">',
        "<a class=k href>",
        "<a class=k href=/y/>",
        "<a class='kk' href='n'>",
    ),
    *('<a class="x&#32;&#107;">', '<a title="<li>" class=k>', "<3"),
    *(
        "<!-- <li> -->",
        "<script>s = '<li></ul>'</script>",
        "<STYLE>li>a{}</STYLE>",
        "<!DOCTYPE html>",
        "<?x y?>",
    ),
    *(
        "text",
        " ",
        "\n",
        "a < b",
        "&lt;li&gt;",
        "&nbsp;",
        "&eacute;",
        "😀",
        "it's",
        '"',
    ),
]


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, selector):
        tag, _, class_name = selector.partition(".")
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and (
                    not class_name
                    or class_name in child.attributes.get("class", "").split()
                ):
                    yield child
                yield from child.find_all(selector)

    def text(self):
        parts = (
            child.text() if isinstance(child, Node) else child
            for child in self.children
        )
        return "" if self.tag in ("script", "style") else "".join(parts)


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Node("", {})]
        self.feed(html)
        self.close()

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(
            Node(tag, {name: value or "" for name, value in attrs})
        )

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def read(html_pages, selection):
    """Return the records extracted from each page. Uses a sliced Arrow array to catch reads outside the slice."""
    (records,) = read_pages(
        pa.array(["<li>before", *html_pages, "after</li><li>"])[1:-1], [selection]
    )
    return [
        [tuple(record.values()) for record in page_records]
        for page_records in records.to_pylist()
    ]


def extract_texts(html):
    first_records, second_records = read(
        [html, html], Selection("li", {"text": Field()})
    )
    assert first_records == second_records
    return [text for (text,) in first_records]


def pages(spark, *html_pages):
    return create_local_table(
        spark, enumerate(html_pages), "page_id bigint, html string"
    )


def test_extraction_matches_reference_parser_on_random_malformed_html():
    rng = random.Random(1)
    link_selection = Selection(
        "li", {"text": Field("a.k"), "href": Field("a.k", "href")}, container="ul.k"
    )
    html_pages = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(5000)
    ]
    for html, *actual in zip(
        html_pages,
        read(html_pages, Selection("li", {"text": Field()})),
        read(html_pages, link_selection),
        strict=True,
    ):
        root = Tree(html).open[0]
        container = next(root.find_all("ul.k"), Node("", {}))
        anchors = [
            next(item.find_all("a.k"), None) for item in container.find_all("li")
        ]
        assert actual == [
            [(item.text(),) for item in root.find_all("li")],
            [
                (
                    (anchor.text(), anchor.attributes.get("href"))
                    if anchor
                    else (None, None)
                )
                for anchor in anchors
            ],
        ], html


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<li>a<li>b</li>c", ["abc", "b"]),
        ("<div><li>a</div>b", ["a"]),
        ("<li>a<li", ["a"]),
        ('<li>a<li class="x>b', ["a"]),
        ("<li>a</l", ["a"]),
        ("<li>a<!-- b <li>c", ["a"]),
        ("<li>a<script>b<li>c", ["a"]),
        ("<li>a<script/>b", ["ab"]),
        ("<li>&am<b>p;</b>", ["&amp;"]),
        pytest.param(
            f"<li>&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="endless entities"
        ),
        (None, []),
    ],
)
def test_parses_truncated_and_unbalanced_html(html, expected):
    assert extract_texts(html) == expected


def test_fuzzed_input_does_not_raise_or_leak_across_pages():
    rng = random.Random(2)
    fragments = [
        *FRAGMENTS,
        *"<<<>>/=\"'&#;!-? \x00é",
        "<!--",
        "-->",
        "<script",
        "</script",
        "<li",
        "<a class",
    ]
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ]
    selection = Selection("li", {"text": Field(), "href": Field("a.k", "href")})
    assert read(html_pages, selection) == [
        read([html], selection)[0] for html in html_pages
    ]


def test_preserves_url_parameters_that_resemble_html_entities():
    link_selection = Selection("a", {"href": Field(attribute="href")})
    assert read(['<a href="?a&copy=2&region=x&amp;b=&copy;">'], link_selection) == [
        [("?a&copy=2&region=x&b=©",)]
    ]


@pytest.mark.parametrize(
    "htmls", [[], [None], ["", "no markup"], ["<"], ["<!-- only -->"]]
)
def test_batches_without_elements_yield_no_records(htmls):
    assert read(htmls, extract.JOB_CARDS.selection) == [[] for _ in htmls]


def test_parses_large_deeply_nested_page_completely():
    assert extract_texts(
        "<div>" * 50_000 + "<p>filler</p>" * 50_000 + "</em>" * 50_000 + "<li>last"
    ) == ["last"]


def test_extracts_offer_count_items_and_cards_from_result_page(spark):
    pages_df = pages(spark, RESULT_PAGE)
    assert_rows(extract.offer_counts(pages_df), [(0, 1024)])
    assert extract.extract_list_items(pages_df).count() == 4
    assert_rows(
        extract.limit_items_per_page(extract.extract_list_items(pages_df), 1),
        [(0, 0, "Home")],
    )
    assert (
        extract.extract_list_items(
            pages_df, container=extract.RESULTS_LIST_SELECTOR
        ).count()
        == 3
    )
    assert_rows(
        extract.job_cards(pages_df),
        [
            (
                0,
                0,
                "101",
                "Data Engineer",
                "Nuts & Bolts",
                "Paris",
                "https://jobs.example.com/101?a=1&b=2",
            ),
            (0, 1, None, "Analyst", None, None, None),
            (0, 2, None, None, None, None, None),
        ],
    )


def test_offer_count_is_zero_when_missing_and_null_when_unparseable(spark):
    pages_df = pages(
        spark,
        page(),
        None,
        page(offers="1.5K"),
        page(offers="many"),
        page(offers="<b>2</b><!--7-->&#43;"),
    )
    assert_rows(extract.offer_counts(pages_df), enumerate([0, 0, 15, None, 2]))


def test_cards_per_page_deduplicates_pages_but_not_cards(spark):
    pages_df = pages(spark, page(card(1), card(1), card()), None)
    assert_rows(
        extract.cards_per_page(pages_df.union(pages_df), key="page_id"),
        [(0, 3, 1), (1, 0, 0)],
    )


def test_chunked_parsing_of_large_batch_does_not_drop_or_truncate_pages(
    spark, small_parser
):
    html_pages = [
        None,
        "",
        *(" " * 100_000 + page(*[card(1, "Cook")] * count) for count in range(2, 50)),
    ]
    html_pages += [" " * 3_000_000 + page(*[card(1, "Cook")] * 50), None]
    pages_df = table(
        spark,
        "search_pages",
        [(n, 1, 1, None, at(days=n), at(), html) for n, html in enumerate(html_pages)],
    )
    card_counts = [index if html else 0 for index, html in enumerate(html_pages)]
    expected = [
        (at(days=day).date(), 1, int(n == 0), n, 0, 0, n, n, n)
        for day, n in enumerate(card_counts)
    ]
    assert_rows(card_field_coverage(pages_df.coalesce(1)), expected)


def test_job_cards_supports_custom_layout(spark):
    layout = extract.CardLayout(
        "ol.hits", {"name": Field("em"), "link": Field("a", "data-to")}
    )
    pages_df = pages(
        spark, '<ol class="hits"><li><em> Cook </em><a data-to=" /1"></a></li></ol>'
    )
    assert_rows(extract.job_cards(pages_df, layout=layout), [(0, 0, "Cook", " /1")])


def test_rejects_selectors_other_than_tag_and_class():
    with pytest.raises(ValueError, match="selector"):
        Selection("ul > li", {"text": Field()})
