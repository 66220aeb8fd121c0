"""Tests for HTML field extraction. The pages are synthetic, and many are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.functions.markup import parse_fields, parse_locations
from offerlens.operators.pages import LAYOUTS
from tests import brute_force
from tests.support import load

HTML_FRAGMENTS = [
    *(
        '<span id="productTitle">',
        "<SPAN ID=productTitle>",
        '<span id="producttitle">',
        '<span id="productTitle"/>',
    ),
    *(
        "<a id='sellerProfileTriggerId'>",
        '<span data-id="productTitle" class="aok-offscreen-alt">',
    ),
    *(
        '<span title="a > b"\nclass = "x  aok-offscreen\ty" >',
        '<h1 class="x-item-title__mainTitle">',
    ),
    *(
        '<div class="x-price-primary">',
        "<div>",
        "<span>",
        "<p>",
        "<b>",
        "<a href=/x/>",
        "<br>",
        "<img src=a.png />",
    ),
    *(
        "</span>",
        "</SPAN >",
        "</div>",
        "</a>",
        "</h1>",
        "</b>",
        "</p>",
        "</br>",
        "<!DOCTYPE html>",
    ),
    *(
        '<!-- <span id="productTitle"> -->',
        "<script>'<span id=productTitle></div>'</script>",
        "<style>a>b{}</style>",
    ),
    *(
        " Steel ",
        "Pot",
        "&amp;",
        "&nbsp;",
        "&#x20AC;5",
        "\n",
        "\u2009",
        "&lt;b&gt;",
        " > ",
    ),
]
MALFORMED_FRAGMENTS = ["&#", "&#x", "7" * 4400, "<", "=", '"']


def offer(channel: str, body: str | None) -> tuple[str, str, str]:
    fields = parse_fields(body or "", LAYOUTS[channel])
    seller = fields.get("seller", "Ebay" if channel == "ebay" else "N/A")
    return fields.get("product", "N/A"), seller, fields.get("price_raw", "Sold Out")


@pytest.mark.parametrize(
    ("channel", "body", "expected"),
    [
        (
            "amazon",
            """<script>var t='<span id="productTitle">decoy</span>';</script>
            <span id="productTitle"> Steel <b>Kettle</b> &amp; Lid </span><br>
            <a id="sellerProfileTriggerId"> Shop A </a>
            <span class="big aok-offscreen"> €1,299.00 </span><span class="aok-offscreen">€5.00</span>""",
            ("SteelKettle& Lid", "Shop A", "€1,299.00"),
        ),
        (
            "ebay",
            """<h1 class="x-item-title__mainTitle"> <span>Steel <b>Kettle</b></span> </h1>
            <div class="x-price-primary">from</div><span>shipping</span>
            <div class="x-price-primary"><p><span>EUR 12,99</span></p></div>""",
            ("Steel Kettle", "Ebay", "EUR 12,99"),
        ),
        ("amazon", "<html></html>", ("N/A", "N/A", "Sold Out")),
        ("amazon", '<span id="productTitle"></span>', ("", "N/A", "Sold Out")),
        (
            "amazon",
            '<h1><span id="productTitle">Pot</h1>after',
            ("Pot", "N/A", "Sold Out"),
        ),
        (
            "amazon",
            '<span id="productTitle">1 < 2 </i> l',
            ("1 < 2l", "N/A", "Sold Out"),
        ),
        (
            "amazon",
            '<span id="productTitle">Pot <b class="cut',
            ("Pot", "N/A", "Sold Out"),
        ),
        (
            "amazon",
            '<!-- never closed <span id="productTitle">Pot',
            ("N/A", "N/A", "Sold Out"),
        ),
    ],
)
def test_extracts_offer_fields(channel, body, expected):
    assert offer(channel, body) == expected


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(["amazon", "ebay"]),
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map("".join),
)
def test_matches_reference_parser_on_random_fragments(channel, body):
    assert offer(channel, body) == brute_force.parse_page_offer(channel, body)


def test_matches_reference_parser_on_sample_pages(sample_dir):
    for page in load(sample_dir, "page_responses"):
        assert offer(page["channel"], page["body"]) == brute_force.parse_page_offer(
            page["channel"], page["body"]
        )


@pytest.mark.parametrize(
    "piece",
    ["<span>", "</div>", "<p></b>", '<a b="', "<!--", "<script>", "<", "<a " + " " * 9],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    for channel in LAYOUTS:
        offer(channel, piece * 50_000 + "productTitle x-price-primary")
    parse_locations(piece * 50_000)
    assert time.process_time() - start_time < 5


def extract_elements_by_location(body: str) -> dict[str, str]:
    text, elements = parse_locations(body)
    return {
        location: text[start : start + length].decode()
        for location, _, start, length, _ in elements
    }


def test_locations_identify_text_elements_by_parent_child_selector_and_index():
    body = (
        '<main><div class="b a"><i id=p>&euro; <b>5</b></i><i id=p>later</i></div>long'
        + "<br>text" * 9
        + "</main>"
    )
    fields = {"div.a.b > i#p": "€ 5", "i#p > b": "5", "div.a.b > i#p[2]": "later"}
    assert extract_elements_by_location(body) == fields | {
        "main > div.a.b": "€ 5later",
        "main": "€ 5laterlong" + "text" * 9,
    }


def test_deeply_nested_text_is_stored_once():
    text, elements = parse_locations("<p>word" * 20_000)
    assert len(text) == 80_000 and len(elements) == 20_000


@pytest.mark.parametrize(
    ("digits", "expected"),
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "65", "A"), ("0" * 5000, "\ufffd")],
    ids=["too large", "padded", "zero"],
)
def test_decodes_character_references_of_any_length(digits, expected):
    assert offer("amazon", f'<span id="productTitle">&#{digits};</span>')[0] == expected


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS + MALFORMED_FRAGMENTS) | st.text(max_size=5),
        max_size=30,
    )
)
def test_parser_does_not_raise_on_malformed_html(fragments):
    body = '<span id="productTitle"><h1 class="x-item-title__mainTitle">' + "".join(
        fragments
    )
    assert all("product" in parse_fields(body, layout) for layout in LAYOUTS.values())
    extract_elements_by_location(body)
