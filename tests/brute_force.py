"""Pure Python reference implementations of logic SQL cannot express, written for clarity and without library code."""

import json
import math
import re
from decimal import Decimal
from html.parser import HTMLParser

from tests.support import US

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class ParsedPage(HTMLParser):
    """Parses a page into its elements in document order, each with its ancestors and text fragments."""

    def __init__(self, body: str | None):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        selectors = {
            tag,
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        }
        self.elements.append(
            {"tag": tag, "names": selectors, "ancestors": list(self.open), "pieces": []}
        )
        if tag not in _VOID_TAGS:
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        matching_indices = [
            i for i, element in enumerate(self.open) if element["tag"] == tag
        ]
        if matching_indices:
            del self.open[matching_indices[-1] :]

    def handle_data(self, data):
        if self.open and self.open[-1]["tag"] not in ("script", "style"):
            for element in self.open:
                element["pieces"].append(data)

    def text(
        self,
        selectors: set[str],
        default: str | None,
        inside: set[str] | None = None,
        tight: bool = False,
    ):
        for element in self.elements:
            if selectors <= element["names"] and (
                not inside or any(inside <= a["names"] for a in element["ancestors"])
            ):
                return "".join(
                    fragment.strip() if tight else fragment
                    for fragment in element["pieces"]
                ).strip()
        return default


def parse_page_offer(channel: str, body: str | None) -> tuple[str, str, str]:
    """Extract the product, seller and price text from a page."""
    page = ParsedPage(body)
    if channel == "amazon":
        return (
            page.text({"span", "#productTitle"}, "N/A", tight=True),
            page.text({"a", "#sellerProfileTriggerId"}, "N/A", tight=True),
            page.text({"span", ".aok-offscreen"}, "Sold Out", tight=True),
        )
    price = page.text({"span"}, "Sold Out", inside={"div", ".x-price-primary"})
    return page.text({"h1", ".x-item-title__mainTitle"}, "N/A"), "Ebay", price


def expected_page_offers(
    channel: str, urls: list[dict], responses: list[dict]
) -> list[tuple]:
    """Return request id, product, seller and price text for each URL of a channel whose latest fetch had no error."""
    sorted_responses = sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    )
    latest_by_url = {
        row["url"]: row for row in sorted_responses if row["channel"] == channel
    }
    return [
        (request["request_id"], *parse_page_offer(channel, response["body"]))
        for request in sorted(urls, key=lambda row: row["request_id"])
        if request["channel"] == channel
        and (response := latest_by_url.get(request["url"]))
        and not response["fetch_error"]
    ]


def expected_catalog_offers(catalog: list[dict], searches: list[dict]) -> list[tuple]:
    """Return the product, seller and price of the offers for each catalog row with a valid search response."""
    sorted_searches = sorted(
        searches, key=lambda row: (row["fetched_at"], row["search_id"])
    )
    latest_by_query = {row["search_text"]: row for row in sorted_searches}
    offers = []
    for row in sorted(catalog, key=lambda row: row["catalog_id"]):
        if None in (row["product"], row["catalog_url"], row["our_price"]) or math.isnan(
            row["our_price"]
        ):
            continue
        snippets = _hit_snippets(
            latest_by_query.get("site:vergleich.example " + row["product"])
        )
        if snippets is None:
            continue
        for price_text in re.findall(
            r"[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}", "".join(snippets[:1])
        )[:1]:
            offers.append(
                (
                    row["product"],
                    "Idealo marketplace",
                    int(re.sub(r"\D", "", price_text)) / 100,
                )
            )
        offers.append((row["product"], US, row["our_price"]))
    return offers


def expected_snapshot(
    catalog: list[dict], searches: list[dict], urls: list[dict], pages: list[dict]
) -> list[tuple]:
    """Return the row id, channel, product, seller and price text of all offers."""
    offers = [
        (channel, *row[1:])
        for channel in ("amazon", "ebay")
        for row in expected_page_offers(channel, urls, pages)
    ]
    for product, seller, price in expected_catalog_offers(catalog, searches):
        offers.append(("catalog", product, seller, format_plain_decimal(price)))
    return [(row_id, *offer) for row_id, offer in enumerate(offers, 1)]


def format_plain_decimal(number: float) -> str:
    """Format a number as its shortest string with at least one decimal place and no exponent."""
    text = format(Decimal(repr(number)), "f")
    return text if "." in text else text + ".0"


def _hit_snippets(response: dict | None) -> list[str] | None:
    if not response or response["fetch_error"] or response["http_status"] != 200:
        return None
    try:
        entries = [
            entry or {}
            for entry in json.loads(response["body"]).get("organic_results") or []
        ]
    except (AttributeError, TypeError, ValueError):
        return None
    site_snippets = [
        entry.get("snippet") or ""
        for entry in entries
        if "vergleich.example" in (entry.get("link") or "")
    ]
    return [snippet for snippet in site_snippets if "€" in snippet]
