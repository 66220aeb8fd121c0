"""Build comparison site search requests from the catalog and parse their stored responses into offers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from offerlens.defaults import COMPARISON_SELLER, LOCALE, OUR_SELLER, SITE
from offerlens.functions.prices import STRICT_GERMAN_PRICE, german_prices, price_text
from offerlens.functions.text import form_encode
from offerlens.operators.catalog import filter_complete_catalog
from offerlens.operators.responses import (
    USABLE,
    is_successful_fetch,
    get_latest_responses,
    join_responses,
    filter_usable_responses,
)
from offerlens.operators.tables import compute_once

SEARCH_CHANNEL = "search"
CATALOG_CHANNEL = "catalog"

# Search query parameters (text, language, country), and the symbol used to detect a price in a snippet.
QUERY_TEMPLATE = "engine=google&q=%s&hl=%s&gl=%s"
CURRENCY_SIGN = "€"


def build_search_requests(
    catalog: DataFrame, site: str = SITE, locale: str = LOCALE
) -> DataFrame:
    """Add a search query restricted to ``site`` to each complete catalog row. The fetcher adds its own API key."""
    search_text = concat(lit(f"site:{site} "), "product")
    region = form_encode(lit(locale))
    return filter_complete_catalog(catalog).withColumns(
        {
            "search_text": search_text,
            "query_string": format_string(
                QUERY_TEMPLATE, form_encode(search_text), region, region
            ),
        }
    )


def parse_search_results(responses: DataFrame) -> DataFrame:
    """Replace each response body with an ``outcome`` and a ``results`` array of (link, snippet) structs."""
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array with a random
    # sentinel: the body is a single JSON value only if the second element is that sentinel.
    # Parse entries as strings first so that one malformed entry does not invalidate the others.
    sentinel = uuid.uuid4().hex
    items = from_json(
        concat(lit("["), "body", lit(f',{{"end_of_body":"{sentinel}"}}]')),
        "array<struct<organic_results: array<string>, end_of_body: string>>",
        {"allowSingleQuotes": "false"},
    )
    parsed = compute_once(responses, items=when(is_successful_fetch(), items))
    document = when(get("items", 1)["end_of_body"] == sentinel, get("items", 0))
    entries = transform(
        document["organic_results"],
        lambda entry: from_json(entry, "link string, snippet string"),
    )
    results = transform(
        entries,
        lambda entry: struct(
            *(coalesce(entry[key], lit("")).alias(key) for key in ("link", "snippet"))
        ),
    )
    outcome = (
        when(col("fetch_error").isNotNull(), "fetch_error")
        .when(~is_successful_fetch(), "bad_status")
        .when(document.isNull(), "bad_json")
        .otherwise(USABLE)
    )
    return parsed.withColumns(
        {"outcome": outcome, "results": coalesce(results, array())}
    ).drop("body", "items")


def is_hit(result: Column, site: str = SITE) -> Column:
    """Check that a result's link contains ``site`` and its snippet a euro sign (case-sensitive substring matches)."""
    return result["link"].contains(site) & result["snippet"].contains(CURRENCY_SIGN)


def hit_snippets(results: Column, site: str = SITE) -> Column:
    """Return the snippets of all hits, in order."""
    return F.filter(results, lambda result: is_hit(result, site))["snippet"]


def first_hit_snippet(results: Column, site: str = SITE) -> Column:
    """Return the first hit's snippet, or null. There is no fallback to later hits if it contains no price."""
    return get(hit_snippets(results, site), 0)


def join_search_responses(
    catalog: DataFrame,
    responses: DataFrame,
    site: str = SITE,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each search request to the outcome and ``found_price`` of its latest response.

    ``group_cols`` lists additional response columns, such as a date; the latest response is selected per group.
    Response bodies are parsed map-side and never shuffled.
    """
    snippets = compute_once(
        parse_search_results(responses), snippet=first_hit_snippet(col("results"), site)
    )
    priced = snippets.withColumn("found_price", german_prices(col("snippet"))).drop(
        "results", "snippet"
    )
    requests = build_search_requests(catalog, site).select(
        lit(SEARCH_CHANNEL).alias("channel"),
        col("catalog_id").alias("request_id"),
        "search_text",
        "product",
        "our_price",
    )
    latest_responses = get_latest_responses(
        priced, ["search_text", *group_cols], "search_id"
    ).drop("search_id")
    return join_responses(
        requests, latest_responses, ["search_text"]
    ).withColumnRenamed("search_text", "request")


def build_catalog_offers(
    searches: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Build offers for each usable search: the comparison site's (if a price was found), followed by ours."""
    offer_pair = array(
        struct(
            lit(COMPARISON_SELLER).alias("seller"), col("found_price").alias("price")
        ),
        struct(lit(our_seller).alias("seller"), col("our_price").alias("price")),
    )
    offers = filter_usable_responses(searches).select(
        "*", posexplode(offer_pair).alias("offer_no", "offer")
    )
    price = col("offer.price")
    columns = {
        "channel": lit(CATALOG_CHANNEL),
        "seller": col("offer.seller"),
        "price": price,
    }
    return (
        offers.filter(price.isNotNull())
        .withColumns(columns | {"price_raw": price_text(price)})
        .drop("offer")
    )


def flatten_results(responses: DataFrame, site: str = SITE) -> DataFrame:
    """Explode usable responses into one row per result, with its price and a flag for the hit that a run selects."""
    hit_flags = transform("results", lambda result: is_hit(result, site))
    searches = parse_search_results(responses).select(
        "search_id", "results", array_position(hit_flags, True).alias("chosen_no")
    )
    result = col("result")
    result_no = (col("at") + 1).cast("long")
    exploded = searches.select(
        "search_id", "chosen_no", posexplode_outer("results").alias("at", "result")
    )
    flattened = exploded.filter(col("at").isNotNull()).select(
        "search_id",
        result_no.alias("result_no"),
        "result.link",
        "result.snippet",
        is_hit(result, site).alias("is_hit"),
        (result_no == col("chosen_no")).alias("is_chosen"),
    )
    return flattened.distinct().withColumn("price", german_prices(col("snippet")))


def audit_search_prices(responses: DataFrame, site: str = SITE) -> DataFrame:
    """Find searches whose selected price differs from the first complete number before a euro sign in any hit."""
    hits = compute_once(
        parse_search_results(responses), snippets=hit_snippets(col("results"), site)
    )
    prices = compute_once(
        hits,
        taken_price=german_prices(get("snippets", 0)),
        strict_price=german_prices(array_join("snippets", "\n"), STRICT_GERMAN_PRICE),
    )
    mismatches = prices.filter(~col("taken_price").eqNullSafe(col("strict_price")))
    return mismatches.select(
        "search_id", "search_text", "taken_price", "strict_price"
    ).distinct()
