"""Extract offers from stored shop pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    nullif,
    when,
)

from offerlens.defaults import EBAY_SELLER, MISSING_NAME, SOLD_OUT
from offerlens.functions.dates import utc_date
from offerlens.functions.markup import Field, Selector, extract_field_texts
from offerlens.operators.joins import lookup_join, can_broadcast, estimate_row_bytes
from offerlens.operators.responses import (
    USABLE,
    is_successful_fetch,
    get_latest_responses,
    join_responses,
    filter_usable_responses,
)
from offerlens.operators.tables import compute_once
from offerlens.scratch import scratch_table

AMAZON = "amazon"
EBAY = "ebay"
PAGE_KEYS = ["channel", "url"]

Layouts = Mapping[str, Mapping[str, Field]]

# HTML selectors for the title, seller and price, per channel.
LAYOUTS: Layouts = {
    AMAZON: {
        "product": Field(Selector("span", id="productTitle"), strip_pieces=True),
        "seller": Field(Selector("a", id="sellerProfileTriggerId"), strip_pieces=True),
        "price_raw": Field(
            Selector("span", classes=("aok-offscreen",)), strip_pieces=True
        ),
    },
    EBAY: {
        "product": Field(Selector("h1", classes=("x-item-title__mainTitle",))),
        "price_raw": Field(
            Selector("span"), inside=Selector("div", classes=("x-price-primary",))
        ),
    },
}
# Selector for the shop name on an eBay listing, and layouts that treat each shop as a separate seller.
EBAY_SHOP_FIELD = Field(
    Selector("span", classes=("ux-textspans", "ux-textspans--BOLD"))
)
LAYOUTS_WITH_SHOPS: Layouts = {
    **LAYOUTS,
    EBAY: {**LAYOUTS[EBAY], "seller": EBAY_SHOP_FIELD},
}


def is_shop_channel() -> Column:
    """Return whether the row comes from a shop page rather than from the catalog."""
    return col("channel").isin(AMAZON, EBAY)


def page_outcome() -> Column:
    """Classify a page as usable unless the fetch failed. HTTP error pages are still parsed and yield placeholders."""
    return when(col("fetch_error").isNotNull(), "fetch_error").otherwise(USABLE)


def extract_page_offers(pages: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Replace ``body`` with the parsed ``product``, ``seller`` and ``price_raw``. Missing fields get placeholders."""
    parsed = compute_once(
        pages, found=extract_field_texts(col("channel"), col("body"), layouts)
    )
    default_seller = when(col("channel") == EBAY, EBAY_SELLER).otherwise(MISSING_NAME)
    return parsed.withColumns(
        {
            "product": coalesce("found.product", lit(MISSING_NAME)),
            "seller": coalesce("found.seller", default_seller),
            "price_raw": coalesce("found.price_raw", lit(SOLD_OUT)),
        }
    ).drop("body", "found")


def join_page_responses(
    watch_urls: DataFrame,
    responses: DataFrame,
    extra_keys: Sequence[str] = (),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Join each watched URL to the outcome of its latest response and the offer parsed from that page.

    ``extra_keys`` lists additional response columns, such as a date, to group by when selecting the latest response.
    Responses are deduplicated without their bodies. Bodies are parsed during the scan and never shuffled.
    """
    latest = get_latest_responses(
        responses.drop("body"), [*PAGE_KEYS, *extra_keys], "response_id"
    )
    requests = scratch_table(
        join_responses(
            watch_urls, latest.withColumn("outcome", page_outcome()), PAGE_KEYS
        )
    )
    usable_ids = filter_usable_responses(requests).select("response_id")
    n_bytes, *id_bounds = usable_ids.agg(
        F.sum(estimate_row_bytes(usable_ids)),
        F.min("response_id"),
        F.max("response_id"),
    ).first()
    pages = responses.filter(
        col("fetch_error").isNull() & col("response_id").between(*id_bounds)
    )
    if can_broadcast(pages.sparkSession, n_bytes or 0):
        # Semi-join only if the ids can be broadcast: parsing unneeded pages is cheaper than shuffling their bodies.
        pages = pages.join(broadcast(usable_ids), "response_id", "left_semi")
    offers = extract_page_offers(
        pages.select("response_id", "channel", "body"), layouts
    ).distinct()
    joined = lookup_join(requests, offers, ["response_id", "channel"], "left")
    return joined.drop("response_id").withColumnRenamed("url", "request")


def summarize_ebay_shops(responses: DataFrame) -> DataFrame:
    """Count pages and URLs per eBay shop. Listings without a shop name are grouped under 'Ebay'."""
    shop = extract_field_texts(
        col("channel"), col("body"), {EBAY: {"shop": EBAY_SHOP_FIELD}}
    )["shop"]
    listings = responses.filter((col("channel") == EBAY) & col("fetch_error").isNull())
    pages = listings.select(
        "response_id", "url", "fetched_at", shop.alias("shop")
    ).distinct()
    return pages.groupBy(
        coalesce(nullif("shop", lit("")), lit(EBAY_SELLER)).alias("shop")
    ).agg(
        count("*").alias("n_pages"),
        count_distinct("url").alias("n_urls"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def compute_field_coverage(responses: DataFrame) -> DataFrame:
    """Count successfully fetched pages, and those missing a title or price, per channel and day."""
    pages = extract_page_offers(responses.filter(is_successful_fetch())).select(
        "response_id",
        "channel",
        utc_date(col("fetched_at")).alias("fetch_date"),
        col("product").isin(MISSING_NAME, "").alias("no_title"),
        col("price_raw").isin(SOLD_OUT, "").alias("no_price"),
    )
    return (
        pages.distinct()
        .groupBy("channel", "fetch_date")
        .agg(
            count("*").alias("n_pages"),
            count_if("no_title").alias("n_no_title"),
            count_if("no_price").alias("n_no_price"),
        )
        .withColumn("no_price_rate", col("n_no_price") / col("n_pages"))
        .withColumn(
            "prev_rate",
            lag("no_price_rate").over(
                Window.partitionBy("channel").orderBy("fetch_date")
            ),
        )
    )
