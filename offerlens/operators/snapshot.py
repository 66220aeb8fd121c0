"""Combine offers from all sources into a run snapshot with sequential row IDs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from offerlens.defaults import OUR_SELLER
from offerlens.operators.ordering import with_row_number
from offerlens.operators.pages import AMAZON, EBAY, is_shop_channel
from offerlens.operators.responses import filter_usable_responses
from offerlens.operators.search import CATALOG_CHANNEL, build_catalog_offers
from offerlens.operators.tables import union_by_name

CHANNEL_ORDER = [AMAZON, EBAY, CATALOG_CHANNEL]


def with_run_date(offers: DataFrame, run_date: date) -> DataFrame:
    """Set ``offer_date`` and the ISO string ``date_raw`` to the run date, overwriting existing values."""
    return offers.withColumns(
        {"offer_date": lit(run_date), "date_raw": lit(run_date.isoformat())}
    )


def union_offers(requests: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Union the raw offers from ``join_page_responses`` and ``join_search_responses``, keeping duplicates."""
    page_offers = filter_usable_responses(
        requests.filter(is_shop_channel())
    ).withColumn("offer_no", lit(0))
    return union_by_name(
        page_offers,
        build_catalog_offers(requests.filter(~is_shop_channel()), our_seller),
    )


def assign_row_ids(offers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive ``row_id`` to the output of ``union_offers``, by channel, then URL list or catalog order."""
    channel_no = array_position(lit(CHANNEL_ORDER), col("channel")).alias("channel_no")
    columns = [*within, "channel", "product", "seller", "price_raw"]
    with_sort_keys = offers.select(*columns, channel_no, "request_id", "offer_no")
    return with_row_number(
        with_sort_keys, ["channel_no", "request_id", "offer_no"], within=within
    ).select("row_id", *columns)
