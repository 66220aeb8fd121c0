"""Jobs that compare our prices with market prices."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.operators import market
from offerlens.operators.cleaning import get_valid_offers
from offerlens.scratch import resolve_output_folder
from offerlens.sources.tables import read_history, read_table, replace_table


def market_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Compute daily series for three charts from raw offers: lowest price vs. ours, mean price vs. ours, and our rank.

    Aggregates across all products. Writes ``report``, with each series sorted by date.
    """
    out_dir = resolve_output_folder(spark, out_dir, "market_report")
    offers = get_valid_offers(read_table(spark, data_dir, "raw_offers"))
    return replace_table(market.market_report(offers, our_seller), f"{out_dir}/report")


def product_market_position(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compare our price with the lowest and mean market price per product, a finer grain than ``market_report``.

    Returns one row per product and date with offers from both us and a rival. The market mean is computed over
    offers, and the rank over sellers.
    """
    return market.compute_product_market_position(
        read_history(spark, data_dir), our_seller
    )
