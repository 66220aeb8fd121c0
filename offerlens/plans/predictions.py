"""Jobs that train and apply models."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.models import (
    field_recovery,
    forecast,
    rank_risk,
    relaunch,
    repricing_rules,
    segments,
    title_category,
    title_match,
)
from offerlens.operators.pages import LAYOUTS_WITH_SHOPS
from offerlens.scratch import resolve_output_folder
from offerlens.sources.tables import read_history, read_table, replace_table


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled pairs to match page titles to catalog products, and score all pairs.

    Every fifth labelled pair is held out (``usage`` is 'test') so that the model can be evaluated on unseen
    pairs.
    """
    scored_pairs = title_match.score_pairs(read_table(spark, data_dir, "title_labels"))
    return scored_pairs.select("label_id", "usage", "is_match", "score")


def title_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on our catalog and predict each title's category, so reports can cover rival-only products.

    Every fifth catalog name is held out (``usage`` is 'test').
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    return title_category.categorise_titles(read_history(spark, data_dir), catalog)


def rival_price_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    backtest_days: int = 7,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Forecast each product's lowest rival price for the next day, with a backtest over the most recent days.

    ``actual`` is null for the day after the history ends. ``last_low`` is the naive baseline forecast.
    """
    return forecast.forecast_lows(
        read_history(spark, data_dir), backtest_days, our_seller
    )


def rank_loss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    backtest_days: int = 7,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Predict the risk that we stop being the cheapest seller of a product, as an early warning ahead of rank alerts.

    Returns one row per product and recent date on which we are cheapest. ``lost`` is the actual outcome on our next
    offer date, or null if there is none yet.
    """
    return rank_risk.predict_lead_loss_risk(
        read_history(spark, data_dir), backtest_days, our_seller
    )


def seller_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 4,
    min_steps: int = 10,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Cluster rivals by assortment size, repricing frequency and how often they are cheapest."""
    profiles = segments.build_rival_profiles(
        read_history(spark, data_dir), min_steps, our_seller
    )
    return segments.segment_rivals(profiles, n_segments)


def repricing_rule_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag: int = 4,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Infer each rival's repricing rule: the seller it follows, with lag and offset, or its discount schedule."""
    return repricing_rules.discover_rules(
        read_history(spark, data_dir), max_lag, our_seller
    )


def page_field_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the title, seller and price from every page, even where a layout change breaks the static rules.

    Writes the learned ``field_locations``, which can be used to update the layout definitions.
    """
    out_dir = resolve_output_folder(spark, out_dir, "page_field_recovery")
    pages = field_recovery.parse_pages(
        read_table(spark, data_dir, "page_responses"), LAYOUTS_WITH_SHOPS
    )
    locations = replace_table(
        field_recovery.learn_locations(pages), f"{out_dir}/field_locations"
    )
    return field_recovery.recover_fields(pages, locations)


def relaunch_offer_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_urls: int = 3,
    min_precision: float = 0.8,
) -> DataFrame:
    """Extract the title, seller and price while shops serve both old and new page layouts.

    Learns extraction rules from ``relaunch_responses`` that have both layouts for the same URL and date, then applies
    them to all pages. Each field's source is 'layout', the matching rule, or null. Writes the learned ``field_rules``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "relaunch_offer_recovery")
    pages = field_recovery.parse_pages(
        read_table(spark, data_dir, "relaunch_responses"), LAYOUTS_WITH_SHOPS
    )
    rules = replace_table(
        relaunch.learn_rules(pages, min_urls, min_precision), f"{out_dir}/field_rules"
    )
    return relaunch.apply_rules(pages, rules)
