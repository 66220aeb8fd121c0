"""Data quality audits that catch distorted results before they are acted on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    date_sub,
    explode,
    min_by,
    sequence,
    signum,
    struct,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.text import canonical_url, seller_key
from offerlens.operators.history import price_outliers
from offerlens.operators.joins import lookup_join, materialize_join_side
from offerlens.operators.offers import PRODUCT_DAY, is_ours
from offerlens.operators.ranking import carried_forward_ranks, rank_changes
from offerlens.operators.tables import compute_once
from offerlens.scratch import scratch_table


def flag_false_alarms(
    offers: DataFrame, lookback_days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Recompute both ranks of each current rank change on cleaned offers and add ``is_false_alarm``.

    Price outliers are excluded, and a missing competitor's price is forward-filled for up to ``lookback_days``.
    A change is a false alarm unless the recomputed rank moves in the same direction.
    """
    changes = scratch_table(rank_changes(offers, our_seller))
    affected_offers = offers.join(
        materialize_join_side(changes.select("product")), "product", "left_semi"
    )
    date_ranges = (
        sequence(date_sub(date_col, lookback_days), date_col)
        for date_col in ("prev_date", "curr_date")
    )
    required_dates = changes.select(
        "product", explode(array_union(*date_ranges)).alias("offer_date")
    )
    recent_offers = offers.join(
        materialize_join_side(required_dates), PRODUCT_DAY, "left_semi"
    )
    clean_offers = scratch_table(
        recent_offers.join(price_outliers(affected_offers), "offer_id", "left_anti")
    )
    ranks = changes.join(
        carried_forward_ranks(clean_offers, lookback_days, our_seller),
        "product",
        "left",
    )
    comparison = ranks.groupBy(*changes.columns).agg(
        F.max(when(col("offer_date") == col("prev_date"), col("our_rank"))).alias(
            "sound_prev_rank"
        ),
        F.max(when(col("offer_date") == col("curr_date"), col("our_rank"))).alias(
            "sound_curr_rank"
        ),
    )
    reported_delta = col("curr_rank") - col("prev_rank")
    clean_delta = col("sound_curr_rank") - col("sound_prev_rank")
    return comparison.withColumn(
        "is_false_alarm", ~signum(clean_delta).eqNullSafe(signum(reported_delta))
    )


def find_seller_aliases(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Find seller names that differ from a canonical ``main_name`` only in case, punctuation, spacing or legal form.

    The canonical name is ``our_seller`` if it is one of the variants, otherwise the variant with the most offers.
    """
    sellers = offers.groupBy("seller").agg(count("*").alias("n_offers"))
    variants = scratch_table(
        compute_once(sellers, key=seller_key(col("seller"))).filter(col("key") != "")
    )
    precedence = struct(~is_ours(our_seller), -col("n_offers"), "seller")
    canonical_names = variants.groupBy("key").agg(
        min_by("seller", precedence).alias("main_name")
    )
    aliases = lookup_join(variants, canonical_names, ["key"]).filter(
        "seller != main_name"
    )
    return aliases.select(
        "seller",
        "main_name",
        "n_offers",
        (col("main_name") == our_seller).alias("looks_like_us"),
    )


def flag_duplicate_urls(watch_urls: DataFrame) -> DataFrame:
    """Return each URL's canonical ``page`` and ``verdict``: 'keep', 'no_url', or 'duplicate' of an earlier request."""
    requests = compute_once(watch_urls, page=canonical_url(col("url")))
    first_requests = requests.groupBy("channel", "page").agg(
        F.min("request_id").alias("first_id")
    )
    is_duplicate = col("first_id") < col("request_id")
    verdict = (
        when(col("page").isNull(), "no_url")
        .when(is_duplicate, "duplicate")
        .otherwise("keep")
    )
    return lookup_join(requests, first_requests, ["channel", "page"], "left").select(
        "request_id",
        "channel",
        "page",
        verdict.alias("verdict"),
        when(is_duplicate, col("first_id")).alias("duplicate_of"),
    )
