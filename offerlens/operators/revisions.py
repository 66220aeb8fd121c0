"""Track how late-arriving offers revised our rank for a product and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lead, least, lit, stack, when

from offerlens.defaults import OUR_SELLER
from offerlens.functions.dates import utc_date
from offerlens.functions.money import mean_from_total, sum_prices, running_total
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import PRODUCT_DAY, is_ours, filter_named_offers


def compute_rank_revisions(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute ``first_rank``, ``final_rank``, ``n_revisions`` and ``settled_date`` for each revised product-day.

    Ranks are derived from deltas rather than recomputed daily. Each interval in which a seller's known price is below
    ours adds 1 to our rank at its start and subtracts 1 at its end. Summing the deltas per day needs no sort, however
    many sellers a product has.
    """
    our_versions = build_price_versions(offers.filter(is_ours(our_seller))).drop(
        "seller"
    )
    our_versions = our_versions.withColumnsRenamed(
        {name: f"our_{name}" for name in ("price", "since", "until")}
    )
    start = greatest("since", "our_since")
    end = least("until", "our_until")
    affects_rank = (col("price") < col("our_price")) | is_ours(our_seller)
    intervals = lookup_join(
        build_price_versions(offers), our_versions, PRODUCT_DAY
    ).filter(affects_rank & (end.isNull() | (start < end)))
    deltas = intervals.select(
        *PRODUCT_DAY, stack(lit(2), start, lit(1), end, lit(-1)).alias("day", "step")
    )
    daily_deltas = (
        deltas.filter(col("day").isNotNull())
        .groupBy(*PRODUCT_DAY, "day")
        .agg(F.sum("step").alias("step"))
    )
    is_late = col("day") > col("offer_date")
    return (
        daily_deltas.filter(col("step") != 0)
        .groupBy(*PRODUCT_DAY)
        .agg(
            F.sum(when(~is_late, col("step"))).alias("first_rank"),
            F.sum("step").alias("final_rank"),
            count_if(is_late).alias("n_revisions"),
            F.max("day").alias("settled_date"),
        )
        .filter(col("n_revisions") > 0)
    )


def build_price_versions(offers: DataFrame) -> DataFrame:
    """Build one version of each seller's daily ``price`` per arrival date, valid over [``since``, ``until``).

    An offer that arrived before its offer date takes effect on that date. The latest version has a null ``until``.
    """
    valid_from = greatest("offer_date", utc_date(col("landed_at"))).alias("since")
    arrival_totals = (
        filter_named_offers(offers)
        .groupBy(*PRODUCT_DAY, "seller", valid_from)
        .agg(sum_prices(col("price")).alias("total"))
    )
    window = Window.partitionBy(*PRODUCT_DAY, "seller").orderBy("since")
    cumulative = arrival_totals.withColumns(
        {
            "total": running_total(col("total"), window),
            "until": lead("since").over(window),
        }
    )
    return cumulative.withColumn("price", mean_from_total(col("total"))).drop("total")
