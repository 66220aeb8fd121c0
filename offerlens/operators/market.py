"""Compare our prices with the market. The market is every offer that is not ours, weighted by row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from offerlens.defaults import OUR_SELLER
from offerlens.functions.money import (
    sum_totals,
    mean_from_total,
    mean_to_cents,
    sum_prices,
)
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import (
    PRODUCT_DAY,
    is_ours,
    filter_named_offers,
    compute_our_day_prices,
)
from offerlens.operators.ranking import rank_from_cheaper_count
from offerlens.scratch import scratch_table

PER_DATE = ("offer_date",)

# Series of the three report charts, as (chart title, series label, metric column).
REPORT_SERIES = [
    ("Minimal Price vs Our Price", "Min price", "min_market_price"),
    ("Minimal Price vs Our Price", "Our price", "our_price"),
    ("Average Price vs Our Price", "Average price", "avg_market_price"),
    ("Average Price vs Our Price", "Our price", "our_price"),
    ("Our Rank Over Time", "Our rank", "our_rank"),
]


def min_market_price(
    market_offers: DataFrame, by: Sequence[str] = PER_DATE
) -> DataFrame:
    """Return the minimum market price per group."""
    return market_offers.groupBy(*by).agg(F.min("price").alias("min_market_price"))


def avg_market_price(
    market_offers: DataFrame, by: Sequence[str] = PER_DATE
) -> DataFrame:
    """Return the mean market price per group, rounded to cents."""
    return market_offers.groupBy(*by).agg(
        mean_to_cents(sum_prices(col("price"))).alias("avg_market_price")
    )


def compute_our_mean_price(
    our_offers: DataFrame, by: Sequence[str] = PER_DATE
) -> DataFrame:
    """Return our mean price per group, rounded to cents."""
    return our_offers.groupBy(*by).agg(
        mean_to_cents(sum_prices(col("price"))).alias("our_price")
    )


def compare_with_market(
    offers: DataFrame, our_seller: str = OUR_SELLER, by: Sequence[str] = PER_DATE
) -> DataFrame:
    """Compute the minimum and mean market price and our mean price in a single pass, without a join.

    Only groups with both market offers and our own are returned.
    """
    market_price = when(~is_ours(our_seller), col("price"))
    metrics = offers.groupBy(*by).agg(
        F.min(market_price).alias("min_market_price"),
        mean_to_cents(sum_prices(market_price)).alias("avg_market_price"),
        mean_to_cents(sum_prices(when(is_ours(our_seller), col("price")))).alias(
            "our_price"
        ),
    )
    return metrics.dropna(subset=["min_market_price", "our_price"])


def compute_seller_totals(offers: DataFrame, by: Sequence[str] = PER_DATE) -> DataFrame:
    """Pre-aggregate offers to the per-seller price ``total`` and ``min_price`` needed for market comparisons."""
    by_seller = offers.groupBy(*by, "seller")
    return by_seller.agg(
        sum_prices(col("price")).alias("total"), F.min("price").alias("min_price")
    )


def merge_seller_totals(totals: DataFrame, by: Sequence[str] = PER_DATE) -> DataFrame:
    """Merge ``compute_seller_totals`` results from multiple batches of offers."""
    by_seller = totals.groupBy(*by, "seller")
    return by_seller.agg(
        sum_totals(col("total")).alias("total"), F.min("min_price").alias("min_price")
    )


def build_market_series(totals: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Build a time series of market prices, our price and our rank from daily ``compute_seller_totals`` output.

    Covers the dates on which we have offers, across all products. Market metrics are null on dates with only our offers.
    """
    totals = scratch_table(totals)
    our_prices = totals.filter(is_ours(our_seller)).select(
        "offer_date", mean_from_total(col("total")).alias("our_price")
    )
    return _compute_market_position(totals, our_prices, PER_DATE, our_seller).drop(
        "n_rivals"
    )


def compute_product_market_position(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute market prices, our price and our rank for each product-day with offers from both us and a competitor."""
    totals = compute_seller_totals(filter_named_offers(offers), PRODUCT_DAY)
    return _compute_market_position(
        totals, compute_our_day_prices(offers, our_seller), PRODUCT_DAY, our_seller
    ).filter(col("n_rivals") > 0)


def report_series(series: DataFrame) -> DataFrame:
    """Unpivot ``build_market_series`` output to one row per chart, series and date.

    Our price is omitted on dates without a market price.
    """
    comparable = series.withColumn(
        "our_price", when(col("min_market_price").isNotNull(), col("our_price"))
    )
    points = (
        struct(
            lit(chart).alias("chart"),
            lit(label).alias("series"),
            "offer_date",
            col(metric).cast("double").alias("value"),
        )
        for chart, label, metric in REPORT_SERIES
    )
    return comparable.select(inline(array(*points))).filter(col("value").isNotNull())


def market_report(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Build the report series in a single pass over the offers, each sorted by date."""
    series = build_market_series(compute_seller_totals(offers), our_seller)
    return report_series(series).orderBy("chart", "series", "offer_date")


def _compute_market_position(
    totals: DataFrame, our_prices: DataFrame, by: Sequence[str], our_seller: str
) -> DataFrame:
    is_market = ~is_ours(our_seller)
    is_competitor = is_market & col("seller").isNotNull()
    total = col("total")
    return (
        lookup_join(totals, our_prices, by)
        .groupBy(*by)
        .agg(
            F.min(when(is_market, col("min_price"))).alias("min_market_price"),
            mean_to_cents(sum_totals(when(is_market, total))).alias("avg_market_price"),
            mean_to_cents(sum_totals(when(~is_market, total))).alias("our_price"),
            count_if(is_competitor).alias("n_rivals"),
            rank_from_cheaper_count(
                is_competitor & (mean_from_total(total) < col("our_price"))
            ).alias("our_rank"),
        )
    )
