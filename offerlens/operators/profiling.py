"""Data profiling and sanity checks for stored offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, sequence

from offerlens.defaults import OUR_SELLER
from offerlens.functions.dates import utc_date
from offerlens.operators.offers import is_ours
from offerlens.operators.ordering import head_tail
from offerlens.operators.tables import union_by_name
from offerlens.scratch import scratch_table


def distinct_sellers(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Return each distinct seller, including null, with an ``is_ours`` flag and its offer and product counts."""
    listings = offers.groupBy("seller", "product").count()
    return listings.groupBy("seller").agg(
        is_ours(our_seller).alias("is_ours"),
        F.sum("count").alias("n_offers"),
        F.count("product").alias("n_products"),
    )


def get_distinct_dates(offers: DataFrame) -> DataFrame:
    """Return the distinct offer dates."""
    return offers.select("offer_date").distinct()


def offer_summary(offers: DataFrame) -> DataFrame:
    """Return a single row with the offer count, the distinct date count, and the first and last date."""
    daily_counts = offers.groupBy("offer_date").count()
    return daily_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        F.count("offer_date").alias("n_dates"),
        F.min("offer_date").alias("first_date"),
        F.max("offer_date").alias("last_date"),
    )


def compute_date_coverage(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Count total, own and late-arriving offers for every day from the first date to the last, including empty days."""
    counts = {
        "n_offers": F.count("*"),
        "n_ours": count_if(is_ours(our_seller)),
        "n_late": count_if(utc_date(col("landed_at")) > col("offer_date")),
    }
    daily_counts = scratch_table(
        offers.groupBy("offer_date").agg(
            *(count.alias(name) for name, count in counts.items())
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min("offer_date"), F.max("offer_date")).alias("days")
    )
    calendar = date_range.select(posexplode("days").alias("day_index", "offer_date"))
    coverage = calendar.join(daily_counts, "offer_date", "left").fillna(0, list(counts))
    return coverage.withColumn("day_index", col("day_index").cast("long"))


def preview_offers(offers: DataFrame, n_offers: int, n_dates: int) -> DataFrame:
    """Return the first offers, first dates and last dates as three sections of one table, each with line numbers."""
    columns = ["offer_date", "offer_id", "product", "seller", "price"]
    dates = get_distinct_dates(offers)
    sections = {
        "first_offers": head_tail(
            offers.select(*columns), ["offer_date", "offer_id"], n_offers
        ),
        "first_dates": head_tail(dates, ["offer_date"], n_dates),
        "last_dates": head_tail(dates, ["offer_date"], n_dates, from_end=True),
    }
    labelled = (
        df.withColumn("section", lit(section)) for section, df in sections.items()
    )
    return union_by_name(*labelled).select("section", "line_no", *columns)
