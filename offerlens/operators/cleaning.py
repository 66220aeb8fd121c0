"""Parse raw offers into typed records and report on rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from offerlens.defaults import SOLD_OUT
from offerlens.functions.dates import clean_dates, utc_date
from offerlens.functions.prices import clean_prices, currency_code, locale_amount
from offerlens.operators.pages import is_shop_channel
from offerlens.operators.tables import compute_once

OFFER_COLUMNS = ["channel", "product", "offer_date", "seller", "price"]
REJECT_REASONS = ["bad_date", "sold_out", "bad_price"]


def validate_offers(raw_offers: DataFrame, currency: str | None = None) -> DataFrame:
    """Add the parsed ``offer_date`` and ``price``, and a rejection ``reason`` that is null for valid rows.

    With a ``currency`` such as 'EUR', shop prices use locale-aware parsing, and those in other currencies are rejected.
    """
    raw_price = col("price_raw")
    price = clean_prices(raw_price)
    if currency:
        price = when(~is_shop_channel(), price).when(
            currency_code(raw_price) == currency, locale_amount(raw_price)
        )
    parsed = compute_once(
        raw_offers, offer_date=clean_dates(col("date_raw")), price=price
    )
    reason = (
        when(col("offer_date").isNull(), "bad_date")
        .when(col("price_raw") == SOLD_OUT, "sold_out")
        .when(col("price").isNull(), "bad_price")
    )
    return parsed.withColumn("reason", reason)


def get_valid_offers(raw_offers: DataFrame, currency: str | None = None) -> DataFrame:
    """Return typed offers with a parseable date and price. Zero prices, negative prices and duplicates are kept."""
    return (
        validate_offers(raw_offers, currency)
        .filter(col("reason").isNull())
        .drop("date_raw", "price_raw", "reason")
    )


def get_invalid_offers(raw_offers: DataFrame, currency: str | None = None) -> DataFrame:
    """Return the raw rows that ``get_valid_offers`` rejects, with the rejection ``reason``."""
    return (
        validate_offers(raw_offers, currency)
        .filter(col("reason").isNotNull())
        .drop("offer_date", "price")
    )


def summarize_offer_quality(raw_offers: DataFrame) -> DataFrame:
    """Count total rows, duplicates and deduplicated rows by validation result, per channel and landing date."""
    deduplicated = (
        validate_offers(raw_offers)
        .groupBy(
            "raw_id",
            "channel",
            utc_date(col("landed_at")).alias("landed_date"),
            "reason",
        )
        .agg(count("*").alias("deliveries"))
    )
    return deduplicated.groupBy("channel", "landed_date").agg(
        F.sum("deliveries").alias("n_rows"),
        F.sum(col("deliveries") - 1).alias("n_repeats"),
        *(
            count_if(col("reason") == reason).alias(f"n_{reason}")
            for reason in REJECT_REASONS
        ),
        count_if(col("reason").isNull()).alias("n_valid"),
    )


def audit_locale_prices(raw_offers: DataFrame) -> DataFrame:
    """Parse each shop price by its currency and locale format, and compare the result with the default cleaner's."""
    raw_price = col("price_raw")
    shop_prices = (
        raw_offers.filter(is_shop_channel()).select("raw_id", "price_raw").distinct()
    )
    parsed = compute_once(
        shop_prices,
        currency=currency_code(raw_price),
        number=locale_amount(raw_price),
        cleaned=clean_prices(raw_price),
    )
    amount = when(col("currency").isNotNull(), col("number"))
    verdict = (
        when(amount.isNull(), "unread")
        .when(col("cleaned").isNull(), "rescued")
        .when(col("cleaned") == amount, "same")
        .otherwise("misread")
    )
    return parsed.select(
        "raw_id", "currency", amount.alias("amount"), verdict.alias("verdict")
    )
