"""Validation and lookups for the manually maintained product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, min_by, when

from offerlens.operators.joins import lookup_join

VERDICT_OK = "ok"
UNKNOWN_CATEGORY = "unknown"


def catalog_verdict() -> Column:
    """Return the reason a catalog row cannot be monitored, or 'ok'. Blank strings and zero prices are valid."""
    return (
        when(col("product").isNull(), "no_product")
        .when(col("catalog_url").isNull(), "no_url")
        .when(col("our_price").isNull() | isnan("our_price"), "no_price")
        .otherwise(VERDICT_OK)
    )


def filter_complete_catalog(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that have a product name, a URL and a price."""
    return catalog.filter(catalog_verdict() == VERDICT_OK)


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add each row's ``verdict`` and, for complete rows, the count per product name and a price conflict flag."""
    product_stats = (
        filter_complete_catalog(catalog)
        .groupBy("product")
        .agg(
            count("*").alias("n_same_name"),
            (F.min("our_price") != F.max("our_price")).alias("price_conflict"),
        )
        .withColumn("verdict", lit(VERDICT_OK))
    )
    return lookup_join(
        catalog.withColumn("verdict", catalog_verdict()),
        product_stats,
        ["product", "verdict"],
        "left",
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per product name, with the lowest ``catalog_id`` and that row's ``category``."""
    by_product = catalog.filter(col("product").isNotNull()).groupBy("product")
    return by_product.agg(
        F.min("catalog_id").alias("catalog_id"),
        min_by("category", "catalog_id").alias("category"),
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's ``category`` from the catalog, defaulting to 'unknown'."""
    categories = deduplicate_catalog(catalog).select("product", "category")
    return df.join(categories, "product", "left").fillna({"category": UNKNOWN_CATEGORY})
