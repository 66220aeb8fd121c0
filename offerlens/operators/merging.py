"""Upsert newly collected offers into stored offers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from offerlens.operators.cleaning import OFFER_COLUMNS
from offerlens.operators.joins import lookup_join

# Incoming offers replace all stored offers with the same key.
UPSERT_KEYS = ["channel", "product", "seller", "offer_date"]


def with_origin(offers: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Identify offers by ``origin`` and ``origin_id``, as ids from different tables may collide."""
    return offers.select(
        lit(origin).alias("origin"), col(id_column).alias("origin_id"), *OFFER_COLUMNS
    )


def upsert_offers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming offers plus the stored offers with no matching upsert key. Key matching is null-safe."""
    upsert_key = struct(*UPSERT_KEYS).alias("slot")
    unmatched = lookup_join(
        stored.select("*", upsert_key),
        incoming.select(upsert_key).distinct(),
        ["slot"],
        "left_anti",
    ).drop("slot")
    return unmatched.unionByName(incoming)
