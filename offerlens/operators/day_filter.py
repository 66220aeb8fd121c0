"""Prefilter a table by the products and dates of another table, without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from offerlens.operators.joins import broadcast_if_small
from offerlens.scratch import scratch_table

_SLOTS = 1 << 20
_BYTES_PER_SLOT = 32


def product_slot() -> Column:
    """Return the ``DayFilter`` hash slot of a row's product."""
    return pmod(xxhash64("product"), lit(_SLOTS))


class DayFilter:
    """Bounded-size bitmap filter of the products and dates in ``df``, with one bit per product hash slot and date.

    Products can collide on a slot and dates 64 days apart share a bit, so false positives are possible but false
    negatives are not. All rows with the same product and date get the same result. For rows without a product
    column, pass a precomputed ``slot`` instead.
    """

    def __init__(self, df: DataFrame, slot: Column | None = None):
        slot = product_slot() if slot is None else slot
        bitmaps = df.groupBy(slot.alias("marked_slot")).agg(
            bit_or(_date_bitmask()).alias("marked_dates")
        )
        self._marks = broadcast_if_small(
            scratch_table(bitmaps), _SLOTS * _BYTES_PER_SLOT
        )

    def has_product(self) -> Column:
        """Return whether a row's product matches the filter on any date."""
        return product_slot().isin(self._marks.select("marked_slot"))

    def passing(self, df: DataFrame, slot: Column | None = None) -> DataFrame:
        """Return the rows that match the filter."""
        return df.join(
            self._marks,
            _matches_bitmap(product_slot() if slot is None else slot),
            "left_semi",
        )

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter."""
        return df.join(self._marks, _matches_bitmap(product_slot()), "left_anti")


def _matches_bitmap(slot: Column) -> Column:
    return (slot == col("marked_slot")) & (
        col("marked_dates").bitwiseAND(_date_bitmask()) != 0
    )


def _date_bitmask() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(unix_date("offer_date"), lit(64))
    )
