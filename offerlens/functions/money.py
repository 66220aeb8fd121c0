"""Deterministic price arithmetic that is independent of aggregation order.

Rankings compare mean prices, so three offers at 19.99 must tie with a single one at 19.99, which a floating-point
average does not guarantee. A *total* struct therefore sums whole currency units and micros (millionths) separately.
Both sums are integers that a double represents exactly for billions of offers per group; beyond that, or with a huge
misparsed price, they lose precision gradually instead of overflowing. Totals can be persisted and re-aggregated.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, rint, struct, when

TOTAL_TYPE = "struct<units: double, micros: double, n: bigint>"

_TOTAL_FIELDS = ("units", "micros", "n")
_MICROS_PER_UNIT = 1e6
_MICROS_PER_CENT = 1e4


def round_cents(price: Column) -> Column:
    """Round to cents by scaling, rounding half to even and scaling back, so 1.015 becomes 1.01."""
    return rint(price * 100) / 100


def sum_prices(price: Column) -> Column:
    """Aggregate non-null prices, each rounded to six decimals, into a total struct. Field ``n`` holds the count."""
    return struct(
        *(
            value.alias(field)
            for field, value in zip(_TOTAL_FIELDS, _sum_price_parts(price))
        )
    )


def price_to_total(price: Column) -> Column:
    """Convert a single price to a total struct."""
    values = *_split_units_and_micros(price), price.isNotNull().cast("long")
    return struct(*(value.alias(field) for field, value in zip(_TOTAL_FIELDS, values)))


def sum_totals(total: Column) -> Column:
    """Aggregate non-null totals by summing each field."""
    return struct(*(F.sum(total[field]).alias(field) for field in _TOTAL_FIELDS))


def running_total(total: Column, window: WindowSpec) -> Column:
    """Sum totals over a window."""
    return struct(
        *(F.sum(total[field]).over(window).alias(field) for field in _TOTAL_FIELDS)
    )


def mean_from_total(total: Column) -> Column:
    """Compute the mean price from a total. Equal means produce identical doubles, so ``==`` comparisons are safe."""
    return _mean_micros(*(total[field] for field in _TOTAL_FIELDS)) / _MICROS_PER_UNIT


def mean_to_cents(total: Column) -> Column:
    """Compute the mean price from a total, rounded to the nearest cent (half to even)."""
    return (
        rint(
            _mean_micros(*(total[field] for field in _TOTAL_FIELDS)) / _MICROS_PER_CENT
        )
        / 100
    )


def exact_mean(price: Column) -> Column:
    """Aggregate non-null prices into an order-independent mean."""
    return _mean_micros(*_sum_price_parts(price)) / _MICROS_PER_UNIT


def cents_below(price: Column) -> Column:
    """Return the largest whole number of cents strictly below ``price``."""
    nearest_cents = rint(price * 100)
    return (
        when(nearest_cents / 100 < price, nearest_cents)
        .otherwise(nearest_cents - 1)
        .try_cast("long")
    )


def _split_units_and_micros(price: Column) -> tuple[Column, Column]:
    units = rint(price)
    return units, rint((price - units) * _MICROS_PER_UNIT)


def _sum_price_parts(price: Column) -> tuple[Column, Column, Column]:
    units, micros = _split_units_and_micros(price)
    return F.sum(units), F.sum(micros), count(price)


def _mean_micros(units: Column, micros: Column, n: Column) -> Column:
    """Compute the mean in micros by long division. Every step is exact except the final fraction of a micro."""
    units_remainder = units % n
    carried_micros = units_remainder * _MICROS_PER_UNIT + micros
    micros_remainder = pmod(carried_micros, n)
    return (
        (units - units_remainder) / n * _MICROS_PER_UNIT
        + (carried_micros - micros_remainder) / n
        + micros_remainder / n
    )
