"""Price parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    nullif,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    sequence,
    substring_index,
    transform,
    try_element_at,
    when,
)

from offerlens.functions.text import remove_chars, remove_whitespace

# A price in German notation. The pattern is unanchored, so "1299,00" parses as 299.
GERMAN_PRICE = r"[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}"
# A complete number in German notation, followed by a euro sign.
STRICT_GERMAN_PRICE = r"(?<![0-9.,])[0-9]+(?:\.[0-9]{3})*,[0-9]{2}(?=[ \u00a0]?€)"
# Characters that the default cleaner removes from a price.
IGNORED_PRICE_CHARS = "€$,"
# Currency markers and their ISO codes.
CURRENCIES = {"€": "EUR", "EUR": "EUR", "$": "USD", "£": "GBP"}

_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"


def clean_prices(text: Column) -> Column:
    """Remove ``€``, ``$`` and commas and cast to double, returning null unless the result is a finite number.

    Commas are never decimal separators here: "12,99 €" parses as 1299. ``locale_amount`` handles both notations.
    The regex rejects values that a plain cast would accept, such as "12d" and "nan".
    """
    cleaned = remove_chars(text, IGNORED_PRICE_CHARS)
    number = cleaned.try_cast("double")
    return when(cleaned.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def german_prices(text: Column, pattern: str = GERMAN_PRICE) -> Column:
    """Parse the first number in German notation ("1.299,00"), returning null if there is no match."""
    digits = remove_chars(regexp_extract(text, pattern, 0), ".")
    return nullif(replace(digits, lit(","), lit(".")), lit("")).cast("double")


def currency_code(text: Column) -> Column:
    """Return the ISO code of the first currency marker in the text, or null if there is none."""
    marker_pattern = "|".join(rf"\Q{marker}\E" for marker in CURRENCIES)
    code_by_marker = map_from_arrays(
        lit(list(CURRENCIES)), lit(list(CURRENCIES.values()))
    )
    return try_element_at(
        code_by_marker, regexp_extract(remove_whitespace(text), marker_pattern, 0)
    )


def locale_amount(text: Column) -> Column:
    """Parse the first number in the text. Its last dot or comma is the decimal separator if one or two digits follow."""
    number = regexp_extract(remove_whitespace(text), r"[0-9](?:[0-9.,]*[0-9])?", 0)
    ungrouped = regexp_replace(number, r"[.,](?![0-9]{1,2}\z)", "")
    return nullif(replace(ungrouped, lit(","), lit(".")), lit("")).cast("double")


def price_text(price: Column) -> Column:
    """Format ``price`` as the shortest decimal that round-trips, with at least one decimal place and no exponent."""
    text = price.cast("string")
    magnitude = F.abs(price)
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    lossless = F.filter(
        candidates, lambda scientific: scientific.cast("double") == magnitude
    )
    sign = when(price < 0, "-").otherwise("")
    return when(
        text.contains("E"),
        concat(sign, get(transform(lossless, _expand_scientific_notation), 0)),
    ).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to a plain decimal, e.g. "1.25e+07" to "12500000.0"."""
    digits = remove_chars(substring_index(scientific, "e", 1), ".")
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero = lit("0")
    padded = concat(
        repeat(zero, -exponent), digits, repeat(zero, exponent + 2 - length(digits))
    )
    return overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
