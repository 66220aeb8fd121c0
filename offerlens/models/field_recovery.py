"""Recover title, seller and price after a shop changes its page layout.

Pages that still parse provide signatures for each field: known titles, known sellers and price formats. Page
elements are matched against these signatures. A location is accepted as a field's new location if its text matches
on pages where the field is missing, and the location is rare on pages that parse.
The second condition rules out false positives such as strikethrough prices, which appear on both kinds of page.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from offerlens.functions.markup import extract_field_texts, extract_located_texts
from offerlens.functions.text import strip, remove_whitespace
from offerlens.operators.joins import lookup_join
from offerlens.operators.pages import LAYOUTS, Layouts
from offerlens.operators.responses import is_successful_fetch
from offerlens.scratch import scratch_table

FIELDS = {
    "product": "product_source",
    "seller": "seller_source",
    "price_raw": "price_source",
}
LAYOUT = "layout"

# Of the pages that contain a location and are missing the field, at least this number and share must match.
_MIN_PAGES = 2
_MIN_SHARE = 0.5
# The location must also be this many times as frequent on pages missing the field as on the others.
_MIN_CONTRAST = 4


def parse_pages(responses: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse and deduplicate successfully fetched pages into layout fields (``found``), ``content`` and ``elements``.

    All elements are kept, as offsets into the content. ``max_marks`` is twice the length of the longest parsed field.
    An element with more characters, excluding spaces and digits, cannot match any field and is skipped in training.
    """
    body = col("body")
    pages = responses.filter(is_successful_fetch()).select(
        "response_id",
        "channel",
        "url",
        "fetched_at",
        extract_field_texts(col("channel"), body, layouts).alias("found"),
        extract_located_texts(body).alias("page"),
    )
    pages = scratch_table(pages.distinct())
    max_length = (
        pages.agg(
            F.max(greatest(*(length(col("found")[field]) for field in FIELDS)))
        ).first()[0]
        or 0
    )
    columns = {
        "content": col("page.text"),
        "elements": col("page.elements"),
        "max_marks": lit(2 * max_length),
    }
    return pages.withColumns(columns).drop("page")


def transform_elements(func: Callable[[Column, Column, Column], Column]) -> Column:
    """Return an array of ``func(element, index, unstripped_text)`` for each element of a page."""

    def map_elements(content: Column) -> Column:
        return transform(
            "elements",
            lambda element, index: func(
                element, index, _slice_content(content, element)
            ),
        )

    # Spark copies a binary column on every read. Binding it to a lambda variable reads it only once per page.
    return transform(array("content"), map_elements)[0]


def get_element_text(element: Column) -> Column:
    """Return an element's full, stripped text, sliced from the page ``content`` by ``start`` and ``length``."""
    return strip(_slice_content(col("content"), element))


def learn_locations(pages: DataFrame) -> DataFrame:
    """Learn the new locations of each ``field`` from ``parse_pages`` output, with their ``n_pages`` and ``share``."""
    is_missing = col("parsed").isNull()
    fields = pages.select(
        "channel", "content", "elements", "max_marks", _explode_fields()
    )
    signatures = fields.filter(col("parsed") != "").select(
        "channel", "field", _text_signature(col("parsed")).alias("look")
    )
    locations = fields.select(
        "channel", "field", "parsed", explode("elements.location").alias("location")
    )

    def with_signature(element: Column, _: Column, text: Column) -> Column:
        signature = when(element["n_marks"] <= col("max_marks"), _text_signature(text))
        return struct(element["location"].alias("location"), signature.alias("look"))

    candidates = fields.filter(is_missing).select(
        "channel", "field", inline(transform_elements(with_signature))
    )
    matches = lookup_join(
        candidates, signatures.distinct(), signatures.columns, "left_semi"
    )

    keys = ["channel", "field", "location"]
    location_counts = locations.groupBy(*keys).agg(
        count_if(is_missing).alias("gaps_here"), count("parsed").alias("parsed_here")
    )
    totals = fields.groupBy(*keys[:2]).agg(
        count_if(is_missing).alias("gaps"), count("parsed").alias("parsed")
    )
    meets_min_contrast = col("gaps_here") / col("gaps") >= _MIN_CONTRAST * try_divide(
        "parsed_here", "parsed"
    )
    return (
        lookup_join(
            matches.groupBy(*keys)
            .agg(count("*").alias("n_pages"))
            .join(location_counts, keys),
            totals,
            keys[:2],
        )
        .withColumn("share", try_divide("n_pages", "gaps_here"))
        .filter(
            (col("n_pages") >= _MIN_PAGES)
            & (col("share") >= _MIN_SHARE)
            & meets_min_contrast
        )
        .select(*keys, "n_pages", "share")
    )


def recover_fields(pages: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each page's fields and their source: a learned location, 'layout', or null if the field is missing.

    A learned location takes precedence, because on a page that contains it any old-layout match is a false positive.
    """
    elements = pages.select("response_id", "channel", inline("elements"))
    candidates = lookup_join(elements, locations, ["channel", "location"])
    rank_key = struct("share", "location", "start", "length")
    best = candidates.groupBy("response_id").agg(
        *(
            F.max(when(col("field") == field, rank_key)).alias(f"best_{field}")
            for field in FIELDS
        )
    )
    columns = []
    for field, source in FIELDS.items():
        learned = col(f"best_{field}")
        parsed = col("found")[field]
        columns.append(coalesce(get_element_text(learned), parsed).alias(field))
        columns.append(
            coalesce(learned["location"], when(parsed.isNotNull(), LAYOUT)).alias(
                source
            )
        )
    return pages.join(best, "response_id", "left").select(
        "response_id", "channel", "url", "fetched_at", *columns
    )


def _slice_content(content: Column, element: Column) -> Column:
    return substring(content, element["start"] + 1, element["length"]).cast("string")


def _explode_fields() -> Column:
    """Explode to one row per ``field``, with the text extracted by the layout as ``parsed``."""
    found = col("found")
    return inline(
        array(
            *(
                struct(lit(field).alias("field"), found[field].alias("parsed"))
                for field in FIELDS
            )
        )
    )


def _text_signature(text: Column) -> Column:
    """Build a match key by removing whitespace and, for prices, replacing each run of digits with a placeholder."""
    compact = remove_whitespace(text)
    return when(
        col("field") == "price_raw", regexp_replace(compact, "[0-9]+", "9")
    ).otherwise(compact)
