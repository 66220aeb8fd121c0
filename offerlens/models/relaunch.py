"""Learn extraction rules for new page layouts from days on which a URL was also served in the old layout.

A page shows one offer all day, so the old layout provides ground truth for other fetches of that URL on the same day.
A rule combines one feature of the element containing a field with one of its context, such as "b[2] in p.price"
or "dd after Seller". Only high-precision rules are kept. Class names that vary from page to page never reach the
minimum support, and cards for other products lower the precision of overly broad rules.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from offerlens.functions.dates import utc_date
from offerlens.functions.text import strip, remove_whitespace
from offerlens.models.field_recovery import (
    FIELDS,
    LAYOUT,
    transform_elements,
    get_element_text,
)
from offerlens.operators.groups import first_per_group
from offerlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    can_broadcast,
    materialize_join_side,
    estimate_row_bytes,
)
from offerlens.operators.pages import PAGE_KEYS
from offerlens.scratch import scratch_table

_PAGE_DAY_KEY = [*PAGE_KEYS, "fetch_date"]
_RULE_KEY = ["channel", "rule"]
_BYTES_PER_HASH = 16
_STEP_SEPARATOR = " > "
_INDEX_SUFFIX = r"\[\d+\]\z"


def get_known_offers(pages: DataFrame) -> DataFrame:
    """Return the most frequent offer per URL and ``fetch_date`` as ``known``, using only fully parsed pages."""
    complete = pages.filter(
        forall(
            array(*(col("found")[field] for field in FIELDS)), lambda text: text != ""
        )
    )
    grouped = complete.groupBy(
        *PAGE_KEYS,
        utc_date(col("fetched_at")).alias("fetch_date"),
        col("found").alias("known"),
    )
    return first_per_group(
        grouped.count(), _PAGE_DAY_KEY, [desc("count"), "known"]
    ).drop("count")


def learn_rules(pages: DataFrame, min_urls: int, min_precision: float) -> DataFrame:
    """Learn rules per channel and ``field`` from ``parse_pages`` output, with their ``n_urls`` and ``precision``."""

    def match_field(element: Column, _: Column, text: Column) -> Column:
        position = array_position("known", remove_whitespace(text)).cast("int")
        return when(
            element["n_marks"] <= col("known_length"),
            get(lit(list(FIELDS)), position - 1),
        )

    known_texts = [remove_whitespace(col("known")[field]) for field in FIELDS]
    target_cols = {
        "known": array(*known_texts),
        "known_length": greatest(*map(length, known_texts)),
    }
    dated_pages = pages.select(
        *PAGE_KEYS,
        utc_date(col("fetched_at")).alias("fetch_date"),
        "content",
        "elements",
    )
    examples = lookup_join(
        dated_pages, get_known_offers(pages).withColumns(target_cols), _PAGE_DAY_KEY
    )
    examples = scratch_table(
        examples.select(
            *PAGE_KEYS,
            "content",
            "elements",
            transform_elements(match_field).alias("shown"),
        )
    )

    positives = _explode_elements(
        examples, lambda _, index: get("shown", index + 1).isNotNull(), "shown"
    )
    positives = positives.filter(col("shown").isNotNull())
    hits = _explode_rules(positives).groupBy(*_RULE_KEY, col("shown").alias("field"))
    supported = hits.agg(
        count_distinct("url").alias("n_urls"), count("*").alias("n_hits")
    )
    supported = materialize_join_side(supported.filter(col("n_urls") >= min_urls))
    match_counts = (
        _match_rules(examples.drop("shown"), supported)
        .groupBy(*supported.columns)
        .count()
    )
    accepted = match_counts.filter(col("n_hits") >= min_precision * col("count"))
    # Smooth with one extra miss, so that support breaks ties between rules with perfect precision.
    return accepted.select(
        *_RULE_KEY,
        "field",
        "n_urls",
        (col("n_hits") / (col("count") + 1)).alias("precision"),
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's fields and their source, preferring the most precise rule and then the first element."""
    matches = _match_rules(
        pages.select("response_id", "channel", "content", "elements"),
        materialize_join_side(rules),
    )
    rank_key = struct("precision", -col("place"), "rule", "start", "length")
    best = matches.groupBy("response_id").agg(
        *(
            F.max(when(col("field") == field, rank_key)).alias(f"best_{field}")
            for field in FIELDS
        )
    )
    columns = []
    for field, source in FIELDS.items():
        learned = col(f"best_{field}")
        parsed = col("found")[field]
        text = get_element_text(learned)
        has_moved = learned.isNotNull() & ~remove_whitespace(text).eqNullSafe(
            remove_whitespace(parsed)
        )
        columns.append(when(has_moved, text).otherwise(parsed).alias(field))
        columns.append(
            when(has_moved, learned["rule"])
            .when(parsed.isNotNull(), LAYOUT)
            .alias(source)
        )
    return pages.join(best, "response_id", "left").select(
        "response_id", *PAGE_KEYS, "fetched_at", *columns
    )


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per element and matching rule, regardless of the element's text length."""
    max_length, n_rules, n_bytes = rules.agg(
        F.max(length("rule")), count("*"), F.sum(estimate_row_bytes(rules))
    ).first()
    # A rule contains its label, so text longer than the longest rule cannot match as a label.
    candidates = _explode_rules(
        _explode_elements(
            pages, lambda previous, _: previous["n_marks"] <= (max_length or 0)
        )
    )
    if not can_broadcast(pages.sparkSession, n_bytes or 0):
        # Semi-join on the much smaller rule hashes to filter out most candidates before the shuffle.
        hashes = broadcast_if_small(
            rules.select(xxhash64(*_RULE_KEY).alias("hash")), _BYTES_PER_HASH * n_rules
        )
        candidates = candidates.join(
            hashes, xxhash64(*_RULE_KEY) == col("hash"), "left_semi"
        )
    return candidates.join(rules, _RULE_KEY)


def _explode_elements(
    pages: DataFrame, is_label: Callable[[Column, Column], Column], *extra_cols: str
) -> DataFrame:
    """Explode to one row per element, with its index (``place``), preceding text (``label``) and ``extra_cols`` items.

    Nested elements duplicate each other's text, so a label is materialized only if ``is_label`` is true for the
    preceding element and its index.
    """
    texts = transform_elements(
        lambda element, index, text: when(is_label(element, index), strip(text))
    )
    labelled = pages.withColumn(
        "label", F.slice(array_prepend(texts, lit(None)), 1, size("elements"))
    )
    arrays = "elements", "label", *extra_cols
    exploded = labelled.select(
        "*", posexplode(arrays_zip(*arrays)).alias("place", "entry")
    ).drop("content", *arrays)
    return exploded.select(
        "*", "entry.elements.*", *(f"entry.{name}" for name in arrays[1:])
    ).drop("entry")


def _explode_rules(elements: DataFrame) -> DataFrame:
    """Explode to one row per element and candidate ``rule``. Label-based rules ignore the element's index suffix.

    A path step like "p#a.b.c" yields its tag alone, and the tag with its id or any one class. There are hundreds of
    rows per page, so each part of a location is extracted once, using only expressions that support Spark codegen.
    """
    last_step, suffix = col("last"), col("number")
    parent = substring(
        "location", 1, length("location") - length(last_step) - len(_STEP_SEPARATOR)
    )
    after_label = when(col("place") == 0, " after").otherwise(
        concat(lit(" after "), "label")
    )
    ancestors = (concat(suffix, lit(" in ")), parent), (
        concat(suffix, lit(" under ")),
        col("outer"),
    )
    contexts = (
        struct(link.alias("link"), step.alias("step"))
        for link, step in (*ancestors, (after_label, lit("")))
    )
    return (
        elements.withColumn("last", substring_index("location", _STEP_SEPARATOR, -1))
        .withColumn(
            "number",
            when(
                last_step.endswith("]"), regexp_extract(last_step, _INDEX_SUFFIX, 0)
            ).otherwise(""),
        )
        .withColumn("own", substring(last_step, 1, length(last_step) - length(suffix)))
        .withColumns({"own_tag": _extract_tag("own"), "own_marks": _marks("own")})
        .select("*", inline(array(*contexts)))
        .filter(col("link").isNotNull())
        .select("*", concat("link", _extract_tag("step")).alias("link_to_tag"))
        .withColumn("mark", explode(_marks("step")))
        .withColumn("own_mark", explode_outer("own_marks"))
        .select(
            *elements.columns,
            concat_ws("", "own_tag", "own_mark", "link_to_tag", "mark").alias("rule"),
        )
    )


def _extract_tag(step: str) -> Column:
    return substring_index(substring_index(step, "#", 1), ".", 1)


def _marks(step: str) -> Column:
    """Return an array of an empty string followed by the path step's ``#id`` and ``.class`` selectors."""
    has_selectors = col(step).contains("#") | col(step).contains(".")
    return when(
        has_selectors, regexp_extract_all(step, lit(r"\A|[#.][^#.]+"), 0)
    ).otherwise(array(lit("")))
