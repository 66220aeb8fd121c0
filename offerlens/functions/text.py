"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    upper,
    url_encode,
)

_WHITESPACE = r"\p{IsWhite_Space}"
_WHITESPACE_CHARS = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_WORD = r"[\p{L}\p{Nd}]+"

# Tracking query parameters and company legal-form suffixes, both removed during normalization.
_TRACKING_PARAMETERS = "utm_[a-z]+|ref|pos|tag|gclid|fbclid"
_LEGAL_FORMS = "ag|co|gbr|gmbh|inc|kg|llc|ltd|ohg|ug"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` would leave tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def remove_whitespace(text: Column) -> Column:
    """Remove all Unicode whitespace."""
    return regexp_replace(text, _WHITESPACE, "")


def remove_chars(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def tokens(text: Column) -> Column:
    """Split text into distinct lowercase alphanumeric tokens."""
    return array_distinct(regexp_extract_all(lower(text), lit(_WORD), 0))


def hash_name(name: Column) -> Column:
    """Hash a name to a fixed-size shuffle key: the first 16 bytes of its SHA-256. Null maps to empty bytes."""
    # A non-nullable key avoids recomputing the hash in the null filters that Spark inserts before a join.
    return coalesce(unhex(substring(sha2(name, 256), 1, 32)), lit(b""))


def form_encode(text: Column) -> Column:
    """URL-encode a query parameter: keep ASCII alphanumerics and ``_.-~``, map spaces to ``+`` and the rest to ``%XX``."""
    with_star_escaped = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(with_star_escaped, lit("%7E"), lit("~"))


def recipient_lists(text: Column) -> Column:
    """Split comma-separated addresses, dropping blanks and keeping order and duplicates. Null maps to an empty array."""
    return array_remove(transform(split(coalesce(text, lit("")), ","), strip), "")


def canonical_url(text: Column) -> Column:
    """Normalize a URL: trim it, lowercase the host, drop the fragment and tracking parameters. Return null if invalid."""
    host, path, query = (
        regexp_extract(
            strip(text),
            r"(?i)\A(https?://[^/?#\s]++)([^?#\s]*+)\??+([^#\s]*+)(?:#.*)?\z",
            group,
        )
        for group in (1, 2, 3)
    )
    parameters = F.filter(
        split(query, "&"),
        lambda pair: ~pair.rlike(rf"\A(?:{_TRACKING_PARAMETERS})?(?:=|\z)"),
    )
    normalized_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return nullif(concat_ws("?", concat(lower(host), path), normalized_query), lit(""))


def seller_key(name: Column) -> Column:
    """Normalize a seller name to a lowercase alphanumeric key without legal-form suffixes."""
    words = array_join(regexp_extract_all(lower(upper(name)), lit(_WORD), 0), " ")
    return remove_chars(
        regexp_replace(words, rf"(?: (?:{_LEGAL_FORMS})){{1,4}}\z", ""), " "
    )
