"""Join requests to the responses stored by a fetcher.

Every request is assigned an ``outcome``: 'usable', or the reason it produced no offer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from offerlens.operators.groups import first_per_group
from offerlens.operators.joins import lookup_join

USABLE = "usable"
HTTP_OK = 200


def is_successful_fetch() -> Column:
    """Return whether the fetch completed with HTTP 200 and no error."""
    return col("fetch_error").isNull() & col("http_status").eqNullSafe(HTTP_OK)


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the latest response per request, by fetch time and then id. Older ones are dropped before the shuffle."""
    return first_per_group(responses, keys, [desc("fetched_at"), desc(id_column)])


def join_responses(
    requests: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join requests to their responses. Unmatched requests get the outcome 'no_response'."""
    return lookup_join(requests, responses, keys, "left").fillna(
        {"outcome": "no_response"}
    )


def filter_usable_responses(requests: DataFrame) -> DataFrame:
    """Keep requests whose response can be parsed into offers."""
    return requests.filter(col("outcome") == USABLE)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests that produced no offer, with the rejection ``reason`` and fetch metadata."""
    rejected = requests.filter(col("outcome") != USABLE).withColumnRenamed(
        "outcome", "reason"
    )
    return rejected.select(
        "channel",
        "request_id",
        "request",
        "reason",
        "http_status",
        "fetch_error",
        "fetched_at",
    )
