"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Since a site builds its
pages from a few templates, each page first votes for the path of its highest-scoring container. A second pass then
extracts the text using the consensus paths for the page's host.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from offerlens.llm.containers import parse_page
from offerlens.llm.corpus import sanitize_text
from offerlens.llm.tasks import Batches, map_batches, iter_slabs
from offerlens.operators.groups import top_n_per_group
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract each page's article as ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` and ``by_consensus``.

    The text has one block per line, in document order, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.

    A page falls back to its highest-scoring container if it matches none of its host's paths from
    ``find_consensus_paths``, or if its URL is null or has no host. Null or empty HTML produces empty text. Malformed
    or very long HTML is parsed in full. Duplicate rows each vote and each produce an output row. Empty input produces
    empty output.
    """
    with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        extract_host(col("url")),
        sanitize_text("html").alias("html"),
    )
    consensus = materialize_join_side(
        find_consensus_paths(with_host, min_votes, min_share)
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    articles = map_batches(
        with_host.join(consensus, "host", "left"), _extract_articles, schema
    )
    return articles.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase ``host`` without user info, port or a leading "www.", or null if it has none."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return nullif(host, lit("")).alias("host")


def find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return the newline-separated ``paths`` per ``host`` with at least ``min_votes`` and ``min_share`` of its votes.

    Paths are ordered by descending vote count, with ties broken by path. Votes are partially aggregated before the
    shuffle, so very large hosts cause no skew.
    """
    with_host = pages.filter(col("host").isNotNull()).select("host", "html")
    page_votes = map_batches(with_host, _emit_path_votes, "host string, path string")
    counts = scratch_table(
        page_votes.groupBy("host", "path").agg(count("*").alias("n_votes"))
    )
    totals = counts.groupBy("host").agg(F.sum("n_votes").alias("n_total"))
    top_paths = top_n_per_group(
        counts, ["host"], [desc("n_votes"), "path"], int(1 / min_share)
    ).join(totals, "host")
    consensus = top_paths.filter(
        col("n_votes") >= greatest(lit(min_votes), min_share * col("n_total"))
    )
    sorted_paths = sort_array(collect_list(struct("place", "path")))["path"]
    return consensus.groupBy("host").agg(array_join(sorted_paths, "\n").alias("paths"))


def _emit_path_votes(batches: Batches) -> Batches:
    for batch in iter_slabs(batches, "html"):
        best_containers = (
            parse_page(html).best() for html in batch["html"].to_pylist()
        )
        paths = pa.array(
            [
                container.path if container.score else None
                for container in best_containers
            ],
            pa.string(),
        )
        yield pa.record_batch({"host": batch["host"], "path": paths}).drop_null()


def _extract_articles(batches: Batches) -> Batches:
    for batch in iter_slabs(batches, "html"):
        consensus = [
            paths.split("\n") if paths else [] for paths in batch["paths"].to_pylist()
        ]
        paths, texts = zip(
            *(
                parse_page(html).article(host_paths)
                for html, host_paths in zip(batch["html"].to_pylist(), consensus)
            )
        )
        by_consensus = [
            path in host_paths for path, host_paths in zip(paths, consensus)
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "path": paths,
                "by_consensus": by_consensus,
            }
        )
