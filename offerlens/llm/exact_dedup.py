"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries, and each distinct chunk is assigned an id. The list of chunk ids is
the text's manifest (the ``recipe`` column). Two texts are equal if and only if their manifests are. Text is shuffled
once, as distinct chunks, to check for hash collisions. All grouping and joining uses the manifests, which are about a
hundred times smaller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlens.operators.joins import lookup_join, materialize_join_side
from offerlens.scratch import scratch_table

# Candidate chunk boundaries follow a period, a newline, or a long run without either.
_SEGMENT = r"(?s)[^.\n]{0,1023}+.?"
# Mean and maximum segments per chunk. A segment's hash determines whether it ends a chunk.
_MEAN_SEGMENTS = 16
_MAX_SEGMENTS = 256

# DuckDB SQL equivalent of ``find_exact_duplicates`` on the ``documents`` table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared byte for byte, with null treated as the empty string. The largest ``doc_id`` in each group is
    kept. Duplicate rows are all counted and get the same result. A null id is kept only if its group has no other id.
    Texts may have any length, and empty input produces empty output. Lowering ``digest_bits`` causes more collisions
    to resolve but never changes the result.
    """
    text = coalesce("text", lit(""))
    is_utf8 = is_valid_utf8(text)
    # Decode invalid UTF-8 as Latin-1 so that regex matching preserves every byte.
    decoded = when(is_utf8, text).otherwise(decode(text.cast("binary"), "ISO-8859-1"))
    chunked = _with_chunks(
        docs.select(
            "doc_id",
            sha2(text, 256).alias("text_sha256"),
            is_utf8.alias("is_utf8"),
            decoded.alias("text"),
        )
    )
    manifests = scratch_table(_build_chunk_manifests(chunked, digest_bits))
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(
        manifests, groups.filter(col("group_size") > 1), ["recipe"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _with_chunks(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of its content-defined ``chunks``."""
    segments = col("segments")
    boundaries = col("cuts")

    def is_boundary(offset: Column) -> Column:
        is_content_boundary = F.hash(get(segments, offset - 1)) % _MEAN_SEGMENTS == 0
        return (
            (offset % _MAX_SEGMENTS == 0)
            | (offset == size(segments))
            | is_content_boundary
        )

    def build_chunk(end: Column, index: Column) -> Column:
        return array_join(
            F.slice(segments, boundaries[index] + 1, end - boundaries[index]), ""
        )

    return (
        texts.withColumn("segments", regexp_extract_all("text", lit(_SEGMENT), 0))
        .withColumn("cuts", F.filter(sequence(lit(0), size(segments)), is_boundary))
        .withColumn(
            "chunks", transform(F.slice(boundaries, 2, size(boundaries)), build_chunk)
        )
        .drop("text", "segments", "cuts")
    )


def _build_chunk_manifests(chunked: DataFrame, digest_bits: int) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the chunk manifest (``recipe``) for each document.

    A chunk is identified by its digest, plus a variant number if the digest collides with another chunk's.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - digest_bits)

    # Use posexplode_outer so Spark does not infer a filter that would chunk every text a second time.
    chunks = chunked.select(
        "text_sha256", posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("digest", hash_chunk(col("chunk")))
    manifests = chunked.withColumn("digests", transform("chunks", hash_chunk))
    manifest_fields = ["is_utf8", "digests"]
    collisions = scratch_table(_find_digest_collisions(chunks))
    if not collisions.isEmpty():
        variants = sort_array(collect_set(struct("position", "variant"))).alias(
            "variants"
        )
        by_text = (
            chunks.join(materialize_join_side(collisions), ["digest", "chunk"])
            .groupBy("text_sha256")
            .agg(variants)
        )
        manifests = lookup_join(manifests, by_text, ["text_sha256"], "left")
        manifest_fields.append("variants")
    return manifests.select(
        "doc_id", "text_sha256", struct(*manifest_fields).alias("recipe")
    )


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a ``digest`` and return all but the first, each with a ``variant`` number.

    Chunks are compared byte for byte. Each task shuffles a distinct chunk only once, so common chunks cause no skew.
    """
    by_digest = chunks.groupBy("digest").agg(
        sort_array(collect_set("chunk")).alias("chunks")
    )
    variants = by_digest.filter(size("chunks") > 1).select(
        "digest", posexplode("chunks").alias("variant", "chunk")
    )
    return variants.filter(col("variant") > 0)
