"""Corpus table schemas and document helpers shared across operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
)

from offerlens.operators.joins import materialize_join_side
from offerlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def estimate_document_bytes() -> Column:
    """Estimate a document's in-memory size in bytes."""
    row_overhead = 64
    return coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for a target size of ``partition_bytes`` each."""
    total_bytes = docs.agg(F.sum(estimate_document_bytes())).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Filter ``docs`` using ``keep_flags`` (``doc_id``, ``kept``), preserving all columns.

    Rows sharing a ``doc_id``, including null, are retained if any of them is marked as kept. With ``drop_repeats``,
    they are also deduplicated on ``doc_id`` and ``text``. Only rejected or duplicated ids are joined, so the text is
    not shuffled as long as those ids fit in a broadcast.
    """
    by_id = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    excluded_ids = materialize_join_side(
        by_id.filter(~col("kept") | (lit(drop_repeats) & (col("n_rows") > 1)))
    )
    kept_docs = docs.join(
        excluded_ids, docs.doc_id.eqNullSafe(excluded_ids.doc_id), "left_anti"
    )
    duplicate_ids = excluded_ids.filter("kept")
    if not drop_repeats or duplicate_ids.isEmpty():
        return kept_docs
    duplicate_docs = docs.join(
        duplicate_ids, docs.doc_id.eqNullSafe(duplicate_ids.doc_id), "left_semi"
    )
    return kept_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
