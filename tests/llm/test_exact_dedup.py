"""Tests for exact deduplication based on content-defined chunking."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col

from offerlens.llm import exact_dedup, queries
from offerlens.sources.tables import table_path
from tests.llm.samples import documents, edge_case_documents, prose
from tests.support import assert_same_rows, get_physical_plan


def brute_force(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_edge_cases_with_and_without_digest_collisions(spark, digest_bits):
    rows = edge_case_documents()
    assert_same_rows(
        exact_dedup.find_exact_duplicates(documents(spark, rows), digest_bits),
        brute_force(rows),
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(exact_dedup.EXACT_DUPLICATES_SQL).to_arrow_table()
    result = queries.flag_exact_duplicates(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_texts_differing_only_in_invalid_utf8_bytes_are_not_duplicates(spark):
    # The byte literals are intentionally invalid UTF-8.
    texts = [b"a\xff", b"a\xfe", b"a\xff", "aÿ".encode()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, raw binary")
    result = exact_dedup.find_exact_duplicates(
        df.withColumn("text", col("raw").cast("string"))
    )
    assert_same_rows(
        result.select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2), (3, 3)]
    )


def test_chunking_is_lossless_stable_under_insertion_and_avoids_python_udfs(spark):
    text = prose(1, 3000)
    texts = [text, f"Something new. {text}", "ab" * 3000 + "🙂\r\n", ""]
    chunked = exact_dedup._with_chunks(
        documents(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    chunks = [row.chunks for row in sorted(chunked.collect())]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 15 and len(set(chunks[0]) - set(chunks[1])) <= 3
    assert "Python" not in get_physical_plan(chunked)


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []
