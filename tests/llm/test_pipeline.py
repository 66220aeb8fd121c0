"""Tests for the pipeline from raw documents to packed sequences. The texts and insults are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offerlens.llm.corpus import filter_kept_documents
from tests.llm.samples import documents, edge_case_documents, prose
from tests.support import assert_same_rows, get_parquet_mtimes

TOXIC = [
    (100 + i, f"{prose(100 + i, 40)} blockhead {prose(500 + i, 9)}") for i in range(45)
]
CLEAN = [(200 + i, prose(200 + i, 50)) for i in range(90)]


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    """Return a directory containing the labels for ``TOXIC`` and ``CLEAN``."""
    toxic = pa.array([1] * len(TOXIC) + [0] * len(CLEAN), pa.int32())
    pq.write_table(
        pa.table({"doc_id": [row[0] for row in TOXIC + CLEAN], "toxic": toxic}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_stages_drop_expected_rows_and_rerun_skips_completed_stages(
    spark, corpus_dir, tmp_path
):
    long_text = prose(1, 3000)
    extra_rows = [
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} more"),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    extra_rows += [(7, "Blockhead"), (None, "no id")]
    rows = [*TOXIC, *CLEAN, *extra_rows, CLEAN[0]]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    out_dir = tmp_path / "out"
    # Simulate the incomplete output of an interrupted stage.
    (out_dir / "exact_dedup" / "attempt-1").mkdir(parents=True)

    packed_df = corpus_pipeline.run(spark, corpus_dir, str(out_dir))

    extra_ids_by_stage = {
        "toxicity": [1, 2, 3, 4, 5, 6, 200],
        "exact_dedup": [2, 3, 5, 6],
        "simhash_near_dedup": [2, 5],
    }
    for stage_name, ids in extra_ids_by_stage.items():
        stage_df = spark.read.parquet(str(max((out_dir / stage_name).iterdir())))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert_same_rows(
            stage_df.select("doc_id", "text"),
            [*CLEAN, extra_rows[-1], *((n, dict(rows)[n]) for n in ids)],
        )
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), stage_df.select("doc_id")
    )
    mtimes = get_parquet_mtimes(out_dir)
    assert (
        corpus_pipeline.run(spark, corpus_dir, str(out_dir)).count()
        == packed_df.count()
        and get_parquet_mtimes(out_dir) == mtimes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    docs = documents(spark, edge_case_documents())
    result = stage(spark, docs, corpus_dir)
    assert {row.doc_id for row in result.collect()} >= {None, 56, 98}
    assert result.columns == docs.columns or name == "best_fit_packing"
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []


def test_filter_keeps_rows_with_same_id_and_optionally_deduplicates(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")])
    flag_rows = [(1, True), (1, True), (1, False), (2, True), (None, False)]
    keep_flags = spark.createDataFrame(flag_rows, "doc_id long, kept boolean")
    assert_same_rows(filter_kept_documents(docs, keep_flags).select("text"), "aabc")
    assert_same_rows(
        filter_kept_documents(docs, keep_flags, drop_repeats=True).select("text"), "abc"
    )
