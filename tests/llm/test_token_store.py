"""Tests for wavelet matrices and the token store built on them."""

import zlib

import numpy as np
import pytest

from offerlens.llm import queries
from offerlens.llm.token_store import TokenStore, open_shard
from offerlens.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from offerlens.llm.wavelet import WaveletMatrix
from tests.llm.samples import documents, reference_token_ids, edge_case_documents
from tests.support import assert_same_rows, load

TOKENIZER = queries.WORD_TOKENIZER


def reference_documents(rows):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = np.array([*reference_token_ids(TOKENIZER, text), 2], TOKEN_ID_DTYPE)
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 70_000])
@pytest.mark.parametrize("n_ids", [1, 5, 256, 50_000, 2**32])
def test_wavelet_matrix_queries_match_numpy_reference(length, n_ids):
    rng = np.random.default_rng(length)
    ids = rng.choice(np.append(rng.integers(0, n_ids, 20), n_ids - 1), length).astype(
        TOKEN_ID_DTYPE
    )
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all()
    positions = rng.permutation(length)[:600]
    assert (matrix.access(positions) == ids[positions]).all()
    for token in {n_ids - 1, 3, -1, 2**33}:
        expected_positions = np.flatnonzero(ids.astype(np.int64) == token)
        assert matrix.occurrences(token).tolist() == expected_positions.tolist()
        assert (
            matrix.occurrences(token, 1, 3).tolist() == expected_positions[1:3].tolist()
        )
        assert all(
            matrix.rank(token, end) == (expected_positions < end).sum()
            for end in (0, length // 2, length)
        )


def test_edge_cases_round_trip_and_are_searchable(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = edge_case_documents()
    TokenStore.write(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        2,
        shard_tokens=500,
    )
    store = TokenStore(spark, str(tmp_path))
    expected = list(reference_documents(rows))
    assert_same_rows(store.documents(), expected)

    ids = np.frombuffer(b"".join(row[3] for row in expected), TOKEN_ID_DTYPE)
    assert_same_rows(
        store.tokens(len(ids) - 5000, len(ids) + 9),
        list(enumerate(ids.tolist()))[-5000:],
    )
    assert_same_rows(
        store.counts([2, 269, 70_000]),
        [(token, (ids == token).sum()) for token in (2, 269, 70_000)],
    )
    assert_same_rows(
        store.occurrences(2),
        [(start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in expected],
    )

    files = sorted((tmp_path / "shards").glob("*.parquet"))
    assert (
        len(files) > 3
        and (
            np.concatenate([open_shard(str(file)).decode() for file in files]) == ids
        ).all()
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_documents(
        [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")]
    )
    assert_same_rows(
        queries.tokenize_and_store(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_handles_empty_input(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), 2
    )
    assert store.documents().collect() == store.tokens(0, 5).collect() == []
