"""Tests for sequence packing and the linear program used to plan it."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.packing import (
    assemble_sequences,
    encode_and_split_documents,
    pack_pieces,
)
from offerlens.llm.packing_plan import (
    lower_bound,
    plan_sequences,
    round_solution,
    solve_configuration_lp,
)
from offerlens.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import (
    documents,
    unpack_token_ids,
    reference_token_ids,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load

TOKENIZER = queries.BYTE_TOKENIZER


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(TOKENIZER, text), 0]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], TOKEN_ID_DTYPE
            ).tobytes()


def count_sequences(packed_rows, capacity) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_planned_lengths(plan, capacity) -> np.ndarray:
    counts = (
        np.bincount(lengths, minlength=capacity + 1) * n for lengths, n in plan.items()
    )
    return sum(counts, np.zeros(capacity + 1))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_assigns_every_piece_exactly_once(counts):
    demand = np.array([0, *counts])
    plan = plan_sequences(demand)
    assert (count_planned_lengths(plan, len(counts)) == demand).all()
    assert all(
        sum(lengths) <= len(counts) for lengths in plan
    ) and plan.total() >= lower_bound(demand)


def test_plan_is_near_optimal_on_best_fit_worst_case():
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert round_solution(Counter(), demand).total() == 11_000
    assert plan_sequences(demand).total() <= 9100


def test_lp_rounding_leaves_small_residual_for_best_fit():
    demand = np.bincount(
        np.random.default_rng(0).lognormal(4, 1, 1_000_000).astype(int) % 256 + 1
    )
    solution = solve_configuration_lp(demand, rate=0.002, slack=0.005)
    assert (
        np.allclose(count_planned_lengths(solution, 256), demand)
        and sum(map(int, solution.values())) > 0.999 * solution.total()
    )
    assert round_solution(solution, demand).total() <= 1.001 * lower_bound(demand)


def test_edge_cases_round_trip_through_packed_sequences(spark):
    rows = [*edge_case_documents(), (900, " a" * 63), (901, " a" * 64)]
    pieces = encode_and_split_documents(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 64, 0
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces), 64)
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], reference_chunks(rows, 64))
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in packed_rows
    )


def test_packs_sample_data_with_minimal_waste(spark, sample_dir):
    packed_rows = queries.pack_documents(spark, sample_dir).collect()
    pieces = reference_chunks(
        [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")], 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 1
    )


def test_drops_null_or_zero_length_pieces_and_raises_on_oversized(spark):
    pieces = spark.createDataFrame(
        [(1, 0, None), (2, 0, 0), (3, 0, 9)], "doc_id long, piece int, length long"
    )
    assert_same_rows(pack_pieces(pieces, 9), [(3, 0, 9, 0, 0)])
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(pieces, 8)


def test_handles_empty_input(spark):
    assert queries.build_packing_layout(documents(spark, [])).collect() == []
