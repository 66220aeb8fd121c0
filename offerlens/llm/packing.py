"""Best-fit packing of documents into training sequences, without splitting any document that fits into one."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    least,
    lit,
    sort_array,
    struct,
)

from offerlens.llm.corpus import select_id_and_text
from offerlens.llm.packing_plan import Configuration, plan_sequences
from offerlens.llm.tasks import (
    Batches,
    sizes_to_bounds,
    map_batches,
    concat_ranges,
    iter_slabs,
    unflatten,
)
from offerlens.llm.tokenizing import encoder_for, broadcast_tokenizer
from offerlens.operators.ordering import with_row_number
from offerlens.scratch import scratch_table

_ADDED_COLUMNS = ("sequence_id", "offset")


def encode_and_split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids``. A null or empty text yields one piece with only the end id.
    Duplicate rows and rows with null ids are treated as regular documents.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Batches) -> Batches:
        for batch in iter_slabs(batches):
            ids, doc_bounds = encoder_for(tokenizer_broadcast.value).encode_documents(
                batch["text"], end_id
            )
            n_pieces = -(-np.diff(doc_bounds) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_bounds = np.append(
                0,
                doc_bounds[row_indices + 1]
                - capacity * (n_pieces[row_indices] - 1 - piece_indices),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_bounds[:-1] - doc_bounds[row_indices],
                    "length": np.diff(piece_bounds),
                    "ids": unflatten(ids, piece_bounds),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        encode_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Spark computes a length histogram of at most ``capacity`` counts, ``plan_sequences`` turns it into slots, and the
    n-th piece by length is assigned the n-th slot. The sort is also range-partitioned on the ids, which avoids skew
    by spreading a very common length over many tasks.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of null or zero
    length are dropped, and one longer than ``capacity`` raises ``ValueError``. Empty input returns an empty DataFrame.
    """
    nonempty_pieces = scratch_table(
        pieces.drop(*_ADDED_COLUMNS).filter(col("length") > 0)
    )
    demand = np.zeros(capacity + 2, np.int64)
    for length, count in (
        nonempty_pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    ):
        demand[length] = count
    if demand[-1]:
        raise ValueError(
            f"{demand[-1]} pieces are longer than the capacity of {capacity} tokens."
        )
    placement_runs = pieces.sparkSession.sparkContext.broadcast(
        _build_placement_runs(plan_sequences(demand[:-1]))
    )

    def assign_slots(batches: Batches) -> Batches:
        _, first_sequence, offset, n_slots = placement_runs.value.T
        first_rank = sizes_to_bounds(n_slots) + 1
        for batch in batches:
            rank = batch["sequence_id"].to_numpy()
            run_indices = np.searchsorted(first_rank, rank, "right") - 1
            added_columns = [
                first_sequence[run_indices] + rank - first_rank[run_indices],
                offset[run_indices],
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *added_columns],
                [*batch.schema.names[1:], *_ADDED_COLUMNS],
            )

    ranked = with_row_number(
        nonempty_pieces, ["length", "doc_id", "piece"], name="sequence_id"
    )
    placeholder_columns = {name: lit(0).cast("long") for name in _ADDED_COLUMNS}
    return map_batches(
        ranked,
        assign_slots,
        nonempty_pieces.withColumns(placeholder_columns).schema.toDDL(),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_placement_runs(plan: Counter[Configuration]) -> np.ndarray:
    """Run-length encode slots over consecutive sequences as (length, first sequence, offset, count), sorted by length."""
    runs, sequence_id = [], 0
    for configuration, count in sorted(plan.items()):
        runs += [
            (length, sequence_id, offset, count)
            for length, offset in zip(configuration, sizes_to_bounds(configuration))
        ]
        sequence_id += count
    return np.array(sorted(runs), np.int64).reshape(-1, 4)
