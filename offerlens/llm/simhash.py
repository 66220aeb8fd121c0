"""Near-duplicate detection with SimHash fingerprints (Charikar 2002), using covering-code anchors as join keys."""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, posexplode, xxhash64
from xxhash import xxh64_intdigest

from offerlens.llm.components import UnionFind, find_duplicate_components
from offerlens.llm.covering import WORD_BITS, CoveringCode, choose_covering_codes
from offerlens.llm.tasks import (
    Batches,
    sizes_to_bounds,
    map_batches,
    concat_ranges,
    slice_by_size,
    iter_slabs,
)
from offerlens.llm.tiles import assign_tiles
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table

HASH_SEED = 42

# Limit the size of the arrays that a task processes at a time.
_SHINGLES_PER_BLOCK = 1 << 15
_PAIRS_PER_BLOCK = 1 << 20


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit), ``component_id`` and ``kept`` for every row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``; no pair is
    missed. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.
    Fingerprints are deduplicated before the join, and anchors with more than ``tile_rows`` of them are split into tiles.

    Null, empty and blank texts have a fingerprint of zero and are matched like any other. Duplicate rows get the same
    result. A null id is kept only if its component has no other id. Texts may have any length. Empty input returns an
    empty DataFrame.
    """
    fingerprints = scratch_table(compute_fingerprints(docs, shingle_words))
    nodes = scratch_table(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    codes = choose_covering_codes(max_distance, nodes.count())
    edges = link_similar_fingerprints(
        nodes.select("node"), max_distance, codes, tile_rows
    )
    components = materialize_join_side(
        find_duplicate_components(nodes, edges).select(
            col("node").alias("fingerprint"), "component_id"
        )
    )
    component_id = coalesce("component_id", "doc_id")
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, which has the bits set in more than half of the text's shingle hashes.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words,
    or all words if there are fewer, joined by spaces and hashed with XXH64. Every occurrence of a shingle is counted.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in iter_slabs(batches):
            fingerprints = [
                _compute_simhash(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return map_batches(texts, fingerprint_batches, "doc_id long, fingerprint long")


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, codes: list[CoveringCode], tile_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct fingerprints (``node``) with the same components as all matching pairs."""
    anchored_dfs = [
        nodes.select(
            "node", posexplode(code.anchors(col("node"))).alias("nearness", "anchor")
        )
        for code in codes
    ]
    members = reduce(DataFrame.union, anchored_dfs).select(
        "anchor", "node", (col("nearness") == 0).alias("is_resident")
    )
    tiles = assign_tiles(members, ["anchor"], tile_rows)
    # A hash collision merges tiles, which adds comparisons but cannot produce false positives.
    tiles = tiles.select(
        xxhash64("anchor", "tile").alias("tile"), "node", "is_resident", "is_visitor"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        sorted_tiles,
        partial(_compare_tiles, max_distance=max_distance),
        "a long, b long",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(WORD_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BLOCK):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLES_PER_BLOCK]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, WORD_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _compare_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare each tile's indexed (``is_resident``) and probe (``is_visitor``) rows; emit a spanning forest of matches."""
    for batch in _rebatch_by_tile(batches):
        tile, node, is_indexed, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        tile_indices = np.cumsum(np.append(False, tile[1:] != tile[:-1]))
        indexed_rows = np.flatnonzero(is_indexed)
        probe_rows = np.flatnonzero(is_probe)
        n_probes = np.bincount(tile_indices[probe_rows], minlength=tile_indices[-1] + 1)
        starts = sizes_to_bounds(n_probes)[tile_indices[indexed_rows]]
        counts = n_probes[tile_indices[indexed_rows]]
        forest = UnionFind(node)
        for block in slice_by_size(counts, _PAIRS_PER_BLOCK):
            left = np.repeat(indexed_rows[block], counts[block])
            right = probe_rows[concat_ranges(starts[block], counts[block])]
            a, b = node[left], node[right]
            # A matching pair appears under the primary anchor of both fingerprints, so keep only one direction.
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a < b
            )
            forest.link(left[is_match], right[is_match])
        yield pa.record_batch(list(forest.spanning_links()), ["a", "b"])


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted input so that no tile spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tile, tile[-1])):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)
