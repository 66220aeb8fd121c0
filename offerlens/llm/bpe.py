"""Byte-level BPE encoding with chunk deduplication across documents, and the corresponding decoding.

Spark counts content-defined chunks by digest across the corpus. Each chunk that occurs more than once is encoded
once, and its token ids are joined to the documents that contain it. Chunk boundaries can fall inside words, so the ids
around each boundary are then repaired: the surrounding text is re-encoded out to the nearest offset on either side
where the per-chunk and full-text tokenizations align exactly.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    xxhash64,
)
from tokenizers.decoders import ByteLevel

from offerlens.llm.chunking import find_chunk_boundaries, hash_chunks
from offerlens.llm.corpus import select_id_and_text
from offerlens.llm.key_filter import split_by_bloom_filter
from offerlens.llm.tasks import (
    Batches,
    sizes_to_bounds,
    flatten,
    map_batches,
    iter_slabs,
    unflatten,
)
from offerlens.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
    find_word_boundaries,
)
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A row duplicated (same id and text) across more slabs than this is encoded locally, avoiding skew onto a single task.
_MAX_SLABS_PER_ROW = 16


def encode_texts(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1024, decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``n_reused`` (tokens from shared chunks) and ``ids``.

    The ids match the output of the ``tokenizers`` library without added special tokens, truncation or padding. With
    ``decoded``, the ids are also decoded in the same pass into a ``decoded`` column.

    A fixed-size Bloom filter keeps documents with no shared chunks out of the shuffles. Null or empty text yields no
    tokens. Null ids, duplicate rows and very long texts are encoded normally. Empty input produces empty output.
    Tokenizers that do not preserve the text byte for byte are rejected.
    """
    definition = _broadcast_byte_level_tokenizer(docs, tokenizer_path)
    # Key rows by a content hash, since ids may be null or duplicated.
    texts = select_id_and_text(docs).withColumn("row_key", xxhash64("doc_id", "text"))
    find_chunks = partial(_find_chunks, chunk_bytes=chunk_bytes)
    chunk_refs = scratch_table(
        map_batches(texts, find_chunks, "row_key long, digest binary")
    )
    chunk_counts = chunk_refs.groupBy("digest").agg(
        count("*").alias("n_uses"), F.min("row_key").alias("row_key")
    )
    shared_chunks = scratch_table(chunk_counts.filter(col("n_uses") > 1).drop("n_uses"))

    digests_by_row = shared_chunks.groupBy("row_key").agg(
        collect_list("digest").alias("digests")
    )
    source_docs = split_by_bloom_filter(texts, shared_chunks, "row_key")[
        0
    ].dropDuplicates(["row_key"])
    encode_chunks = partial(
        _encode_shared_chunks, definition=definition, chunk_bytes=chunk_bytes
    )
    encoded_chunks = map_batches(
        source_docs.join(digests_by_row, "row_key"),
        encode_chunks,
        "digest binary, packed_ids binary",
    )

    shared_refs = chunk_refs.join(
        materialize_join_side(shared_chunks.select("digest")), "digest", "left_semi"
    )
    shared_refs = (
        shared_refs.groupBy("row_key", "digest")
        .count()
        .filter(col("count") <= _MAX_SLABS_PER_ROW)
    )
    shared_refs = scratch_table(shared_refs.drop("count"))
    candidates, unmatched = split_by_bloom_filter(texts, shared_refs, "row_key")
    chunks_by_row = shared_refs.join(encoded_chunks.hint("merge"), "digest").groupBy(
        "row_key"
    )
    chunks_by_row = chunks_by_row.agg(
        collect_list(struct("digest", "packed_ids")).alias("ready")
    )
    enriched = candidates.join(
        chunks_by_row.hint("merge"), "row_key", "left"
    ).unionByName(unmatched, allowMissingColumns=True)

    assemble = partial(
        _assemble_token_ids,
        definition=definition,
        chunk_bytes=chunk_bytes,
        decoded=decoded,
    )
    schema = "doc_id long, n_tokens long, n_reused long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_batches(enriched, assemble, schema)


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``, matching ``tokenizers`` with no tokens skipped.

    Null ids decode to an empty string, unknown ids are ignored, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_byte_level_tokenizer(encoded, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for slab in iter_slabs(batches, "ids"):
            texts = _decode(encoder_for(definition.value), slab["ids"])
            yield pa.record_batch({"doc_id": slab["doc_id"], "text": texts})

    input_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def _broadcast_byte_level_tokenizer(df: DataFrame, path: str) -> Broadcast:
    definition = broadcast_tokenizer(df.sparkSession, path)
    encoder = encoder_for(definition.value)
    if encoder.tokenizer.normalizer or not isinstance(
        encoder.tokenizer.decoder, ByteLevel
    ):
        raise ValueError(
            f"{path} is no byte-level tokenizer that leaves texts as they are."
        )
    if not encoder.splits_at_words:
        raise ValueError(
            f"{path} does not split texts into words, so no chunk's tokens are sure to fit elsewhere."
        )
    return definition


def _find_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for slab in iter_slabs(batches):
        data, bounds = flatten(slab["text"])
        chunk_bounds = find_chunk_boundaries(data, bounds, chunk_bytes)
        row_keys = slab["row_key"].take(
            np.searchsorted(bounds, chunk_bounds[:-1], "right") - 1
        )
        digests = pa.array(hash_chunks(unflatten(data, chunk_bounds)), pa.binary())
        chunk_refs = pa.table({"row_key": row_keys, "digest": digests})
        yield from chunk_refs.group_by(
            chunk_refs.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _encode_shared_chunks(
    batches: Batches, definition: Broadcast, chunk_bytes: int
) -> Batches:
    for slab in iter_slabs(batches):
        encoder = encoder_for(definition.value)
        data, bounds = flatten(slab["text"])
        chunks = unflatten(data, find_chunk_boundaries(data, bounds, chunk_bytes))
        index_by_digest = {
            digest: index for index, digest in enumerate(hash_chunks(chunks))
        }
        digests = sorted(
            index_by_digest.keys() & set(slab["digests"].flatten().to_pylist())
        )
        shared_chunks = chunks.take(
            np.array([index_by_digest[digest] for digest in digests], np.int64)
        )
        ids, id_bounds = flatten(encoder.encode(shared_chunks), TOKEN_ID_DTYPE)
        packed_ids = unflatten(ids.astype(_token_id_dtype(encoder)), id_bounds)
        yield pa.record_batch(
            {"digest": pa.array(digests, pa.binary()), "packed_ids": packed_ids}
        )


def _assemble_token_ids(
    batches: Batches, definition: Broadcast, chunk_bytes: int, decoded: bool
) -> Batches:
    """Concatenate the token ids of each text's chunks, encoding any missing from ``ready``, and repair the boundaries."""
    for slab in iter_slabs(batches):
        encoder = encoder_for(definition.value)
        data, bounds = flatten(slab["text"])
        chunk_bounds = find_chunk_boundaries(data, bounds, chunk_bytes)
        chunks = unflatten(data, chunk_bounds)

        cached_digests, packed_ids = slab["ready"].flatten().flatten()
        cached_ids, cached_bounds = flatten(packed_ids, _token_id_dtype(encoder))
        index_by_digest = {
            digest: index for index, digest in enumerate(cached_digests.to_pylist())
        }
        indices = np.array(
            [index_by_digest.get(digest, -1) for digest in hash_chunks(chunks)],
            np.int64,
        )
        is_uncached = indices < 0
        indices[is_uncached] = len(cached_digests) + np.arange(is_uncached.sum())
        encoded_chunks = [
            unflatten(cached_ids.astype(TOKEN_ID_DTYPE), cached_bounds),
            encoder.encode(chunks.filter(is_uncached)),
        ]
        concatenated_ids, chunk_id_bounds = flatten(
            pa.concat_arrays(encoded_chunks).take(indices), TOKEN_ID_DTYPE
        )

        ids = _repair_chunk_boundaries(
            encoder, data, bounds, chunk_bounds, concatenated_ids
        )
        id_bounds = np.searchsorted(_token_offsets(encoder, ids), bounds)
        columns = {
            "doc_id": slab["doc_id"],
            "n_tokens": np.diff(id_bounds),
            "n_reused": np.diff(
                sizes_to_bounds(np.diff(chunk_id_bounds) * ~is_uncached)[
                    np.searchsorted(chunk_bounds, bounds)
                ]
            ),
            "ids": unflatten(ids, id_bounds),
        }
        yield pa.record_batch(
            columns | ({"decoded": _decode(encoder, columns["ids"])} if decoded else {})
        )


def _repair_chunk_boundaries(
    encoder: Encoder,
    data: np.ndarray,
    bounds: np.ndarray,
    chunk_bounds: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Convert the token ids of independently encoded chunks into the token ids of the full texts.

    The two encodings align wherever a chunk's token starts at a pre-tokenizer word boundary of the full text. The
    window around each chunk boundary expands to the nearest such offsets, across whole chunks if needed, and is re-encoded.
    """
    token_starts = _token_offsets(encoder, ids)
    is_token_start = np.zeros(len(data) + 1, bool)
    is_token_start[token_starts] = True
    sync_points = find_word_boundaries(data, bounds)
    sync_points = sync_points[is_token_start[sync_points]]
    next_sync_indices = np.searchsorted(sync_points, chunk_bounds)
    window_ends = np.unique(
        next_sync_indices[sync_points[next_sync_indices] != chunk_bounds]
    )
    # Segments alternate between unchanged spans and windows to re-encode.
    segment_bounds = np.concatenate(
        [
            [0],
            np.column_stack(
                [sync_points[window_ends - 1], sync_points[window_ends]]
            ).ravel(),
            [len(data)],
        ]
    )
    segments = unflatten(ids, np.searchsorted(token_starts, segment_bounds))
    order = np.arange(len(segments))
    repaired = encoder.encode(unflatten(data, segment_bounds).take(order[1::2]))
    order[1::2] = len(segments) + np.arange(len(repaired))
    return flatten(pa.concat_arrays([segments, repaired]).take(order), TOKEN_ID_DTYPE)[
        0
    ]


def _decode(encoder: Encoder, ids_by_text: pa.BinaryArray) -> pa.StringArray:
    vocab_bytes = _get_vocab_bytes(encoder)
    ids, bounds = flatten(ids_by_text, TOKEN_ID_DTYPE)
    data, token_starts = flatten(
        vocab_bytes.take(np.minimum(ids, len(vocab_bytes) - 1))
    )
    texts = unflatten(data, token_starts[bounds]).to_numpy(zero_copy_only=False)
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _token_offsets(encoder: Encoder, ids: np.ndarray) -> np.ndarray:
    return sizes_to_bounds(np.diff(flatten(_get_vocab_bytes(encoder))[1]).take(ids))


def _token_id_dtype(encoder: Encoder) -> np.dtype:
    """Return the smallest dtype that fits the vocabulary's token ids, used to reduce shuffle size."""
    return np.min_scalar_type(len(_get_vocab_bytes(encoder))).newbyteorder("<")


@lru_cache(maxsize=1)
def _get_vocab_bytes(encoder: Encoder) -> pa.LargeBinaryArray:
    """Return each token's bytes indexed by id, with a trailing empty entry for unknown ids."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_by_char = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    vocabulary = encoder.tokenizer.get_vocab()
    vocab_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        vocab_bytes[token_id] = (
            bytes(map(byte_by_char.get, token))
            if byte_by_char.keys() >= set(token)
            else token.encode()
        )
    return pa.array(vocab_bytes, pa.large_binary())
