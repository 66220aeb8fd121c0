"""Feature hashing for words, so that a model needs no vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlens.llm.tasks import flatten

BUCKET_BITS = 21
# The full word is hashed twice, so that a single collision does not make two words indistinguishable. Prefixes of
# these byte lengths are also hashed, so that a word shares features with its inflections and compounds.
_PREFIX_BYTES = (4, 6)
N_VIEWS = 2 + len(_PREFIX_BYTES)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Odd multipliers with well-mixed bits, one per view.
_MULTIPLIERS = np.random.SeedSequence(0).generate_state(N_VIEWS, np.uint64) | np.uint64(
    1
)


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased alphanumeric words. Return ``buckets[view, word]`` and each text's word offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, bounds = flatten(
        pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
    )
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    padded = np.pad(data, (0, 16))
    uint64_windows = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))

    # Fingerprint each word by its length, its first sixteen bytes and its last eight.
    head = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    middle = uint64_windows[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
    tail = uint64_windows[ends - 8] * (lengths > 16)
    word_hash = _mix(_mix(_mix(head) + middle) + tail + lengths.astype(np.uint64))
    keys = [
        word_hash,
        word_hash,
        *(_mix(head & _LOW_BYTE_MASKS[n]) for n in _PREFIX_BYTES),
    ]
    buckets = [
        (key * multiplier >> (64 - BUCKET_BITS)).astype(np.int32)
        for key, multiplier in zip(keys, _MULTIPLIERS)
    ]
    return np.array(buckets), np.searchsorted(starts, bounds)


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = keys * _MULTIPLIERS[0]
    return keys ^ keys >> 32
