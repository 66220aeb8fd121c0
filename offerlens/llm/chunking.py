"""Content-defined text chunking using a rolling gear hash (Xia et al., "FastCDC", 2016).

Each chunk boundary depends only on the immediately preceding bytes, so a passage shared by two documents is
chunked the same way in both, regardless of its offset.
"""

from hashlib import sha256, shake_128

import numpy as np
import pyarrow as pa

# A fixed random number per byte value. The hash shifts by one bit per byte, giving a 16-byte sliding window.
_GEAR_TABLE = np.frombuffer(shake_128(b"gear").digest(512), "<u2")
_WINDOW_BYTES = 16
_DIGEST_BYTES = 16


def find_chunk_boundaries(
    data: np.ndarray, bounds: np.ndarray, avg_chunk_bytes: int
) -> np.ndarray:
    """Return the chunk boundary offsets, including the text ``bounds``. Boundaries never split a UTF-8 character."""
    rolling_hash = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash[:-1] < 2**16 // avg_chunk_bytes) + 1
    cut_points = np.union1d(cut_points[data[cut_points] & 0xC0 != 0x80], bounds)
    # The minimum gap also drops cut points whose hash window overlaps the previous text.
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _WINDOW_BYTES], bounds
    )


def hash_chunks(chunks: pa.BinaryArray) -> list[bytes]:
    """Return each chunk's digest: the first 16 bytes of its SHA-256."""
    return [
        sha256(chunk).digest()[:_DIGEST_BYTES]
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
