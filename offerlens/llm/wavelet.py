"""Wavelet matrix (Claude, Navarro and Ordóñez 2015): a sequence of ids stored as searchable bit-planes.

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably partitioned by the
previous bit, zeros first. A position can therefore be mapped down through the planes by counting bits (rank), and back
up by finding the n-th bit (select).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The rank directory stores the number of set bits before each block of this size, a 1/16 space overhead per plane.
BLOCK_BITS = 512

_WORD_DTYPE = np.dtype("<u8")
_COUNT_DTYPE = np.dtype("<u4")
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)
# Long sequences are processed in chunks that fit in the CPU cache.
_SORT_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids stored as bit-planes with a rank directory.

    ``planes[level, block, word]`` holds the bits, least significant first. ``directory[level, block]`` is the number
    of set bits before that block.
    """

    length: int
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from fewer than 2**32 unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        n_levels = max_id.bit_length()
        n_blocks = len(ids) // BLOCK_BITS + 1
        planes = np.zeros((n_levels, n_blocks * BLOCK_BITS // 8), np.uint8)
        ids = ids.astype(np.min_scalar_type(max_id))
        buffer = np.empty_like(ids)
        for level, plane in enumerate(planes):
            bits = (ids & (1 << (n_levels - 1 - level))) != 0
            plane[: -(-len(ids) // 8)] = np.packbits(bits, bitorder="little")
            for src_slice, indices, dst_slice in _iter_stable_partition_moves(bits):
                ids[src_slice].take(indices, out=buffer[dst_slice], mode="clip")
            ids, buffer = buffer, ids
        planes = planes.view(_WORD_DTYPE).reshape(n_levels, n_blocks, -1)
        cumulative_ones = (
            np.bitwise_count(planes).sum(axis=2, dtype=np.int64).cumsum(axis=1)
        )
        return cls(len(ids), planes, np.pad(cumulative_ones, ((0, 0), (1, 0))))

    @classmethod
    def from_bytes(
        cls, length: int, planes: bytes, directory: bytes
    ) -> "WaveletMatrix":
        """Deserialize a matrix from the output of ``to_bytes``."""
        n_blocks = length // BLOCK_BITS + 1
        counts = (
            np.frombuffer(directory, _COUNT_DTYPE)
            .reshape(-1, n_blocks + 1)
            .astype(np.int64)
        )
        return cls(
            length,
            np.frombuffer(planes, _WORD_DTYPE).reshape(len(counts), n_blocks, -1),
            counts,
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the planes and the rank directory as little-endian bytes."""
        return self.planes.tobytes(), self.directory.astype(_COUNT_DTYPE).tobytes()

    def decode(self) -> np.ndarray:
        """Return all ids in order by inverting the stable partitions, far faster than accessing every position."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(ids)
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            ids[self.length - np.count_nonzero(bits) :] |= 1 << shift
            for original_slice, indices, sorted_slice in _iter_stable_partition_moves(
                bits
            ):
                buffer[original_slice][indices] = ids[sorted_slice]
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bits = (
                self.planes[level].view(np.uint8).ravel()[positions // 8]
                >> positions % 8
                & 1
            )
            ids = 2 * ids + bits
            positions = self._down(level, bits, positions)
        return ids

    def rank(self, token: int, end: int) -> int:
        """Count the occurrences of ``token`` before position ``end``."""
        return len(self._bottom_range(token, end))

    def occurrences(
        self, token: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the positions of ``token`` in ascending order, optionally only the ``[start:stop]`` slice of them."""
        bottom_range = self._bottom_range(token, self.length)[start:stop]
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for chunk in np.array_split(
            positions, len(positions) * BLOCK_BITS // (64 * _SORT_CHUNK_SIZE) + 1
        ):
            for level, bit in reversed(self._path(token)):
                chunk[:] = self._select(level, bit, chunk - bit * self._n_zeros(level))
        return positions

    def _path(self, token: int) -> list[tuple[int, int]]:
        return [
            (level, token >> (len(self.planes) - 1 - level) & 1)
            for level in range(len(self.planes))
        ]

    def _bottom_range(self, token: int, end: int) -> range:
        """Return the contiguous range that occurrences of ``token`` before ``end`` occupy after the final partition."""
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([0, end])
        for level, bit in self._path(token):
            bounds = self._down(level, bit, bounds)
        return range(*bounds)

    def _n_zeros(self, level: int) -> int:
        return self.length - self.directory[level, -1]

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64).astype(
            np.uint64
        )
        words = self.planes[level, blocks] & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        n_ones = self.directory[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._n_zeros(level) + n_ones, positions - n_ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in a plane of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        cumulative_ones = self.directory[level]
        block_ranks = (
            cumulative_ones
            if bit
            else np.arange(len(cumulative_ones)) * BLOCK_BITS - cumulative_ones
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        matches = (
            np.unpackbits(
                self.planes[level, blocks].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        is_before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[blocks])[:, None]
        )
        return blocks * BLOCK_BITS + is_before_target.sum(axis=1)


def _iter_stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source slice, indices within it, destination slice) for each step of a stable partition by ``bits``."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _SORT_CHUNK_SIZE):
        src_slice = slice(start, start + _SORT_CHUNK_SIZE)
        for bit, indices in enumerate(
            [np.flatnonzero(~bits[src_slice]), np.flatnonzero(bits[src_slice])]
        ):
            yield src_slice, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
