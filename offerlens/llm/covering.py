"""Covering codes whose codewords serve as anchor points for a Hamming-distance join (Afrati et al. 2012, 2014).

Every word is within the covering radius of its nearest anchor. Any word within a threshold of it is therefore within
radius + threshold of that anchor, so replicating each word to all anchors in that range gives every matching pair a
common join key.

A single code over all 64 bits would either replicate each word thousands of times or have too few anchors to prune
comparisons. Instead, the word is split into segments, each with its own threshold. By the pigeonhole principle, if
the sum of (threshold + 1) exceeds the maximum distance, a matching pair is within the threshold in some segment.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, expr, lit, transform

WORD_BITS = 64
# Widen segments that use a Hamming code by roughly the number of parity bits.
_PARITY_ALLOWANCE = 4
# Approximate cost of shuffling and sorting one copy of a word, measured in comparisons.
_COMPARISONS_PER_COPY = 100


@dataclass(frozen=True)
class CoveringCode:
    """A linear code over a segment of a 64-bit word.

    Its parity-check columns cover all non-zero syndromes, as in a Hamming code, so flipping one bit cancels any
    syndrome and the covering radius is 1. For a threshold of 0, every word is a codeword and the radius is 0.
    """

    bits: range
    threshold: int

    @property
    def radius(self) -> int:
        """The maximum distance from a word to its nearest anchor."""
        return min(1, self.threshold)

    @property
    def n_checks(self) -> int:
        """The number of parity checks."""
        return self.radius * ((len(self.bits) + 1).bit_length() - 1)

    def cost(self, n_words: int) -> float:
        """Estimate the cost per word, in comparisons, for ``n_words`` uniformly distributed words."""
        ball_volume = sum(
            comb(len(self.bits), n_flips)
            for n_flips in range(self.radius + self.threshold + 1)
        )
        words_per_anchor = n_words / 2 ** (len(self.bits) - self.n_checks)
        return (
            ball_volume / 2**self.n_checks * (_COMPARISONS_PER_COPY + words_per_anchor)
        )

    def anchors(self, word: Column) -> Column:
        """Return all anchors within radius + threshold of the word's segment, nearest first."""
        masks = [
            _bitmask(bit for bit in self.bits if self._column(bit) >> check & 1)
            for check in range(self.n_checks)
        ]
        parities = (
            bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(masks)
        )
        table = ", ".join(
            f"array({', '.join(f'{flip}L' for flip in flips)})"
            for flips in self._flips_by_syndrome()
        )
        flips = expr(f"array({table})")[sum(parities, lit(0))]
        return transform(
            flips, lambda flip: word.bitwiseAND(_bitmask(self.bits)).bitwiseXOR(flip)
        )

    def _column(self, bit: int) -> int:
        return bit % (2**self.n_checks - 1) + 1

    def _flips_by_syndrome(self) -> list[list[int]]:
        """Return each syndrome's correction masks of up to radius + threshold bits, ordered by Hamming weight."""
        table: list[list[int]] = [[] for _ in range(2**self.n_checks)]
        for n_flips in range(self.radius + self.threshold + 1):
            for flipped_bits in combinations(self.bits, n_flips):
                table[reduce(xor, map(self._column, flipped_bits), 0)].append(
                    _bitmask(flipped_bits)
                )
        return table


def choose_covering_codes(max_distance: int, n_words: int) -> list[CoveringCode]:
    """Return the ``build_covering_codes`` result with the lowest estimated cost. All candidates find the same pairs.

    At distance 4, three segments give a replication factor of about 36 across 1.3 million anchors. Two give about 190
    across 270 million anchors, which becomes cheaper at a few hundred million words.
    """
    candidates = (
        build_covering_codes(max_distance, n_segments)
        for n_segments in range(1, max_distance // 2 + 2)
    )
    return min(candidates, key=lambda codes: sum(code.cost(n_words) for code in codes))


def build_covering_codes(max_distance: int, n_segments: int) -> list[CoveringCode]:
    """Build codes over consecutive segments so that any two words within ``max_distance`` share an anchor."""
    thresholds = [
        (max_distance + 1 + segment) // n_segments - 1 for segment in range(n_segments)
    ]
    data_bits = max(
        n_segments, WORD_BITS - _PARITY_ALLOWANCE * sum(map(bool, thresholds))
    )
    parity_allowance = (WORD_BITS - data_bits) // max(1, sum(map(bool, thresholds)))
    codes, start = [], 0
    for segment, threshold in enumerate(thresholds):
        width = (data_bits + segment) // n_segments + parity_allowance * bool(threshold)
        codes.append(CoveringCode(range(start, start + width), threshold))
        start += width
    return codes


def _bitmask(bits) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
