"""A wavelet matrix: a sequence of ids stored as one bit-plane per bit, which can be queried without decoding it.

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably partitioned by
their bit in the previous plane, zeros first. Rank maps a position down the planes, and select maps it back up.
"""

import numpy as np

# The rank directory stores the cumulative popcount before every block of this many bits, a 3% space overhead.
BLOCK_BITS = 1024
_WORDS_PER_BLOCK = BLOCK_BITS // 64


class WaveletMatrix:
    """A sequence of ``length`` ids, stored as serialized bit-planes and a rank directory."""

    def __init__(self, length: int, planes: bytes, ranks: bytes):
        self.length = length
        self.planes = planes
        self.ranks = ranks
        n_blocks = length // BLOCK_BITS + 1
        self._words = np.frombuffer(planes, "<u8").reshape(
            -1, n_blocks, _WORDS_PER_BLOCK
        )
        self._ones = (
            np.frombuffer(ranks, "<u4").reshape(-1, n_blocks + 1).astype(np.int64)
        )
        self._zeros = length - self._ones[:, -1]
        self._levels = len(self._words)

    @classmethod
    def of(cls, ids: np.ndarray, id_bits: int) -> "WaveletMatrix":
        """Build a wavelet matrix from ids less than ``2 ** id_bits``."""
        ids = ids.astype(np.min_scalar_type(2**id_bits - 1))
        planes = np.zeros(
            (id_bits, (len(ids) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        for level in range(id_bits):
            is_one = (ids & (1 << (id_bits - 1 - level))) != 0
            packed = np.packbits(is_one, bitorder="little")
            planes[level, : len(packed)] = packed
            ids = np.concatenate([ids.compress(~is_one), ids.compress(is_one)])
        popcounts = (
            np.bitwise_count(planes.view("<u8"))
            .reshape(id_bits, -1, _WORDS_PER_BLOCK)
            .sum(axis=2)
        )
        ranks = np.pad(popcounts.cumsum(axis=1), ((0, 0), (1, 0)))
        return cls(len(ids), planes.tobytes(), ranks.astype("<u4").tobytes())

    def _bits(self, level: int, blocks: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self._words[level, blocks].view(np.uint8), bitorder="little"
        ).view(bool)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masked_words = self._words[level, blocks] & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        return self._ones[level, blocks] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the k-th occurrence of ``bit``, for each zero-based k in ``ranks``."""
        ones = self._ones[level]
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        blocks, block_indices = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        bit_offsets = np.flatnonzero(self._bits(level, blocks) == bit) % BLOCK_BITS
        skipped_counts = block_ranks[blocks + 1] - np.cumsum(
            block_ranks[blocks + 1] - block_ranks[blocks]
        )
        return (
            blocks[block_indices] * BLOCK_BITS
            + bit_offsets[ranks - skipped_counts[block_indices]]
        )

    def _down(self, level: int, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _follow(self, tokens: np.ndarray, position: int) -> np.ndarray:
        """Map a position down through all planes, following the bits of each token."""
        positions = np.full(len(tokens), position)
        for level in range(self._levels):
            positions = self._down(
                level, positions, (tokens >> (self._levels - 1 - level)) & 1
            )
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(self._levels):
            bits = (
                self._words[level].view(np.uint8).ravel()[positions >> 3]
                >> (positions & 7)
            ) & 1
            ids = 2 * ids + bits
            positions = self._down(level, positions, bits)
        return ids

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token."""
        return np.where(
            tokens >> self._levels == 0,
            self._follow(tokens, self.length) - self._follow(tokens, 0),
            0,
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        tokens = np.array([token])
        positions = self._follow(tokens, 0) + np.arange(self.count(tokens)[0])
        for level in reversed(range(self._levels)):
            bit = (token >> (self._levels - 1 - level)) & 1
            positions = self._select(level, bit, positions - bit * self._zeros[level])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting the stable partitions from the last plane up."""
        ids = np.zeros(self.length, np.min_scalar_type(2**self._levels - 1))
        for level in reversed(range(self._levels)):
            is_one = self._bits(level, slice(None))[: self.length]
            n_zeros = self._zeros[level]
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~is_one)] = ids[:n_zeros]
            restored_ids[np.flatnonzero(is_one)] = ids[n_zeros:] | (
                1 << (self._levels - 1 - level)
            )
            ids = restored_ids
        return ids
