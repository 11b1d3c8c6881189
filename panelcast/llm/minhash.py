"""MinHash signatures and LSH band keys."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import Ragged, rebatch_by_text_size
from panelcast.llm.shingles import Shingling, mix64


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``bands * rows`` values, each the minimum shingle hash under a different permutation.

    The permutations are ``a * x`` modulo 2**32 with random odd ``a``: the multiply-shift family of universal hashes,
    whose high bits determine the minimum. The probability that two texts match in a given value equals the Jaccard
    similarity of their shingles.
    """

    shingling: Shingling
    bands: int
    rows: int
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in a band and become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        counter = np.arange(
            1, 2 * self.bands * self.rows + 1, dtype=np.uint64
        ) + np.uint64(self.seed << 32)
        multipliers, band_weights = mix64(counter).reshape(2, -1)
        return multipliers.astype(np.uint32) | 1, band_weights | 1

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of uint32 values per text. A text without shingles gets the maximum in every position."""
        multipliers, _ = self._coefficients
        signatures = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
        offset = 0
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            shingles = self.shingling.shingles(batch["text"])
            non_empty_rows = np.flatnonzero(shingles.sizes)
            values = shingles.values.astype(np.uint32)
            starts = shingles.offsets[non_empty_rows]
            permuted = np.empty_like(values)
            min_hashes = np.empty((len(multipliers), len(non_empty_rows)), np.uint32)
            for multiplier, result in zip(multipliers, min_hashes):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts, out=result
                )
            signatures[offset + non_empty_rows] = min_hashes.T
            offset += len(batch)
        return signatures

    def band_keys(self, batch: pa.RecordBatch) -> Ragged:
        """Return one LSH key per band for each ``text``, hashed from the band's signature values and its index."""
        weighted = self.signatures(batch["text"]) * self._coefficients[1]
        return Ragged(
            mix64(weighted.reshape(-1, self.rows).sum(axis=1)),
            np.arange(len(batch) + 1) * self.bands,
        )
