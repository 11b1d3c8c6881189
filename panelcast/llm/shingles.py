"""Vectorised word and character shingling of full texts, with shingles represented as 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import Ragged, rebatch_by_text_size, utf8_bytes

# SplitMix64's finaliser multipliers, and its increment, which is odd and is reused as the rolling hash multiplier.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Lookup tables from byte value to class. A token is a run of bytes of the same class; class 0 is a delimiter.
WORD_BYTE_CLASSES = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], np.uint8
)
_IS_PUNCTUATION = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)], np.uint8
)
WORD_PUNCTUATION_BYTE_CLASSES = WORD_BYTE_CLASSES * (1 + _IS_PUNCTUATION)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray = WORD_BYTE_CLASSES
) -> Ragged:
    """Hash each ASCII-lowercased token of each text by summing the hashes of its (position, byte) pairs."""
    data, text_starts = utf8_bytes(texts)
    classes = byte_classes[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[text_starts] = True
    byte_indices = np.flatnonzero(classes)
    starts = np.flatnonzero(is_start[byte_indices])
    positions = np.arange(1, len(byte_indices) + 1) - np.repeat(
        starts, np.diff(starts, append=len(byte_indices))
    )
    packed_pairs = ((positions << 8) | _LOWER_CASE[data[byte_indices]]).view(np.uint64)
    hashes = mix64(np.add.reduceat(mix64(packed_pairs), starts))
    return Ragged(hashes, np.searchsorted(byte_indices[starts], text_starts))


def _code_points(texts: pa.Array) -> Ragged:
    """Return each text's code points, offset by one to reserve 0 for padding."""
    code_points = np.frombuffer(
        utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return Ragged.of_sizes(
        np.add(code_points, 1, dtype=np.uint64), pc.utf8_length(texts).to_numpy()
    )


def window_hashes(units: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` units per row. Shorter rows produce one window, and empty rows none."""
    padding = np.where(units.sizes > 0, np.maximum(width - units.sizes, 0), 0)
    padded = Ragged.of_sizes(
        np.insert(units.values, np.repeat(units.offsets[1:], padding), 0),
        units.sizes + padding,
    )
    hashes = padded.values.copy()
    for step in range(1, width):
        hashes *= _ROLLING_HASH_MULTIPLIER
        hashes[:-step] += padded.values[step:]
    is_full_window = np.ones(len(hashes), bool)
    is_full_window[padded.offsets[1:][padded.sizes > 0, None] - np.arange(1, width)] = (
        False
    )
    return Ragged.of_sizes(
        mix64(hashes[is_full_window]), np.maximum(padded.sizes - width + 1, 0)
    )


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row."""
    values = rows.values.copy()
    for start, end in pairwise(rows.offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return Ragged(
        values[unique_indices[:-1]], np.searchsorted(unique_indices, rows.offsets)
    )


@dataclass(frozen=True)
class Shingling:
    """Generates shingles of ``width`` ASCII-lowercased words or ``width`` unmodified characters.

    A text shorter than ``width`` produces a single shingle, and one with no words (or characters) produces none.
    """

    width: int
    of_characters: bool = False

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a shingle needs a width of at least 1")

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the shingles of each text in a small batch, preserving order and duplicates."""
        return window_hashes(
            _code_points(texts) if self.of_characters else token_hashes(texts),
            self.width,
        )

    def sets(self, table: pa.Table) -> Ragged:
        """Return the sorted, distinct shingles of each ``text`` in a non-empty table."""
        return Ragged.stacked(
            [
                distinct(self.shingles(batch["text"]))
                for batch in rebatch_by_text_size(table.to_batches())
            ]
        )
