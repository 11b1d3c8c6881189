"""Utilities for converting between Arrow batches and flat NumPy arrays within a task, in bounded chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing allocates several arrays with 8 bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 128 * 1024


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, in order."""
        values, sizes = zip(*((array.values, array.sizes) for array in arrays))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def between(self, start: int, end: int) -> "Ragged":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_bytes(self, dtype: str) -> pa.Array:
        """Convert to an Arrow binary array, encoding each row's values as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, offsets.buffers()[1], pa.py_buffer(values)],
        )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ``(start, end)`` ranges, each smaller than ``limit`` excluding its last row."""
    return pairwise(
        run_boundaries((np.cumsum(sizes, dtype=np.int64) - sizes) // limit).tolist()
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column. Texts are never split."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def one_per_item(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch on ``item``, keeping the first row for each value."""
    return rows.take(np.unique(rows["item"].to_numpy(), return_index=True)[1])


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to a shard id. The mapping preserves sort order."""
    return (
        ((hashes >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    ).astype(np.int64)


def pack_by_shard(
    sorted_shards: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack entries into one row of list columns per ``shard``, which is far cheaper to shuffle than a row per entry."""
    boundaries = run_boundaries(sorted_shards)
    list_columns = {
        name: Ragged(values, boundaries).as_lists() for name, values in columns.items()
    }
    return {"shard": pa.array(sorted_shards[boundaries[:-1]]), **list_columns}


def lists_to_ragged(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow list column to a ragged array."""
    return Ragged.of_sizes(
        pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
    )
