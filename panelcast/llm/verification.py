"""Verify candidate texts by exact Jaccard similarity, one bounded-size *tile* at a time.

Each tile is computed as one matrix product inside a task, and yields a spanning forest instead of all of its links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from panelcast.llm.arrays import Ragged, run_boundaries, chunk_ranges
from panelcast.llm.components import find_local_roots
from panelcast.llm.shingles import Shingling

# Per-text overhead: even the shortest text costs about as much to process as this many bytes.
MIN_TEXT_BYTES = 1024
_BATCH_BYTES = 2**20
_MATRIX_CELLS = 2**22
# Most tiles hold only two or three short texts, so tiles are batched to about this many shingles per matrix product.
_SHINGLES_PER_PRODUCT = 8000
_ITEM_SHINGLES = 100


@dataclass(frozen=True)
class Jaccard:
    """Match criterion: two texts are linked when their shingle sets' Jaccard similarity is at least ``threshold``."""

    shingling: Shingling
    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are decided with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Not valid for self-pairs."""
    _, value_indices, value_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    shared_mask = is_shared[value_indices]
    rows = sets.row_numbers[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[value_indices[shared_mask]]
    n_sets = len(sets.offsets) - 1
    n_shared = np.count_nonzero(is_shared)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((n_sets, min(chunk_width, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _find_links(
    tiles: pa.Table, jaccard: Jaccard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source and destination row indices of the links in a table of complete tiles."""
    sets = jaccard.shingling.sets(tiles)
    tile_ids = tiles["tile"].to_numpy()
    sides = tiles["side"].to_numpy()
    (numerator, denominator), sizes, bounds = (
        jaccard.ratio.as_integer_ratio(),
        sets.sizes,
        run_boundaries(tile_ids),
    )
    for tile_range in chunk_ranges(
        np.diff(sets.offsets[bounds] + _ITEM_SHINGLES * bounds), _SHINGLES_PER_PRODUCT
    ):
        start, end = bounds[list(tile_range)]
        left = np.flatnonzero(sides[start:end] <= 0)
        right = np.flatnonzero(sides[start:end] >= 0)
        overlaps = _intersection_sizes(sets.between(start, end), left, right)
        left, right = left + start, right + start
        src, dst = np.nonzero(
            (numerator + denominator) * overlaps
            >= numerator * (sizes[left, None] + sizes[right])
        )
        src, dst = left[src], right[dst]
        is_unique_link = (tile_ids[src] == tile_ids[dst]) & (
            (src < dst) | (sides[dst] > 0)
        )
        yield src[is_unique_link], dst[is_unique_link]


def _with_local_roots(tiles: pa.Table, jaccard: Jaccard) -> pa.Table:
    src, dst = map(np.concatenate, zip(*_find_links(tiles, jaccard)))
    items = tiles["item"].to_numpy()
    copies = tiles["copies"].to_numpy()
    roots = items[find_local_roots(len(items), src, dst)]
    n_links = np.bincount(src, copies[dst], len(items)) + np.bincount(
        dst, copies[src], len(items)
    )
    return (
        tiles.drop_columns("text")
        .append_column("root", [roots])
        .append_column("n_links", [n_links.astype(np.int64)])
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into moderately sized tables, never splitting a tile across tables."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_starts = run_boundaries(table["tile"].to_numpy())[:-1]
        text_sizes = np.maximum(
            pc.binary_length(table["text"]).to_numpy(), MIN_TEXT_BYTES
        )
        for start, end in chunk_ranges(
            np.add.reduceat(text_sizes, tile_starts)[:-1], _BATCH_BYTES
        ):
            yield table[tile_starts[start] : tile_starts[end]]
        pending_batches = table[tile_starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def verify_tiles(rows: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Replace each row's ``text`` with its ``root`` within its ``tile`` and ``n_links`` to copies of other items.

    Each row must also have an ``item``, that item's number of ``copies``, and a ``side``. Either items on side -1 are
    compared with those on side 1, or all items in the tile have side 0 and are compared pairwise. The root of a
    connected component is the item flagged ``leads``, or else the smallest item.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from _with_local_roots(tiles, jaccard).combine_chunks().to_batches()

    schema = (
        StructType(list(rows.drop("text").schema))
        .add("root", "long")
        .add("n_links", "long")
    )
    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", desc("leads"), "item")
        .mapInArrow(verify_partition, schema)
    )
