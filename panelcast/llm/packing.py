"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import Ragged
from panelcast.llm.corpus import (
    repartition_by_index,
    doc_id,
    num_partitions_for,
    materialize,
    text_or_empty,
)
from panelcast.llm.tokens import ID_FORMAT, Vocabulary


class _OpenSequences:
    """Partially filled sequences, indexed by free space in a segment tree for logarithmic-time best-fit lookup.

    Leaf ``r`` stores ``r`` if a sequence has exactly that much free space, otherwise 0. Each parent stores the maximum
    of its children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room = defaultdict(list)

    def _update(self, free_space: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        value = free_space if self._by_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2

    def add(self, sequence: int, free_space: int) -> None:
        if free_space:
            self._by_room[free_space].append(sequence)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its free space, or ``None`` if none fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        free_space = tree[node]
        sequence = self._by_room[free_space].pop()
        self._update(free_space)
        return sequence, free_space


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Apply best-fit bin packing to ``lengths`` in order and return each item's sequence index and offset."""
    open_sequences = _OpenSequences(capacity)
    num_sequences = 0
    sequences = []
    offsets = []
    for length in lengths:
        sequence, free_space = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence + 1)
        open_sequences.add(sequence, free_space - length)
        sequences.append(sequence)
        offsets.append(capacity - free_space)
    return sequences, offsets


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and split those over ``capacity`` tokens into full-length pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text produces one piece with only the end-of-document id.
    Each row is treated as a separate document, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces no pieces. Requires no shuffle.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in vocabulary.encode(batches):
            piece_counts = -(-ids.sizes // capacity)
            row_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = (
                np.arange(len(row_index))
                - (np.cumsum(piece_counts) - piece_counts)[row_index]
            )
            pieces = Ragged(
                ids.values,
                np.append(
                    ids.offsets[row_index] + piece_index * capacity, len(ids.values)
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": pieces.sizes,
                    "ids": pieces.as_bytes(ID_FORMAT),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_pool: int = 50_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length`` columns.

    Pieces are hash-partitioned evenly into pools, regardless of their ids, and each pool is packed by best-fit
    decreasing. Every pool has the length distribution of the corpus, so pooling costs about one extra sequence per
    pool. The packing step shuffles only lengths and keys. Ties on length are broken by ``doc_id`` and ``piece``.
    Offsets are contiguous from 0, and existing ``sequence_id`` and ``offset`` columns are replaced. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row_struct = struct("*").alias("row")
    tagged = materialize(
        pieces.drop("sequence_id", "offset").select(
            row_struct, monotonically_increasing_id().alias("tag")
        )
    )
    num_pieces, num_valid = tagged.agg(
        count("*"), count_if(col("row.length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "tag")),
            ]
        )
        sequences, offsets = pack_best_fit(pool["length"].to_pylist(), capacity)
        sequence_ids = (pool["pool"].to_numpy().astype(np.int64) << 32) + sequences
        return pa.table(
            {"tag": pool["tag"], "sequence_id": sequence_ids, "offset": offsets}
        )

    num_pools = num_partitions_for(num_pieces, pieces_per_pool)
    pool_id = pmod(xxhash64("tag"), lit(num_pools)).alias("pool")
    lengths = repartition_by_index(
        tagged.select(pool_id, "tag", "row.doc_id", "row.piece", "row.length"),
        "pool",
        num_pools,
    )
    assignments = lengths.groupBy("pool").applyInArrow(
        pack_pool, "tag bigint, sequence_id bigint, offset bigint"
    )
    return tagged.join(assignments, "tag").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
