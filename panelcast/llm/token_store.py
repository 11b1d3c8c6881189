"""On-disk store for a tokenised corpus, with one wavelet matrix per shard. Supports decoding, counting and search.

``<path>/shards`` has one compressed Parquet file per shard, with the bit-planes, their rank directory and the
shard's documents. The files are written by Spark's own writer, so any file system works and task retries leave no
orphaned files. ``<path>/parts`` is written last and records the corpus offset of each write task's first token.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from panelcast.llm.arrays import Ragged, run_boundaries
from panelcast.llm.corpus import doc_id, text_or_empty
from panelcast.llm.tokens import ID_FORMAT, Vocabulary
from panelcast.llm.wavelet import WaveletMatrix

_SHARD_SCHEMA = (
    "part bigint, start_in_part bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, planes binary, ranks binary"
)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Map shard-local positions to their corpus position, document id and offset within the document."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, "right") - 1
        offsets = positions - self.doc_offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


def _group_into_shards(
    encoded_batches: Iterable[tuple[pa.RecordBatch, Ragged]], shard_tokens: int
) -> Iterator[list[tuple[pa.Array, Ragged]]]:
    """Group the ids and tokens of consecutive documents into shards, bucketing start offsets by ``shard_tokens``."""
    token_offset, current_shard, chunks = 0, 0, []
    for batch, token_ids in encoded_batches:
        shard_indices = (token_offset + token_ids.offsets[:-1]) // shard_tokens
        bounds = run_boundaries(shard_indices)
        for start, end in zip(bounds, bounds[1:]):
            if shard_indices[start] != current_shard:
                yield chunks
                current_shard, chunks = shard_indices[start], []
            chunks.append(
                (
                    batch["doc_id"].take(np.arange(start, end)),
                    token_ids.between(start, end),
                )
            )
        token_offset += len(token_ids.values)
    if chunks:
        yield chunks


def write_token_store(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shard_tokens: int = 2**21
) -> "TokenStore":
    """Encode the documents and write them in ascending ``doc_id`` order. ``path`` must not already contain a store.

    A shard has about ``shard_tokens`` tokens and never splits a document, so a longer document produces a larger shard.
    A null or empty text encodes to just the end-of-document id. Null ids sort last, and rows with duplicate ids are
    all written, ordered by text hash. Other columns are ignored, and empty input produces an empty store. Each text is
    shuffled once, and a task holds one shard in memory at a time.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunks in _group_into_shards(vocabulary.encode(batches), shard_tokens):
            doc_ids, token_chunks = zip(*chunks)
            doc_ids = pa.concat_arrays(doc_ids)
            token_ids = Ragged.stacked(token_chunks)
            matrix = WaveletMatrix.of(token_ids.values, vocabulary.id_bits)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start_in_part": [start],
                    "n_tokens": [matrix.length],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "doc_offsets": [token_ids.offsets],
                    "planes": [matrix.planes],
                    "ranks": [matrix.ranks],
                }
            )
            start += matrix.length

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
        **options
    ).parquet(f"{path}/shards")

    shards = docs.sparkSession.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )
    return TokenStore(docs.sparkSession, path)


class TokenStore:
    """Reader for a store written by ``write_token_store``. Every lookup runs a Spark job over the shards."""

    def __init__(self, spark: SparkSession, path: str):
        # Safe to broadcast: one row per write task, regardless of corpus size.
        partition_offsets = broadcast(spark.read.parquet(f"{path}/parts"))
        shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .join(partition_offsets, "part")
        )
        self._shards = shards.withColumn(
            "start", col("part_start") + col("start_in_part")
        )

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        shard_filter: str = "true",
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, n_tokens, doc_ids, doc_offsets, planes, ranks in zip(
                    *batch.columns
                ):
                    matrix = WaveletMatrix(
                        n_tokens.as_py(), planes.as_py(), ranks.as_py()
                    )
                    shard = _Shard(
                        start.as_py(),
                        doc_ids.values,
                        doc_offsets.values.to_numpy(),
                        matrix,
                    )
                    yield from map(pa.record_batch, query_fn(shard))

        shards = self._shards.where(shard_filter).select(
            "start", "n_tokens", "doc_ids", "doc_offsets", "planes", "ranks"
        )
        return shards.mapInArrow(query_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, corpus ``start``, ``n_tokens`` and ``ids`` (little-endian, 32-bit)."""

        def decode_shard(shard: _Shard) -> Iterator[dict]:
            ids = Ragged(shard.matrix.decode(), shard.doc_offsets)
            starts = shard.start + ids.offsets[:-1]
            yield {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": ids.sizes,
                "ids": ids.as_bytes(ID_FORMAT),
            }

        return self._ask(
            decode_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token``, ``doc_id`` and ``offset`` at each ``position``, skipping out-of-range positions."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> Iterator[dict]:
            start, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.matrix.length]
            )
            local_positions = unique_positions[start:end] - shard.start
            yield {
                "token": shard.matrix.access(local_positions),
                **shard.locate(local_positions),
            }

        shard_filter = (
            f"start <= {unique_positions[-1]} AND start + n_tokens > {unique_positions[0]}"
            if len(unique_positions)
            else "false"
        )
        return self._ask(
            look_up_tokens,
            "token bigint, position bigint, doc_id bigint, offset bigint",
            shard_filter,
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each given ``token``. An empty store returns no rows."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {"token": unique_tokens, "count": shard.matrix.count(unique_tokens)}

        return (
            self._ask(count_tokens, "token bigint, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return every ``position`` of each given ``token``, with its ``doc_id`` and ``offset`` in that document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for token in sorted(set(tokens)):
                positions = shard.matrix.occurrences(token)
                yield {
                    "token": np.full(len(positions), token),
                    **shard.locate(positions),
                }

        return self._ask(
            find_occurrences,
            "token bigint, position bigint, doc_id bigint, offset bigint",
        )
