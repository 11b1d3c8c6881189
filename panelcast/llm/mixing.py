"""Weighted source mixing, with blocks assigned to output shards by a multivariate hypergeometric splitting tree.

Each source is treated as a stream of documents in seeded random order, repeated as needed to reach its target, and
split into blocks. The blocks up to the target form the source's quota. A binary tree over the shards splits the
quotas: each node samples the blocks for its left child without replacement. Per-shard source counts therefore match
a perfect global shuffle, each shard can compute its counts from the seed alone, and the quotas are met exactly.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from panelcast.llm.corpus import (
    WORD_PATTERN,
    nest_documents,
    repartition_by_index,
    doc_id,
    doc_key,
    num_partitions_for,
    materialize,
    text_or_empty,
)
from panelcast.operators.joins import Lookup
from panelcast.sources.tables import create_small_table

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# NumPy's sampler requires fewer than a billion blocks. Larger mixes use larger blocks, which select the same documents.
_MAX_BLOCKS = 500_000_000
_DOCUMENTS_PER_STRIPE = 2_000
_SOURCE_TYPES = {
    "source_key": "bigint",
    "source_number": "bigint",
    "source_size": "bigint",
    "target": "double",
    "stripes": "bigint",
}


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each target at ``max_epochs * size`` and redistributing the excess."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        target = min(caps[i], remaining * positive_weights[i] / remaining_weight)
        targets[i], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - positive_weights[i],
        )
    return targets


def allocate_shard_blocks(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the splitting tree and return per-source block counts for all preceding shards and for ``shard``."""
    start = 0
    end = num_shards
    offsets = np.zeros_like(quotas)
    counts = quotas
    while end - start > 1:
        mid = (start + end) // 2
        left_total = int(counts.sum()) * (mid - start) // (end - start)
        left_counts = np.random.default_rng(
            [seed, start, end]
        ).multivariate_hypergeometric(counts, left_total)
        if shard < mid:
            end, counts = mid, left_counts
        else:
            start = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each quota to a ``shard``, using disjoint ranges of a permutation of the blocks."""
    rng = np.random.default_rng(seed)
    moduli = np.maximum(quotas, 1)
    strides, shifts = rng.integers(moduli), rng.integers(moduli)
    while (not_coprime := np.gcd(strides, moduli) > 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = allocate_shard_blocks(quotas, num_shards, shard, seed)
            source = np.repeat(np.arange(len(quotas)), counts)
            position = (
                np.arange(len(source)) + (offsets + counts - np.cumsum(counts))[source]
            )
            block = (strides[source] * position + shifts[source]) % moduli[source]
            yield pa.record_batch(
                {
                    "source_number": source,
                    "block": block,
                    "shard": np.full(len(source), shard),
                }
            )

    # Spark estimates one row per shard and would broadcast the blocks without the merge hint.
    return (
        spark.range(num_shards)
        .mapInArrow(assign_blocks, "source_number bigint, block bigint, shard bigint")
        .hint("merge")
    )


def _with_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute ``middle``, the word offset of each document's midpoint within its source, in seeded random order.

    Each source is split into stripes (ranges of that order), so a window partition holds one stripe or one total per
    stripe, never an entire source.
    """
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_key"), 33)
    striped = (
        doc_sizes.where("size > 0")
        .withColumn("stripe", shiftright(sort_key * col("stripes"), 31))
        .groupBy("source_number", "source_size", "target", "stripe", "doc_key")
        .agg(F.sum("size").alias("words"))
    )
    keys = ["source_number", "stripe"]
    offset = F.sum("words").over(
        Window.partitionBy("source_number").orderBy("stripe")
    ) - col("words")
    stripe_offsets = (
        striped.groupBy(*keys)
        .agg(F.sum("words").alias("words"))
        .select(*keys, offset.alias("before"))
    )
    running_total = F.sum("words").over(
        Window.partitionBy(*keys).orderBy(sort_key, "doc_key")
    )
    return striped.join(stripe_offsets, keys).withColumn(
        "middle", col("before") + running_total - col("words") / 2
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _source_totals(doc_sizes: DataFrame, most_sources: int) -> list[Row]:
    """Collect the total ``size`` and ``rows`` per source, sorted by code point with nulls last."""
    grouped = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    totals = grouped.orderBy(asc_nulls_last("source")).take(most_sources + 1)
    if len(totals) > most_sources:
        raise ValueError(
            f"there are over {most_sources} sources to weigh; group them, or raise most_sources"
        )
    return totals


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the input documents, their sizes, and one ``draws`` row for each time a document is sampled."""

    docs: DataFrame
    sized: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``shards`` per input row."""
        doc_shards = self.draws.groupBy("doc_key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        sampled_words = (col("size") * F.size(shards)).alias("taken")
        joined = self.sized.join(doc_shards, "doc_key", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per draw. Each shard is in a single partition, in its own random order."""
        sampled = nest_documents(self.docs, doc_key(_source())).join(
            self.draws, "doc_key"
        )
        return (
            repartition_by_index(sampled, "shard", self.shards)
            .sortWithinPartitions("shard", "turn")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sample_fraction: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 2**22,
    block_words: int = 2**12,
    seed: int = 0,
    most_sources: int = 100_000,
) -> Mix:
    """Plan a mix of ``sample_fraction`` times the corpus word count, allocated to each ``source`` by weight.

    ``weights`` is a mapping from source to weight, or a function that builds one from the sources, sorted by code
    point with nulls last. Sources without a weight are excluded. No document is sampled more than ``max_epochs``
    times, and sample counts within a source differ by at most one. Documents are never split, regardless of length,
    so a source misses its target by at most half a document. Null, empty and blank texts are never sampled, and
    duplicate rows are sampled together. The result depends on the rows and ``seed``, not on row order or
    partitioning. Other columns do not affect sampling, and empty input produces an empty mix.

    The weights and the splitting tree require collecting one total per source to the driver, so more than
    ``most_sources`` sources raises ``ValueError``. Text is shuffled only by ``Mix.documents``.
    """
    spark = docs.sparkSession
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    source_key = xxhash64(_source()).alias("source_key")
    doc_sizes = materialize(
        docs.select(doc_key(_source()), doc_id(), _source(), source_key, word_count)
    )
    totals = _source_totals(doc_sizes, most_sources)
    names = [total.source for total in totals]
    sizes = [total.size for total in totals]
    weights = weights(names) if callable(weights) else weights
    targets = capped_targets(
        sizes,
        [weights.get(name, 0) for name in names],
        sample_fraction * sum(sizes),
        max_epochs,
    )

    source_rows = [
        (
            total.source_key,
            i,
            total.size,
            targets[i],
            num_partitions_for(total.rows, _DOCUMENTS_PER_STRIPE),
        )
        for i, total in enumerate(totals)
    ]
    sized = Lookup.of(create_small_table(spark, source_rows, _SOURCE_TYPES)).attach(
        doc_sizes, ["source_key"], ["doc_key"]
    )

    block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    num_shards = num_partitions_for(math.ceil(sum(targets)), shard_words)
    block_shards = _assign_blocks_to_shards(spark, quotas, num_shards, seed)
    stream_offset = col("epoch") * col("source_size") + col("middle")
    draws = (
        _with_stream_offsets(sized, seed)
        .withColumn(
            "epoch",
            explode(sequence(lit(0), floor(col("target") / col("source_size")))),
        )
        .where(stream_offset < col("target"))
        .withColumn("block", floor(stream_offset / block_words))
        .join(block_shards, ["source_number", "block"])
        .select(
            "doc_key", "shard", xxhash64(lit(seed), "doc_key", "epoch").alias("turn")
        )
    )
    return Mix(docs, sized, draws, num_shards)
