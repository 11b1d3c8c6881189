"""Exact Jaccard similarity self-join on documents' word shingles, using prefix filtering with token combinations."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, octet_length, pmod, size

from panelcast.llm.arrays import (
    Ragged,
    one_per_item,
    pack_by_shard,
    hash_to_shard,
    lists_to_ragged,
)
from panelcast.llm.buckets import find_shared_buckets
from panelcast.llm.corpus import (
    nest_documents,
    repartition_by_index,
    doc_id,
    doc_key,
    num_shards_for,
    materialize,
    text_or_empty,
)
from panelcast.llm.prefixes import frequency_levels, prefix_keys
from panelcast.llm.shingles import Shingling
from panelcast.llm.similarity import (
    text_hash,
    cluster_similar_items,
    with_cluster_representative,
)
from panelcast.llm.verification import Jaccard
from panelcast.operators.joins import salted_join

_SHINGLES_PER_GROUP = 2**20
_BYTES_PER_SHINGLE = 6
_ROW_BYTES = 64
_ROW_ORDER = ("doc_id", "doc_key")


def _group_distinct_texts(texts: DataFrame, num_groups: int) -> GroupedData:
    """Distribute texts evenly across ``num_groups`` groups, deduplicating both before and after the shuffle."""
    deduped = texts.mapInArrow(partial(map, one_per_item), "item bigint, text string")
    partitioned = repartition_by_index(
        deduped.withColumn("bundle", pmod("item", lit(num_groups))),
        "bundle",
        num_groups,
    )
    return partitioned.dropDuplicates(["bundle", "item"]).groupBy("bundle")


def _with_prefix_keys(
    texts: DataFrame, total_bytes: int, jaccard: Jaccard
) -> DataFrame:
    """Return ``n_shingles`` and the prefix ``keys`` for each distinct ``item`` in ``texts``.

    Building a prefix requires each shingle's corpus-wide frequency. Each group of texts sends its distinct shingles
    and their counts to the shingles' shards, and gets back a one-byte frequency level for each, in the same order.
    Even a shingle found in every text is thus sent only once per group, without any document ids. Within a shard,
    shingles are identified by only 32 bits: a collision changes the token order, which does not affect the join result.
    """
    num_shards = num_shards_for(total_bytes // _BYTES_PER_SHINGLE, _SHINGLES_PER_GROUP)

    def count_shingles(group: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            jaccard.shingling.sets(group).values, return_counts=True
        )
        packed = pack_by_shard(
            hash_to_shard(shingles, num_shards),
            shingles=shingles.astype(np.int32),
            counts=counts.astype(np.int32),
        )
        return pa.table(
            {**packed, "sender": pa.repeat(group["bundle"][0], len(packed["shard"]))}
        )

    def aggregate_frequencies(shard: pa.Table) -> pa.Table:
        shingles = lists_to_ragged(shard["shingles"])
        _, shingle_indices = np.unique(shingles.values, return_inverse=True)
        levels = frequency_levels(
            np.bincount(shingle_indices, lists_to_ragged(shard["counts"]).values)
        )[shingle_indices]
        level_lists = Ragged(levels, shingles.offsets).as_lists()
        return pa.table(
            {"sender": shard["sender"], "shard": shard["shard"], "levels": level_lists}
        )

    def build_prefix_keys(group: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = jaccard.shingling.sets(group)
        threshold = jaccard.ratio
        _, shingle_indices = np.unique(sets.values, return_inverse=True)
        levels = lists_to_ragged(frequencies.sort_by("shard")["levels"]).values[
            shingle_indices
        ]
        keys = [
            prefix_keys(sets.values[a:b], levels[a:b], threshold)
            for a, b in pairwise(sets.offsets.tolist())
        ]
        keys = Ragged.of_sizes(
            np.concatenate(keys).view(np.int64), list(map(len, keys))
        ).as_lists()
        return pa.table({"item": group["item"], "n_shingles": sets.sizes, "keys": keys})

    groups = _group_distinct_texts(texts, num_shards)
    partial_counts = groups.applyInArrow(
        count_shingles,
        "shard bigint, shingles array<int>, counts array<int>, sender int",
    )
    by_shard = repartition_by_index(partial_counts, "shard", num_shards).groupBy(
        "shard"
    )
    frequencies = by_shard.applyInArrow(
        aggregate_frequencies, "sender int, shard int, levels array<tinyint>"
    )
    by_sender = repartition_by_index(frequencies, "sender", num_shards).groupBy(
        "sender"
    )
    return groups.cogroup(by_sender).applyInArrow(
        build_prefix_keys, "item bigint, n_shingles bigint, keys array<bigint>"
    )


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row with its component representative (``first``), and ``n_shingles`` per ``item``."""
    if threshold < 0.5:
        raise ValueError(
            "below a threshold of 0.5 a prefix is most of the set and filters nothing"
        )
    jaccard = Jaccard(Shingling(shingle_words), threshold)
    item = text_hash(text_or_empty())
    doc_hashes = materialize(
        docs.select(
            doc_id(),
            doc_key(),
            item,
            (octet_length(text_or_empty()) + _ROW_BYTES).alias("bytes"),
        )
    )
    texts = docs.select(item, text_or_empty()).where("item IS NOT NULL")
    prefixes = materialize(
        _with_prefix_keys(
            texts, doc_hashes.agg(F.sum("bytes")).first()[0] or 0, jaccard
        )
    )
    item_keys = prefixes.where(size("keys") > 0).select("item", "keys")
    total_keys = item_keys.agg(F.sum(size("keys"))).first()[0] or 0
    buckets = find_shared_buckets(
        item_keys, lambda batch: lists_to_ragged(batch["keys"]), total_keys
    )
    clusters = cluster_similar_items(texts, buckets, jaccard, count_links)
    return with_cluster_representative(doc_hashes, clusters, _ROW_ORDER), prefixes.drop(
        "keys"
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    A document is represented by the set of ``shingle_words``-word shingles of its full text, with A-Z lowercased; a
    shorter document has a single shingle. Two documents are linked when the Jaccard similarity of their sets is at
    least ``threshold``, which must be 0.5 or more. There are no false positives or false negatives, barring 64-bit
    hash collisions. ``component_id`` is the smallest id in the connected component, null only if all its ids are null,
    and ``n_links`` is the number of rows that a row is linked to. Null, empty and blank texts are never linked.
    Duplicate rows are linked like any other exact duplicates. Other columns are ignored, and empty input produces
    empty output.

    Exact duplicates are shingled and compared once. Finding components is linear in the size of a near-duplicate
    cluster, but counting links compares all its distinct texts pairwise, in tiles distributed across the executors.
    """
    components, shingle_counts = _run_similarity_join(
        docs, shingle_words, threshold, count_links
    )
    joined = salted_join(
        materialize(components), shingle_counts, ["item"], _ROW_ORDER
    ).fillna({"n_shingles": 0})
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One whole row of each component of ``jaccard_components``: that with the smallest id.

    Of rows with the same id and text, the one stays whose other columns come first when they are written as text.
    """
    components, _ = _run_similarity_join(
        docs, shingle_words, threshold, count_links=False
    )
    representative_keys = materialize(
        components.where("is_first").select("doc_key").distinct()
    )
    first_document = min_by(
        "document", col("document").dropFields("text").cast("string")
    ).alias("document")
    deduped = nest_documents(docs, doc_key()).groupBy("doc_key").agg(first_document)
    return deduped.join(representative_keys, "doc_key", "left_semi").select(
        "document.*"
    )
