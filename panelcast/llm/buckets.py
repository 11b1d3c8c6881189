"""Candidate generation: bucket items by signature key and find the buckets shared by different items."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.arrays import (
    Ragged,
    one_per_item,
    pack_by_shard,
    run_boundaries,
    hash_to_shard,
    lists_to_ragged,
)
from panelcast.llm.corpus import repartition_by_index, num_shards_for, materialize
from panelcast.llm.shingles import mix64

# Number of entries a task sorts at a time, before and after the shuffle. Each (key, item) entry is 16 bytes.
_ENTRIES_PER_BATCH = 500_000
# A key with more entries than this is hot. To avoid skew, its bucket is not shuffled to a single task.
_HOT_KEY_THRESHOLD = 8


def _group_by_key(
    keys: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the sorted distinct keys, the items for each key, and a mask of keys with multiple distinct items."""
    order = np.argsort(keys.view(np.uint64))
    keys, items = keys[order], items[order]
    offsets = run_boundaries(keys)
    is_shared = np.minimum.reduceat(items, offsets[:-1]) != np.maximum.reduceat(
        items, offsets[:-1]
    )
    return keys[offsets[:-1]], Ragged(items, offsets), is_shared


def _route_to_shards(
    entries: list[tuple[np.ndarray, np.ndarray]], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each key's first few entries to its shard. Hot keys known to be shared are also sharded by item."""
    keys, buckets, is_shared = _group_by_key(*map(np.concatenate, zip(*entries)))
    items = buckets.values
    bucket_ids = buckets.row_numbers
    head_indices = np.flatnonzero(
        np.arange(len(items)) - buckets.offsets[bucket_ids] <= _HOT_KEY_THRESHOLD
    )
    hot_indices = np.flatnonzero(
        (is_shared & (buckets.sizes > _HOT_KEY_THRESHOLD))[bucket_ids]
    )
    hot_indices = hot_indices[np.argsort(items[hot_indices] % num_shards)]
    for is_known_shared, indices, shard_ids in (
        (
            False,
            head_indices,
            hash_to_shard(keys.view(np.uint64), num_shards)[bucket_ids[head_indices]],
        ),
        (True, hot_indices, items[hot_indices] % num_shards),
    ):
        packed = pack_by_shard(
            shard_ids, keys=keys[bucket_ids[indices]], items=items[indices]
        )
        yield pa.record_batch(
            {**packed, "is_known": np.full(len(packed["shard"]), is_known_shared)}
        )


def _filter_shared_buckets(shard: pa.Table) -> pa.Table:
    """Return the ``(key, item)`` entries of a shard's shared buckets.

    Buckets held in full by this shard are rekeyed by a hash of their items, so identical ones can be deduplicated.
    """
    keys = lists_to_ragged(shard["keys"])
    items = lists_to_ragged(shard["items"])
    is_known_shared = np.repeat(shard["is_known"].to_numpy(), keys.sizes)
    bucket_keys, buckets, is_shared = _group_by_key(
        keys.values[~is_known_shared], items.values[~is_known_shared]
    )
    content_hashes = np.add.reduceat(
        mix64(buckets.values.view(np.uint64)), buckets.offsets[:-1]
    ).view(np.int64)
    bucket_keys = np.where(
        buckets.sizes > _HOT_KEY_THRESHOLD, bucket_keys, content_hashes
    )
    bucket_ids = buckets.row_numbers
    return pa.table(
        {
            "key": np.concatenate(
                [
                    keys.values[is_known_shared],
                    bucket_keys[bucket_ids[is_shared[bucket_ids]]],
                ]
            ),
            "item": np.concatenate(
                [items.values[is_known_shared], buckets.values[is_shared[bucket_ids]]]
            ),
        }
    )


def find_shared_buckets(
    df: DataFrame, key_fn: Callable[[pa.RecordBatch], Ragged], total_keys: int
) -> DataFrame:
    """Return distinct ``(key, item)`` entries in which two items share a key if and only if they do under ``key_fn``.

    ``df`` needs an ``item`` column, which may contain duplicates, and any columns ``key_fn`` uses to compute the
    item's 64-bit hashed keys. ``total_keys`` is the approximate key count over all rows and determines the number of
    shards. A key's shard receives only a few entries per batch, however many items have that key, so a hot key's
    bucket is never gathered in a single task.
    """
    num_shards = num_shards_for(total_keys, _ENTRIES_PER_BATCH)
    flush_threshold = max(_ENTRIES_PER_BATCH, total_keys // num_shards)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, num_buffered = [], 0
        for batch in map(one_per_item, batches):
            keys = key_fn(batch)
            entries.append(
                (
                    keys.values.view(np.int64),
                    np.repeat(batch["item"].to_numpy(), keys.sizes),
                )
            )
            num_buffered += len(keys.values)
            if num_buffered >= flush_threshold:
                yield from _route_to_shards(entries, num_shards)
                entries, num_buffered = [], 0
        if num_buffered:
            yield from _route_to_shards(entries, num_shards)

    routed = df.mapInArrow(
        route_batches,
        "shard bigint, keys array<bigint>, items array<bigint>, is_known boolean",
    )
    by_shard = repartition_by_index(routed, "shard", num_shards).groupBy("shard")
    return materialize(
        by_shard.applyInArrow(
            _filter_shared_buckets, "key bigint, item bigint"
        ).distinct()
    )
