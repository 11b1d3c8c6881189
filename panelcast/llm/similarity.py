"""Cluster texts that share a signature key by exact similarity, without materializing candidate pairs.

Each distinct text is an *item*, and items that share a key are candidates. An item's *anchor* is the most central item
it shares a key with: the one with the largest total bucket size, such as the original of a set of near-duplicates.
Candidates are verified in two passes, in tiles of bounded size:

1. Items with the same anchor are compared pairwise. A large group is split into small tiles instead, with the anchor
   replicated to each. In a group of near-duplicates, this connects almost every item to the anchor.
2. Items are partitioned into *blocks*, separating those connected to their anchor from the rest. Each pair of blocks
   that share a key forms a tile, containing the items that have such a key and are not yet known to be connected.

No link is missed, and a group of near-duplicates is still processed in linear time. Only candidates that are too
dissimilar to be connected have to be compared with every item they share a key with.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.components import find_component_roots
from panelcast.llm.corpus import WORD_PATTERN, materialize
from panelcast.llm.verification import MIN_TEXT_BYTES, Jaccard, verify_tiles
from panelcast.operators.joins import salted_join

# Session config key and default value for the bytes of text on one side of a tile.
BLOCK_BYTES = ("spark.panelcast.blockBytes", str(2**20))
_FIRST_TILE_ITEMS = 64
_BLOCK_ITEMS = 1024
_BITMAP_WORDS = 2**16


def text_hash(text: Column) -> Column:
    """Return the 64-bit hash that identifies a text and its exact duplicates, or null if the text has no words."""
    return when(text.rlike(WORD_PATTERN), xxhash64(text)).alias("item")


def _with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row, using a salted join instead of a window to handle skewed groups."""
    group_stats = rows.groupBy(key).agg(*aggregates, count("*").alias("count"))
    return salted_join(
        rows, group_stats.drop("count"), [key], ["item"], "inner", counts=group_stats
    )


def _bitmap_prefilter(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows whose ``item`` is in ``items``, using a fixed-size broadcast bitmap. False positives are possible."""
    word_index = expr(f"pmod(item >> 6, {_BITMAP_WORDS})").alias("word")
    bit_mask = expr("1L << int(item & 63)")
    bitmap = broadcast(items.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")))
    return (
        rows.select("*", word_index)
        .join(bitmap, "word")
        .where(col("bits").bitwiseAND(bit_mask) != 0)
    )


def _select_anchors(buckets: DataFrame) -> DataFrame:
    """Select the ``anchor`` of each item. Ties in centrality are broken by the item's hash, scaled to a fraction."""
    with_sizes = _with_group_aggregates(buckets, "key", count("*").alias("holders"))
    centrality = (
        F.sum("holders").over(Window.partitionBy("item")) - col("item") / 2.0**64
    )
    scored = materialize(
        with_sizes.select("key", "item", centrality.alias("centrality"))
    )
    hubs = _with_group_aggregates(
        scored,
        "key",
        expr("max_by(item, centrality) AS hub"),
        expr("max(centrality) AS best"),
    )
    return hubs.groupBy("item").agg(max_by("hub", "best").alias("anchor"))


def _build_candidates(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per item that shares a key, with its ``text``, ``bytes``, number of ``copies`` and ``anchor``."""
    return materialize(
        _bitmap_prefilter(texts, buckets)
        .groupBy("item")
        .agg(F.first("text").alias("text"), count("*").alias("copies"))
        .join(_select_anchors(buckets), "item")
        .withColumn("bytes", greatest(octet_length("text"), lit(MIN_TEXT_BYTES)))
    )


def _assign_blocks(items: DataFrame, group_key: Column, max_items: int) -> DataFrame:
    """Split each group into blocks of bounded size, adding the block count (``blocks``) and each item's ``block``."""
    block_bytes = int(items.sparkSession.conf.get(*BLOCK_BYTES))
    n_blocks = ceil(
        greatest(F.sum("bytes") / block_bytes, count("*") / max_items)
    ).alias("blocks")
    rows = _with_group_aggregates(
        items.withColumn("group", group_key), "group", n_blocks
    )
    return rows.withColumn("block", xxhash64("group", pmod("item", "blocks")))


def _first_pass_tiles(candidates: DataFrame) -> DataFrame:
    """Build the first-pass tiles, flagging replicated anchors (``is_guest``) and split groups (``is_split``)."""
    rows = _assign_blocks(candidates, col("anchor"), _FIRST_TILE_ITEMS).selectExpr(
        "block AS tile",
        "blocks > 1 AS is_split",
        "posexplode(IF(blocks > 1, array(item, anchor), array(item))) AS (place, item)",
    )
    return rows.groupBy("tile", "is_split", "item").agg(
        expr("min(place) > 0 AS is_guest"),
        expr("max(place) > 0 AS leads"),
        lit(0).alias("side"),
    )


def _second_pass_blocks(first_pass: DataFrame) -> DataFrame:
    """Assign each item to a second-pass ``block``. A group that was not split remains a single block."""
    group_key = expr("xxhash64(anchor, is_split AND root = anchor)")
    return _assign_blocks(
        first_pass.where("NOT is_guest"), group_key, _BLOCK_ITEMS
    ).select("item", "block", "root", "is_split")


def _build_posting_lists(
    buckets: DataFrame, blocks: DataFrame, skip_connected: bool
) -> DataFrame:
    """Collect the ``items`` for each key and ``block``.

    With ``skip_connected``, items already connected to the key's most common root go into a separate list flagged
    ``is_settled``, since they do not need to be compared with each other. Keys with no other items are dropped.
    """
    members = buckets.join(blocks, "item")
    item_set = collect_set("item").alias("items")
    if not skip_connected:
        return materialize(
            members.groupBy("key", "block", "is_split")
            .agg(item_set)
            .withColumn("is_settled", lit(False))
        )
    by_root = materialize(
        members.groupBy("key", "block", "is_split", "root").agg(item_set)
    )
    most_common_roots = (
        by_root.groupBy("key", "root")
        .agg(F.sum(size("items")).alias("members"))
        .groupBy("key")
        .agg(
            max_by("root", struct("members", "root")).alias("leader"),
            count("*").alias("roots"),
        )
        .where("roots > 1")
    )
    return (
        salted_join(by_root, most_common_roots, ["key"], ["block"], "inner")
        .groupBy(
            "key",
            "block",
            "is_split",
            (col("root") == col("leader")).alias("is_settled"),
        )
        .agg(flatten(collect_list("items")).alias("items"))
    )


def _second_pass_tiles(posting_lists: DataFrame) -> DataFrame:
    """Build a tile of the items to compare for each pair of blocks that share a key, including self-pairs."""
    match_flags = when(col("is_settled"), lit([False])).otherwise(lit([False, True]))
    partners = posting_lists.select(
        "key", col("block").alias("partner"), explode(match_flags).alias("is_settled")
    )
    return (
        posting_lists.join(partners, ["key", "is_settled"])
        .where("block != partner OR is_split")
        .groupBy("block", "partner")
        .agg(array_distinct(flatten(collect_set("items"))).alias("items"))
        .selectExpr(
            "xxhash64(least(block, partner), greatest(block, partner)) AS tile",
            "int(block > partner) - int(block < partner) AS side",
            "explode(items) AS item",
            "false AS leads",
        )
    )


def _verified(tiles: DataFrame, candidates: DataFrame, jaccard: Jaccard) -> DataFrame:
    rows = salted_join(materialize(tiles), candidates, ["item"], ["tile"], "inner")
    return materialize(verify_tiles(rows, jaccard))


def cluster_similar_items(
    texts: DataFrame, buckets: DataFrame, jaccard: Jaccard, count_links: bool = False
) -> DataFrame:
    """Find the connected-component ``root`` of each candidate ``item``, using all links between items sharing a key.

    ``texts`` has an ``item`` and a ``text`` for each copy; copies are deduplicated before any shuffle. With
    ``count_links``, ``n_links`` is the total number of copies of the other items that an item is linked to, which
    requires comparing items that are already connected. Otherwise ``n_links`` is null.
    """
    candidates = _build_candidates(texts, buckets)
    first_pass = _verified(_first_pass_tiles(candidates), candidates, jaccard)
    posting_lists = _build_posting_lists(
        buckets, _second_pass_blocks(first_pass), skip_connected=not count_links
    )
    second_pass = _verified(_second_pass_tiles(posting_lists), candidates, jaccard)
    # Avoid double counting: the second pass finds the links of a split group again.
    forests = first_pass.selectExpr(
        "item", "root", "IF(is_split, 0, n_links) AS n_links"
    )
    forests = forests.union(second_pass.select(forests.columns))
    n_links = F.sum("n_links") if count_links else lit(None).cast("bigint")
    items = forests.groupBy("item").agg(n_links.alias("n_links"))
    return items.join(find_component_roots(forests), "item", "left").withColumn(
        "root", coalesce("root", "item")
    )


def with_cluster_representative(
    rows: DataFrame, clusters: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add the cluster's ``first`` row, ``is_first`` and ``n_links`` to materialized rows with an ``item`` column.

    ``first`` is a struct of the ``order`` columns, which rank the rows, with nulls last in the leading column. Exact
    duplicates share a cluster and are linked to each other. A row with a null item is a singleton cluster.
    """
    sort_key = struct(isnull(order[0]).alias("is_unknown"), *order)
    items = materialize(
        rows.where("item IS NOT NULL")
        .groupBy("item")
        .agg(F.min(sort_key).alias("earliest"), count("*").alias("count"))
        .join(clusters, "item", "left")
        .where("count > 1 OR root IS NOT NULL")
        .withColumns(
            {
                "root": coalesce("root", "item"),
                "n_links": expr("coalesce(n_links, 0) + count - 1"),
            }
        )
    )
    representatives = _with_group_aggregates(
        items, "root", F.min("earliest").alias("first")
    ).select("item", "first", "n_links")
    first = coalesce("first", sort_key)
    return salted_join(
        rows, representatives, ["item"], order, counts=items
    ).withColumns(
        {
            "first": first,
            "is_first": first == sort_key,
            "n_links": coalesce("n_links", lit(0)),
        }
    )
