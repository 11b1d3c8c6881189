import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from panelcast.llm import similarity
from panelcast.llm.arrays import lists_to_ragged
from panelcast.llm.buckets import find_shared_buckets
from panelcast.llm.components import find_component_roots, find_local_roots
from panelcast.llm.shingles import Shingling
from panelcast.llm.similarity import cluster_similar_items
from panelcast.llm.verification import Jaccard
from tests.llm.support import generate_text, find_connected_components
from tests.support.compare import collect_sorted_rows


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_union_find_returns_smallest_item_in_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(30, src, dst))) == find_connected_components(
        range(30), edges
    )


def test_distributed_union_find_handles_chains_stars_and_random_edges(
    spark, as_if_huge
):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(800, 900)),
        *random_edges,
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "item long, root long"
    )
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(find_component_roots(edges_df).collect()) == {
        item: root for item, root in expected_roots.items() if item != root
    }


def test_drops_singleton_and_duplicate_buckets(spark):
    rows = [
        (item, [-7, item << 56, item // 2 << 55 | 1, item // 2 << 54 | 2])
        for item in range(1, 101)
    ] * 2
    keys_df = spark.createDataFrame(rows, "item long, keys array<long>").repartition(5)
    buckets_df = find_shared_buckets(
        keys_df, lambda batch: lists_to_ragged(batch["keys"]), total_keys=10**7
    )
    members_df = buckets_df.groupBy("key").agg(
        sort_array(collect_list("item")).alias("items")
    )
    assert collect_sorted_rows(members_df, "items") == [
        (list(range(1, 101)),),
        *(([item, item + 1],) for item in range(2, 100, 2)),
    ]


def test_verifies_near_duplicates_and_false_positives_in_small_tiles_at_linear_cost(
    spark, configure, monkeypatch
):
    configure({"spark.panelcast.blockBytes": str(40 * 1024)})
    original_verified = similarity._verified
    tile_dfs = []
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda *args: tile_dfs.append(original_verified(*args)) or tile_dfs[-1],
    )
    # Each near-duplicate meets the similarity threshold against the original, but not against the others.
    original = generate_text(1, 44)
    unrelated_ids = range(0, 3000, 101)
    rows = {
        item: f"{original} end{item} and five more words here" for item in range(3000)
    }
    rows |= {
        1500: original,
        **{item: generate_text(item, 44) for item in unrelated_ids},
    }
    texts_df = spark.createDataFrame(list(rows.items()), "item long, text string")
    buckets_df = texts_df.selectExpr(
        "explode(IF(item = 1500, array(0L, 1L, 2L), array(item % 3))) AS key", "item"
    )
    clusters_df = cluster_similar_items(
        texts_df, buckets_df, Jaccard(Shingling(5), 0.8)
    )
    assert collect_sorted_rows(clusters_df, "item", "root") == [
        (item, item if item in unrelated_ids else 1) for item in range(3000)
    ]
    for tiles_df in tile_dfs:
        total_rows, max_tile_rows = (
            tiles_df.groupBy("tile").count().agg(F.sum("count"), F.max("count")).first()
        )
        assert total_rows < 2 * 3000 and max_tile_rows < 100
