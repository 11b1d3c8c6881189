import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from panelcast.llm.mixing import capped_targets, mix_sources, allocate_shard_blocks
from panelcast.llm.queries import repeating_weights, source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows


def check_report(report, max_epochs=3) -> dict:
    """Assert that each source is as close to its target as whole documents allow, and return the targets by source."""
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        epoch_counts = {row.taken / row.size for row in rows if row.size} or {0}
        assert (
            epoch_counts <= set(range(max_epochs + 1))
            and max(epoch_counts) - min(epoch_counts) <= 1
        )
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_capped_targets_redistribute_excess_until_all_are_within_cap():
    assert capped_targets([10, 100, 890], [5, 2, 1], 1000, 3) == [30, 300, 670]
    assert capped_targets([400, 300, 300], [5, 2, 1], 1000, 3) == [625, 250, 125]
    assert capped_targets([0, 10, 990], [5, 2, 0], 1000, 3) == [0, 30, 0]


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_allocation_fills_quotas_exactly_with_balanced_shards(shards):
    quotas = np.array([1000, 0, 1, 333])
    allocated = np.zeros(4, int)
    for shard in range(shards):
        offsets, counts = allocate_shard_blocks(quotas, shards, shard, seed=3)
        assert (
            offsets.tolist() == allocated.tolist()
            and abs(counts.sum() - quotas.sum() / shards) < 1
        )
        allocated += counts
    assert allocated.tolist() == quotas.tolist()


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        allocate_shard_blocks(np.array([300, 500]), 8, 5, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(100 * 3 / 8, rel=0.01)
    assert np.var(counts) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.08)


def test_mix_of_skewed_sources_is_independent_of_partitioning(spark, as_if_huge):
    sources = ["b"] * 12 + ["B", "a", "a", "é", None, None]
    docs_df = documents(
        spark,
        [
            (doc_id, "w " * (doc_id % 23), "en", sources[doc_id % 18])
            for doc_id in range(9000)
        ],
    )
    mix = mix_sources(docs_df, repeating_weights, shard_words=10_000, block_words=50)
    report = mix.report().collect()
    targets = check_report(report)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in report))
    assert targets["a"] == targets[None] == pytest.approx(2 * targets["b"])
    assert all(row.taken == 3 * row.size for row in report if row.source in ("B", "é"))

    shard_words = Counter()
    for row in report:
        for shard in row.shards:
            shard_words[shard] += row.size
    assert len(shard_words) == 10 and max(shard_words.values()) < 1.1 * min(
        shard_words.values()
    )

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), repeating_weights, shard_words=10_000, block_words=50
    )
    assert collect_sorted_rows(
        repartitioned_mix.report(), "doc_id", "shards"
    ) == sorted((row.doc_id, row.shards) for row in report)
    reseeded_mix = mix_sources(docs_df, repeating_weights, seed=1)
    assert collect_sorted_rows(reseeded_mix.report(), "doc_id", "taken") != sorted(
        (row.doc_id, row.taken) for row in report
    )


def test_mixed_documents_repeat_input_rows_as_reported(spark):
    edge_case_rows = [
        (doc_id, text, None, "small") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_rows = [(None, "no id", "en", "small")] * 2
    excluded_rows = [(21, "left out", "en", "other"), (22, "", "en", "mute")]
    rows = [
        *edge_case_rows,
        *duplicate_rows,
        (20, "long " * 200_000, "en", "large"),
        *excluded_rows,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    mix = mix_sources(
        docs_df, {"small": 1, "large": 1, "mute": 1, "absent": 9}, max_epochs=2
    )
    report = mix.report().collect()
    assert check_report(report, max_epochs=2)["other"] == 0
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    epochs = {"small": 2, "large": 1}
    expected = [
        row
        for row in docs_df.collect()
        if words(row.text)
        for _ in range(epochs.get(row.source, 0))
    ]
    assert Counter(mix.documents().collect()) == Counter(expected)
    assert mix.documents().columns == docs_df.columns


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), repeating_weights)
    assert collect_sorted_rows(mix.report(), "doc_id", "target", "taken") == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]
    assert mix.documents().collect() == []


def test_each_shard_is_one_partition_with_shuffled_sources(spark):
    docs_df = documents(
        spark, [(doc_id, "w " * 10, "en", "ab"[doc_id % 2]) for doc_id in range(3000)]
    )
    mixed_df = mix_sources(
        docs_df, {"a": 1, "b": 1}, shard_words=5000, block_words=20
    ).documents()
    shards = defaultdict(list)
    for partition_id, source in mixed_df.selectExpr(
        "spark_partition_id()", "source"
    ).collect():
        shards[partition_id].append(source)
    assert list(map(len, shards.values())) == [500] * 6
    assert all(
        200 < sum(prev != curr for prev, curr in pairwise(sources)) < 300
        for sources in shards.values()
    )


def test_block_join_uses_sort_merge_instead_of_broadcast(spark):
    draws_df = mix_sources(
        documents(spark, [(1, "some words")]), repeating_weights
    ).draws
    assert re.search(r"SortMergeJoin \[.*block#", get_executed_plan(draws_df))


def test_raises_when_source_count_exceeds_limit(spark):
    docs_df = documents(
        spark, [(1, "text", "en", source) for source in ("", "a", None)]
    )
    assert (
        len(
            check_report(
                mix_sources(docs_df, repeating_weights, most_sources=3)
                .report()
                .collect()
            )
        )
        == 3
    )
    with pytest.raises(ValueError, match="over 2 sources"):
        mix_sources(docs_df, repeating_weights, most_sources=2)


def test_sample_corpus_sources_reach_targets(spark, small_dir):
    assert len(check_report(source_mix(spark, small_dir).collect())) == 20
