import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import jaccard_join
from panelcast.llm.corpus import read_corpus, text_or_empty
from panelcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from panelcast.llm.prefixes import prefix_keys
from panelcast.llm.queries import similar_documents
from panelcast.llm.queries_sql import SIMILARITY_COMPONENTS
from panelcast.llm.shingles import Shingling
from panelcast.llm.similarity import text_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_BLOCK_SETTINGS,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    ngrams,
    with_clashing_columns,
    word_shingles,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(texts, width, threshold) -> list[tuple]:
    shingle_sets = [word_shingles(text, width) for text in texts]
    pairs = find_similar_pairs(shingle_sets, threshold)
    component_ids = find_connected_components(range(len(shingle_sets)), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    return [
        (i, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate variants around the thresholds, exact duplicates, a sliding-window chain and texts with a shared prefix."""
    variants = [
        replace_random_words(generate_text(length, length), seed % 4, seed)
        for length in (12, 66, 131, 260)
        for seed in range(24)
    ]
    chain = [
        " ".join(generate_text(7, 400).split(" ")[start : start + 100])
        for start in range(0, 200, 4)
    ]
    shared_prefix_texts = [
        f"{generate_text(8, 60)} {generate_text(1000 + seed, seed % 12)}"
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *shared_prefix_texts,
        *[generate_text(9, 30)] * 20,
    ]
    random.Random(0).shuffle(texts)
    return texts


@given(
    st.lists(st.text("aAbé😀\x00 \n", max_size=14), min_size=2, max_size=2),
    st.integers(1, 4),
    st.booleans(),
)
def test_hashing_shingles_preserves_set_sizes_and_overlap(texts, width, char_level):
    left, right = (
        ngrams(text, width) if char_level else word_shingles(text, width)
        for text in texts
    )
    hashed = (
        Shingling(width, char_level)
        .sets(pa.table({"text": texts}))
        .as_lists()
        .to_pylist()
    )
    assert [*map(len, hashed), len(set(hashed[0]) & set(hashed[1]))] == [
        len(left),
        len(right),
        len(left & right),
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9", "1"])
def test_sets_at_threshold_share_prefix_key_even_if_rarest_tokens_differ(threshold):
    rng = np.random.default_rng(0)
    min_similarity = Fraction(threshold)
    for _ in range(1500):
        overlap = int(rng.choice([rng.integers(1, 20), rng.integers(1, 300)]))
        num_differing = int(overlap / min_similarity) - overlap
        tokens = np.sort(
            rng.integers(2**64, size=overlap + num_differing, dtype=np.uint64)
        )
        freq_levels = rng.choice(rng.choice([1, 3, 6, 12, 20], 2), len(tokens))
        order = (
            np.argsort(freq_levels, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(len(tokens))
        )
        dropped_indices = np.split(
            order[:num_differing], [rng.integers(num_differing + 1)]
        )
        left, right = (
            prefix_keys(
                np.delete(tokens, idx), np.delete(freq_levels, idx), min_similarity
            )
            for idx in dropped_indices
        )
        assert len(np.intersect1d(left, right))


def test_single_shared_token_yields_candidate_pair_only_if_rare():
    left, right = (
        np.array([1, *range(start, start + 39)], np.uint64) * np.uint64(1001)
        for start in (100, 1000)
    )
    for freq_level, expected_shared_keys in ((1, 1), (6, 0), (12, 0)):
        keys = [
            prefix_keys(tokens, np.full(40, freq_level), Fraction("0.9"))
            for tokens in (left, right)
        ]
        assert len(np.intersect1d(*keys)) == expected_shared_keys


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8")])
def test_components_and_link_counts_match_brute_force_when_groups_span_blocks(
    spark, as_if_huge, configure, width, threshold
):
    configure(TINY_BLOCK_SETTINGS)
    docs = with_clashing_columns(
        documents(spark, enumerate(make_near_duplicate_texts()))
    )
    result = jaccard_components(docs, width, float(threshold), count_links=True)
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_components(
        make_near_duplicate_texts(), width, threshold
    )


def test_skipping_already_connected_pairs_preserves_components(
    spark, as_if_huge, configure
):
    configure(TINY_BLOCK_SETTINGS)
    docs = with_clashing_columns(
        documents(spark, enumerate(make_near_duplicate_texts()))
    )
    canonical_ids = {
        component
        for _, _, component, _ in brute_force_components(
            make_near_duplicate_texts(), 5, "0.8"
        )
    }
    expected = Counter(row for row in docs.collect() if row.doc_id in canonical_ids)
    assert Counter(drop_near_duplicates(docs).collect()) == expected


def test_long_texts_are_compared_in_full_across_batches(spark):
    prefix = " ".join(f"word{i:020}" for i in range(100_000))
    texts = [
        prefix,
        f"{prefix} {generate_text(1, 5_000)}",
        f"{prefix} {generate_text(2, 30_000)}",
    ]
    result = jaccard_components(documents(spark, enumerate(texts)), 3, 0.9)
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_handles_null_ids_duplicate_ids_and_similarity_at_threshold(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "A B C D E F G H I J"
    docs = documents(
        spark,
        [
            (None, nine_words),
            (5, ten_words),
            (5, ten_words),
            (5, "other"),
            (None, "alone"),
            (6, "a b c d e f g h k"),
        ],
    )
    expected = [
        (None, 9, 5, 2),
        (5, 10, 5, 2),
        (5, 10, 5, 2),
        (5, 1, 5, 0),
        (None, 1, None, 0),
        (6, 9, 6, 0),
    ]
    assert Counter(
        map(tuple, jaccard_components(docs, 1, 0.9, count_links=True).collect())
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs, 1, 0.9)
    assert collect_sorted_rows(deduplicated_df, "text") == [
        (ten_words,),
        ("a b c d e f g h k",),
        ("alone",),
        ("other",),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_links(spark, texts):
    result = jaccard_components(documents(spark, enumerate(texts)), count_links=True)
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_components(
        texts, 5, "0.8"
    )


def test_sample_corpus_components_match_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = jaccard_components(read_corpus(spark, small_dir), 3, 0.9, count_links=True)
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_components(
        texts, 3, "0.9"
    )


def test_similar_documents_matches_reference_sql(spark, medium_dir):
    expected = run_sql(
        SIMILARITY_COMPONENTS,
        documents=pq.read_table(f"{medium_dir}/documents.parquet"),
    )
    assert assert_same_rows(similar_documents(spark, medium_dir), expected) > 0


def test_heavily_duplicated_text_is_shingled_once_and_deduplicated(spark):
    rows = [(None, generate_text(1, 50), "en", source) for source in "cab" * 1000] + [
        (1, generate_text(2, 50)),
        (2, generate_text(2, 50)),
    ]
    texts = documents(spark, rows).select(text_hash(text_or_empty()), "text")
    assert (
        sum(
            group["count"]
            for group in jaccard_join._group_distinct_texts(texts, 4).count().collect()
        )
        == 2
    )
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "source"
    ) == [(None, "a"), (1, "web")]
