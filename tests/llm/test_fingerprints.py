from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from panelcast.llm.fingerprints import (
    DOCUMENT_MINHASH,
    fingerprint,
    estimate_jaccard,
    find_near_duplicates,
)
from panelcast.llm.line_dedup import LINE_MINHASH
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    with_clashing_columns,
    word_shingles,
)
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("minhash", [DOCUMENT_MINHASH, LINE_MINHASH])
def test_signature_and_band_collision_rates_match_theory(minhash):
    rng = np.random.default_rng(0)
    separator = "" if minhash.shingling.of_characters else " "
    token_lists = [
        list(map(chr, rng.integers(0x4E00, 0x9000, 104))) for _ in range(2000)
    ]
    # Each text has 90 shingles and each pair shares 80, giving a Jaccard similarity of 0.8.
    left, right = (
        pa.array([separator.join(tokens[span]) for tokens in token_lists])
        for span in (slice(94), slice(10, None))
    )
    match_rates = (minhash.signatures(left) == minhash.signatures(right)).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.var() == pytest.approx(
        0.8 * 0.2 / (minhash.bands * minhash.rows), rel=0.15
    )
    keys = [
        minhash.band_keys(pa.record_batch({"text": texts})).values.reshape(2000, -1)
        for texts in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() >= minhash.recall(0.8) - 0.006 > 0.98


def test_jaccard_estimate_approximates_full_text_similarity(spark):
    prefix = generate_text(1, 50_000)
    extended_text = f"{prefix} {generate_text(2, 50_000)}"
    pairs = [
        (prefix, extended_text),
        (None, " "),
        ("Same text", "same  TEXT"),
        ("one", "two"),
        ("", "a"),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    scores = pairs_df.select(
        "n",
        estimate_jaccard(fingerprint(col("a")), fingerprint(col("b"))).alias("score"),
    )
    assert [score for _, score in collect_sorted_rows(scores, "n", "score")] == [
        pytest.approx(0.5, abs=0.15),
        1,
        1,
        0,
        0,
    ]


def test_near_duplicate_clusters_match_brute_force(spark):
    variants = [
        replace_random_words(generate_text(length, length), seed % 6, seed)
        for length in (20, 80, 150, 3000)
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(generate_text(seed, 60) for seed in range(200, 260)),
        *EDGE_CASE_TEXTS,
    ]
    pairs = find_similar_pairs([word_shingles(text, 5) for text in texts], "0.8")
    result = find_near_duplicates(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert dict(result.collect()) == find_connected_components(range(len(texts)), pairs)


def test_null_and_duplicate_ids_are_assigned_clusters(spark):
    docs = documents(
        spark, [(None, "same"), (4, "same"), (4, "same"), (None, "alone"), (3, None)]
    )
    assert Counter(map(tuple, find_near_duplicates(docs).collect())) == {
        (None, 4): 1,
        (4, 4): 2,
        (None, None): 1,
        (3, 3): 1,
    }


def test_empty_corpus_has_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
