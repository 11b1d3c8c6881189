import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from panelcast.llm.corpus import read_corpus
from panelcast.llm.importance import (
    find_best_threshold,
    classify_quality,
    feature_counts,
    fit_log_weight,
    rank_top_k,
    with_gumbel_noise,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_weight_is_likelihood_ratio_of_unigrams_and_bigrams(spark):
    raw_df = documents(spark, [(1, "a b"), (2, "A c!!"), (3, None)])
    target_df = documents(spark, [(1, "a b")])

    def log_ratio(target_count, raw_count):
        return math.log((target_count + 1) / (raw_count * 3 / 8 + 1))

    weights = raw_df.withColumn(
        "log_weight",
        fit_log_weight(raw_df, target_df, buckets=2**20, smoothing=1)(col("text")),
    )
    expected = [
        log_ratio(1, 2) + 2 * log_ratio(1, 1),
        log_ratio(1, 2) + 4 * log_ratio(0, 1),
        0,
    ]
    assert [
        weight for _, weight in collect_sorted_rows(weights, "doc_id", "log_weight")
    ] == pytest.approx(expected, abs=1e-4)


def test_feature_counts_include_every_token_of_long_text(spark):
    assert (
        feature_counts(documents(spark, [(1, "one two " * 300_000)]), 64).sum()
        == 2 * 600_000 - 1
    )


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    def sample_keys(num_partitions, seed):
        key = col("doc_key")
        df = spark.range(40_000, numPartitions=num_partitions).toDF("doc_key")
        scored_df = df.withColumn(
            "score", with_gumbel_noise(key % 2 * math.log(3), key, seed)
        )
        return [
            key
            for (key,) in collect_sorted_rows(
                rank_top_k(scored_df, 2000).where("kept"), "doc_key"
            )
        ]

    sampled = sample_keys(8, seed=0)
    assert len(sampled) == 2000 and np.mean(
        [key % 2 for key in sampled]
    ) == pytest.approx(0.74, abs=0.03)
    assert sample_keys(3, seed=0) == sampled != sample_keys(8, seed=1)


def test_best_threshold_limits_errors_and_favours_recall():
    assert (
        find_best_threshold(
            np.array([9.0, -8, 4, -5, -20, 7]), np.array([1, 0, 1, 0, 0, 0], bool)
        )
        == -0.5
    )
    assert (
        find_best_threshold(
            np.array([-90.0, -60, -50, -2, 0, 5]), np.array([0, 0, 0, 0, 1, 1], bool)
        )
        == -26
    )
    scores = np.arange(5.0)
    assert (
        find_best_threshold(scores, scores > -99)
        == find_best_threshold(scores, scores > 99)
        == -math.inf
    )


@pytest.mark.parametrize("known", ["true", "quality = 0 OR doc_id % 8 = 0"])
def test_predicts_held_out_labels_regardless_of_class_balance(spark, medium_dir, known):
    labels = read_corpus(spark, medium_dir, "labels")
    predictions = classify_quality(
        read_corpus(spark, medium_dir), labels.where("doc_id % 2 = 0").where(known)
    ).report()
    held_out = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_sampling_by_fraction_matches_report_without_shuffle(spark, small_dir, share):
    docs = read_corpus(spark, small_dir)
    sample = classify_quality(docs, read_corpus(spark, small_dir, "labels"), share)
    kept_ids = collect_sorted_rows(sample.documents(), "doc_id")
    assert kept_ids == collect_sorted_rows(
        sample.report().where("kept"), "doc_id"
    ) and len(kept_ids) == round(share * docs.count())
    assert "Exchange" not in get_executed_plan(sample.documents())


def test_drops_only_low_quality_docs_despite_duplicates_and_dirty_input(spark):
    high_quality = [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 160)
    ] + [(n, generate_text(1, 200)) for n in range(200, 260)]
    low_quality = [
        (doc_id, "!! ".join(generate_text(doc_id, 200).split()))
        for doc_id in range(300, 330)
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                *high_quality,
                high_quality[0],
                (None, generate_text(2, 99)),
                *low_quality,
            ],
        )
    )
    label_rows = [
        *((doc_id, 1) for doc_id in range(100, 144)),
        *((doc_id, 0) for doc_id in range(300, 310)),
    ]
    labels = spark.createDataFrame(
        [*label_rows, (300, 1), (100, 1), (None, 0), (150, None), (999, 0)],
        LABELS_SCHEMA,
    )
    expected = Counter(
        row for row in docs.collect() if row.doc_id not in range(300, 330)
    )
    assert Counter(classify_quality(docs, labels).documents().collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    predictions = classify_quality(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    ).report()
    assert collect_sorted_rows(predictions, "doc_id", "log_weight", "kept") == [
        (doc_id, 0, True) for doc_id, _ in rows
    ]
