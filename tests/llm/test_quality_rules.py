import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from panelcast.llm.corpus import read_corpus
from panelcast.llm.quality_rules import evaluate_quality
from panelcast.llm.queries import quality_verdicts
from panelcast.llm.robust_covariance import RobustCovariance, chi_square_quantile
from panelcast.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(text_words, text_words[1:], text_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(text_words),
        sum(map(len, text_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#😀   \n\r", k=rng.randrange(80))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "a b c A b c",
        generate_text(1, 150_000),
        "x y\n" * 50_000,
    ]
    stats_df = text_statistics(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in get_executed_plan(
        stats_df
    ) and "Arrow" not in get_executed_plan(stats_df)


def test_chi_square_quantile_approximates_reference_value():
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, rel=0.015)


def test_recovers_group_covariance_with_20_percent_clustered_outliers(
    spark, as_if_huge, configure
):
    configure({"spark.panelcast.rowsPerSlice": "2000"})
    rng = np.random.default_rng(0)
    group_params = {
        "up": ([0, 0], [[1, 0.9], [0.9, 1]], [3, -3]),
        "down": ([1, 1], [[1, -0.9], [-0.9, 1]], [4, 4]),
    }
    groups = [
        pd.DataFrame(values, columns=["x0", "x1"]).assign(
            stratum="all", peers=name, is_planted=len(values) == 1500
        )
        for name, (mean, covariance, outlier_mean) in group_params.items()
        for values in (
            rng.multivariate_normal(mean, covariance, 6000),
            rng.normal(outlier_mean, 0.1, (1500, 2)),
        )
    ]
    points_df = spark.createDataFrame(pd.concat(groups))
    estimator = RobustCovariance([0.01, 0.01])
    estimates = estimator.fit(points_df, ["x0"])
    distances_pdf = estimator.with_distance(points_df, estimates, ["x0"]).toPandas()
    for estimate in estimates.table.collect():
        mean, covariance, _ = group_params[estimate.peers]
        cholesky = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
        fitted_cov = cholesky @ cholesky.T
        group_pdf = distances_pdf[distances_pdf.peers == estimate.peers]
        assert [estimate.c0, estimate.c1] == pytest.approx(mean, abs=0.1)
        assert fitted_cov / fitted_cov[0, 0] == pytest.approx(
            np.array(covariance), abs=0.06
        )
        offsets = group_pdf[["x0", "x1"]].to_numpy() - [estimate.c0, estimate.c1]
        assert group_pdf.distance.to_numpy() == pytest.approx(
            (offsets @ np.linalg.inv(fitted_cov) * offsets).sum(axis=1)
        )
        assert (
            (group_pdf.distance > chi_square_quantile(0.999, 2)) == group_pdf.is_planted
        ).mean() > 0.998


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_uppercase_text(seed):
        return generate_text(seed, 120).upper()

    distinct_words = [f"w{i:03}" for i in range(50)]
    rows = [
        *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *((100 + seed, generate_text(seed, 120), "en", "web") for seed in range(40)),
        *(
            (200 + seed, generate_uppercase_text(seed), None, "web")
            for seed in range(40)
        ),
        (300, generate_uppercase_text(1), "en", "web"),
        (301, generate_uppercase_text(1), "en", "tiny"),
        (302, generate_text(1, 120), None, "web"),
        (303, " ".join(distinct_words[:49])),
        (304, " ".join(distinct_words[:13] + distinct_words[:38])),
        *[(None, generate_text(2, 120), "en", None)] * 2,
        (400, " ".join(distinct_words), "half", "web"),
        (401, " ".join(distinct_words[:13] + distinct_words[:39]), "other", "web"),
    ]
    quality_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    failed_ids = {*range(len(EDGE_CASE_TEXTS)), 303, 304}
    expected = [
        (doc_id, doc_id in failed_ids, doc_id not in failed_ids | {300, 301, 302})
        for doc_id, *_ in rows
    ]
    assert Counter(
        collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept")
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_documents_pass_when_there_is_no_data_to_fit(spark, rows):
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, rows)), "doc_id", "kept"
    ) == [(doc_id, False) for doc_id, _ in rows]


def test_quality_verdicts_match_held_out_labels(spark, medium_dir):
    quality_df = quality_verdicts(spark, medium_dir).where("NOT base_failed")
    labelled_df = quality_df.join(read_corpus(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
