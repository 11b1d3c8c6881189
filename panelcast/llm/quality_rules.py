"""Quality rules: two fixed limits, and a test of whether a document's form is an outlier among its peers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, sqrt, to_json

from panelcast.llm.corpus import materialize
from panelcast.llm.robust_covariance import RobustCovariance, chi_square_quantile
from panelcast.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each statistic, transformed to be roughly symmetric, with the variation that is harmless in any group of peers.
# Length itself is not among them: a long document is unusual but not bad.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.08,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.1,
}

_OUTPUT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _json_group_key(*columns: str) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))


def evaluate_quality(
    docs: DataFrame, confidence: float = 0.999, support: float = 0.75
) -> DataFrame:
    """For each row: ``doc_id``, its counts, ``base_failed``, ``kept`` and its Mahalanobis ``distance``.

    A document fails the base rules with fewer than 50 words, or with more than half of its words in repeated
    three-word windows; null and empty texts do. It then has no distance and no say in what is normal. The others are
    compared with the minimum-covariance-determinant estimate of all their peers, the documents of the same ``lang``
    and ``source``, and are kept within the ellipsoid that would hold ``confidence`` of a normal distribution. Up to
    ``1 - support`` of a group may be junk without hiding any. A null language or source is one of its own. Repeated
    rows each count, and equal statistics get equal verdicts within a group. Other columns are ignored, and no rows
    give no rows.

    It uses built-in functions only. Texts are read once, whole however long, and never shuffled.
    """
    counts = text_statistics(
        docs,
        _json_group_key("lang").alias("stratum"),
        _json_group_key("lang", "source").alias("peers"),
    )
    points = materialize(counts).selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        *(
            f"IF(base_failed, NULL, {statistic}) AS x{axis}"
            for axis, statistic in enumerate(STATISTICS)
        ),
    )
    estimator = RobustCovariance(list(STATISTICS.values()), support)
    estimates = estimator.fit(points.where("NOT base_failed"), ["doc_id"])
    is_inside = col("distance") <= chi_square_quantile(confidence, len(STATISTICS))
    return estimator.with_distance(points, estimates, ["doc_id"]).select(
        *_OUTPUT_COLUMNS,
        (~col("base_failed") & is_inside).alias("kept"),
        sqrt("distance").alias("distance"),
    )
