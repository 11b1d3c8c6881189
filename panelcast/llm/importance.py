"""Quality classification by importance resampling: select documents that resemble a target more than the raw corpus.

A generative bag-of-n-grams model over hashed features is fitted to each of the target and raw texts. A document's
importance weight is its likelihood ratio under the two models. Documents are sampled without replacement in
proportion to their weights, by adding Gumbel noise to the log weights and taking the top k.

See Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling", NeurIPS 2023.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from panelcast.llm.arrays import Ragged, rebatch_by_text_size
from panelcast.llm.corpus import doc_id, doc_key, materialize, text_or_empty
from panelcast.llm.shingles import (
    WORD_PUNCTUATION_BYTE_CLASSES,
    token_hashes,
    window_hashes,
)
from panelcast.operators.ordering import number_rows

# Replaces a token that repeats the previous one. Otherwise "a a" and "b b" would hash to unrelated features,
# hiding the repetition they have in common.
_REPEAT_MARKER = np.uint64(1)


def _hash_ngrams(texts: pa.Array, buckets: int) -> Iterator[Ragged]:
    """Yield the feature buckets of each text's unigrams, then of its bigrams. Runs of punctuation count as tokens."""
    hashes, offsets = token_hashes(texts, WORD_PUNCTUATION_BYTE_CLASSES)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[offsets] = False
    tokens = Ragged(np.where(is_repeat[:-1], _REPEAT_MARKER, hashes), offsets)
    for ngrams in (tokens, window_hashes(tokens, 2)):
        yield Ragged(
            (ngrams.values % np.uint64(buckets)).view(np.int64), ngrams.offsets
        )


def feature_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per feature bucket over all texts. Each task pre-aggregates, emitting at most ``buckets`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in rebatch_by_text_size(batches):
            for features in _hash_ngrams(batch["text"], buckets):
                np.add.at(counts, features.values, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each bucket's log probability under the target model minus that under the raw model.

    Raw counts are scaled to the target total, then ``smoothing`` plus the mean count is added to every bucket of both.
    The models thus share the same uniform component, and rare n-grams favor neither: a good document is not penalized
    because its words are missing from the target, or because its duplicates inflate their raw counts.
    """
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    pseudocount = smoothing + target_counts.mean()
    return np.log(target_counts + pseudocount) - np.log(expected + pseudocount)


def fit_log_weight(
    docs: DataFrame, target: DataFrame, buckets: int = 2**17, smoothing: float = 50
) -> Callable[[Column], Column]:
    """Fit the target and raw models and return a UDF that computes the log importance weight of a full text.

    The raw model is fitted on all documents. A text without tokens has log weight 0, as does every text if the target
    has no tokens. Only one value per bucket is collected and broadcast.
    """
    ratios = log_ratios(
        feature_counts(target, buckets), feature_counts(docs, buckets), smoothing
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        weights, offset = np.zeros(len(texts)), 0
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": texts.fill_null("")})]
        ):
            for features in _hash_ngrams(batch["text"], buckets):
                feature_weights = broadcast_ratios.value[features.values]
                weights[offset : offset + len(batch)] += np.bincount(
                    features.row_numbers, feature_weights, len(batch)
                )
            offset += len(batch)
        return pa.array(weights)

    return log_weight


def with_gumbel_noise(log_weight: Column, key: Column, seed: int) -> Column:
    """Add Gumbel noise to the log weights, so that the top k scores form a weighted sample without replacement.

    The noise is derived from a hash of ``key`` and ``seed``, so ties are broken randomly but reproducibly.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52
    return log_weight - log(-log(uniform))


def rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``score`` and flag the top ``k`` as ``kept``. The sort is distributed."""
    ranked = number_rows(
        scored.orderBy(desc("score"), "doc_key"), spark_partition_id(), "rank", start=1
    )
    return ranked.withColumn("kept", col("rank") <= k)


def find_best_threshold(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return a score threshold separating positive from negative examples, or ``-inf`` if there is no useful split.

    A single outlier can pull the minimum-error threshold close to the positives. Lower thresholds are therefore also
    candidates if their error count is within one standard error of the minimum, and the candidate in the widest gap
    between adjacent scores is chosen.
    """
    order = np.argsort(scores)
    scores = scores[order]
    errors = np.count_nonzero(~is_positive) + np.cumsum(
        np.append(0, np.where(is_positive[order], 1, -1))
    )
    best_index = errors.argmin()
    if best_index in (0, len(scores)):
        return -np.inf
    candidates = np.flatnonzero(
        errors[1 : best_index + 1]
        <= errors[best_index] + np.sqrt(errors[best_index] + 1)
    )
    gap_index = candidates[np.diff(scores)[candidates].argmax()]
    return float(scores[gap_index : gap_index + 2].mean())


def _calibrated_k(scored: DataFrame, examples: DataFrame) -> int:
    labelled = (
        scored.join(examples, "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.min("score").alias("score"))
        .toArrow()
    )
    return scored.where(
        col("score")
        > find_best_threshold(
            labelled["score"].to_numpy(), labelled["is_good"].to_numpy()
        )
    ).count()


@dataclass(frozen=True)
class Resampling:
    """Result of importance resampling: the input ``docs``, a ``score`` expression over them, and their ``ranking``."""

    docs: DataFrame
    score: Column
    ranking: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``rank`` and the ``kept`` flag for each input row."""
        return self.ranking.select("doc_id", "log_weight", "rank", "kept")

    def documents(self) -> DataFrame:
        """Return the selected rows with all their columns. If a row is selected, so are all its duplicates.

        Rows are rescored and filtered against the k-th score to avoid shuffling the text.
        """
        (min_score,) = self.ranking.where("kept").agg(F.min("score")).first()
        return self.docs.where(self.score >= lit(min_score))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    max_labels: int = 200_000,
    seed: int = 0,
) -> Resampling:
    """Sample the documents that most resemble those with ``quality`` 1 in ``labels``.

    ``fraction`` is the proportion of rows to keep. By default, the sample size is calibrated to agree best with the
    labels, regardless of class balance, and all rows are kept unless there are both positive and negative labels. Only
    a seeded sample of up to ``max_labels`` labels is used, which bounds the broadcast size and the number of scores
    collected. Labels with a null id or quality are ignored, and conflicting labels resolve to the lowest quality.

    Texts are scored without truncation; null and empty texts get a neutral weight. Rows with a null id have no label
    but are scored normally. Duplicate rows are counted separately and get consecutive ranks. Other columns do not
    affect the score, and empty input produces empty output.
    """
    if fraction is not None and not 0 <= fraction <= 1:
        raise ValueError("the share to keep must be from 0 to 1")
    is_positive = (F.min("quality") == 1).alias("is_good")
    doc_labels = (
        labels.select(doc_id(), "quality").dropna().groupBy("doc_id").agg(is_positive)
    )
    examples = broadcast(
        materialize(doc_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_labels))
    )
    target = docs.select(doc_id(), text_or_empty()).join(
        examples.where("is_good"), "doc_id", "left_semi"
    )
    log_weight = fit_log_weight(docs, target)(text_or_empty())

    weights = materialize(
        docs.select(doc_id(), doc_key(), log_weight.alias("log_weight"))
    )
    scored = weights.withColumn(
        "score", with_gumbel_noise(col("log_weight"), col("doc_key"), seed)
    )
    k = (
        _calibrated_k(scored, examples)
        if fraction is None
        else round(fraction * scored.count())
    )
    return Resampling(
        docs, with_gumbel_noise(log_weight, doc_key(), seed), rank_top_k(scored, k)
    )
