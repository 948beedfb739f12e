"""Learn quality scores from pairwise document preferences with a Bradley-Terry model.

A document's strength is a weighted sum of its features. The probability that it is preferred over
another is the logistic function of their difference in strength, and the weights minimise logistic
loss over the preference pairs. Strengths are only relative, so the quality threshold is a quantile.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    xxhash64,
    zip_with,
)

from quayside.frames import empty
from quayside.llm.common.documents import sample_by_hash
from quayside.llm.common.text_statistics import share, compute_text_statistics
from quayside.llm.common.workspace import stored

# Each ratio yields two features: its raw value and its square root, which spreads out small values.
_RATIOS = (
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_sentence_ends", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_LENGTH_SCALES = (4, 8, 16, 32, 64, 256, 1024)
# Histogram bin width. Features lie in [0, 1] and the penalty bounds the weights, so bins are few.
_STRENGTH_STEP = 1e-3


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return doc_id and text-only `features` for each row. Texts with no words get all zeros."""
    ratios = [coalesce(share(*ratio), lit(0.0)) for ratio in _RATIOS]
    lengths = [least(col("n_words") / scale, lit(1.0)) for scale in _LENGTH_SCALES]
    features = array(*ratios, *map(sqrt, ratios), *lengths)
    return stored(compute_text_statistics(docs)).select(
        "doc_id", features.alias("features")
    )


def preferences_from_labels(labels: DataFrame, n_pairs: int = 50_000) -> DataFrame:
    """Sample `n_pairs` (winner, loser) id pairs from rows with doc_id and label (1 good, 0 bad).

    At most `n_pairs` documents per label are used. Other labels are ignored, and the result is
    empty unless both classes are present.
    """
    pairs = labels.sparkSession.range(n_pairs)
    for label, role in ((1, "winner"), (0, "loser")):
        ids = (
            labels.filter(col("label") == label)
            .select(col("doc_id").alias(role))
            .dropna()
        )
        row_index = row_number().over(Window.orderBy(role)) - 1
        sampled_ids = stored(
            sample_by_hash(ids, [role], n_pairs).withColumn("turn", row_index)
        )
        if not (size := sampled_ids.count()):
            return empty(labels.sparkSession, "winner long, loser long")
        keyed_pairs = pairs.withColumn(
            "turn", pmod(xxhash64("id", lit(role)), lit(size))
        )
        pairs = keyed_pairs.join(broadcast(sampled_ids), "turn").drop("turn")
    return pairs.select("winner", "loser")


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-6,
) -> list[float]:
    """Fit `predict_strengths` weights by Newton's method on at most `max_pairs` preference pairs.

    Pairs with an unknown id are ignored. If none remain, the weights are empty and all documents tie.
    """
    pairs = sample_by_hash(
        preferences.select("winner", "loser"), ["winner", "loser"], max_pairs
    )
    features_by_id = features.groupBy("doc_id").agg(F.min("features").alias("features"))
    for role in ("winner", "loser"):
        pairs = features_by_id.toDF(role, f"of_{role}").join(broadcast(pairs), role)
    diffs = pairs.select(
        zip_with("of_winner", "of_loser", lambda a, b: a - b)
    ).toArrow()[0]
    if not len(diffs):
        return []
    return _fit_newton(
        diffs.combine_chunks().flatten().to_numpy().reshape(len(diffs), -1), penalty
    )


def predict_strengths(features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return doc_id and the predicted strength for each row."""
    terms = (col("features")[i] * weight for i, weight in enumerate(weights))
    return features.select("doc_id", sum(terms, lit(0.0)).alias("strength"))


def estimate_bad_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents below the threshold that best separates the labels.

    Unlike the fraction of bad labels, this estimate holds even if labels were sampled unevenly.
    """
    labelled = ranked.join(labels.select("doc_id", "label"), "doc_id")
    net_bad_count = count_if(col("label") == 0) - count_if(col("label") == 1)
    bins, net_bad_counts = _aggregate_by_strength_bin(labelled, net_bad_count)
    if not len(bins):
        return 0.0
    gains = np.append(0, np.cumsum(net_bad_counts))
    threshold = float(_candidate_thresholds(bins)[gains.argmax()])
    return ranked.agg(avg((col("strength") < threshold).cast("double"))).first()[0]


def threshold_by_quantile(
    ranked: DataFrame, quantile: float, min_score: float = 0.5
) -> DataFrame:
    """Add `score` and `kept` columns, rejecting roughly the lowest `quantile` of rows by strength.

    The score is the win probability against a reference strength, chosen so that a document at the
    threshold scores `min_score`. Tied documents are kept or rejected together, whichever is closer
    to the quantile.
    """
    bins, counts = _aggregate_by_strength_bin(ranked, count("*"))
    n_below = np.append(0, np.cumsum(counts))
    threshold = (
        float(
            _candidate_thresholds(bins)[
                np.abs(n_below - quantile * n_below[-1]).argmin()
            ]
        )
        if len(bins)
        else 0.0
    )
    score = 1 / (
        1 + exp(threshold - col("strength") - log(min_score / (1 - min_score)))
    )
    return ranked.withColumns({"score": score, "kept": score >= min_score})


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Train on (doc_id, label) rows and return doc_id, strength, score and kept for each document.

    Null and empty texts are scored like any other, and identical texts get the same score. Unless
    both classes are present, all documents tie: they are kept, except when every label is 0.
    """
    features = extract_quality_features(docs)
    ranked = predict_strengths(
        features, fit_ranker(features, preferences_from_labels(labels))
    )
    return threshold_by_quantile(ranked, estimate_bad_share(ranked, labels), min_score)


def _fit_newton(diffs: np.ndarray, penalty: float, max_steps: int = 50) -> list[float]:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(diffs @ weights)).mean() + penalty / 2 * weights @ weights
        )

    weights = np.zeros(diffs.shape[1])
    for _ in range(max_steps):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = penalty * weights - error_prob @ diffs / len(diffs)
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(diffs)
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights.tolist()


def _aggregate_by_strength_bin(
    ranked: DataFrame, agg_expr: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted centres of the non-empty strength bins and the aggregate for each."""
    bin_index = F.round(col("strength") / _STRENGTH_STEP).alias("step")
    aggregated = ranked.groupBy(bin_index).agg(agg_expr).toArrow().sort_by("step")
    return aggregated[0].to_numpy() * _STRENGTH_STEP, aggregated[1].to_numpy()


def _candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return thresholds below the first bin, midway between adjacent bins and above the last."""
    return np.concatenate([bins[:1] - 1, (bins[:-1] + bins[1:]) / 2, bins[-1:] + 1])
