"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the
domains. Projected gradient descent then finds per-document sampling rates such that each domain's
expected token count meets its target. All row-level processing uses DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from quayside.llm.common.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    uniform,
    unpack_documents,
    pack_documents,
)
from quayside.llm.common.workspace import Workspace, stored

# Number of hash buckets for word features. With MAX_DOMAINS, the classifier stays under 40 MB.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64
_SMOOTHING = 0.1
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model: domains seen in training, log priors and per-feature log likelihoods."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame


def train_domain_classifier(
    labelled: DataFrame, domains: Sequence[str], max_labelled: int = 20_000
) -> DomainClassifier:
    """Train on (doc_id, text, domain) rows, downsampling to about `max_labelled` if needed.

    Rows with a null or unlisted domain are ignored. Domains with no labelled words are excluded.
    """
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"at most {MAX_DOMAINS} domains can be mixed")
    examples = labelled.select("doc_id", "text", "domain").filter(
        col("domain").isin(*domains)
    )
    counts = stored(
        examples.filter(
            uniform("doc_id", seed=1) < max_labelled / max(examples.count(), 1)
        )
        .select("domain", explode(_split_text()).alias("word"))
        .filter(col("word") != "")
        .groupBy("domain", _hashed_feature())
        .count()
    )
    word_totals = dict(counts.groupBy("domain").sum("count").collect())
    seen_domains = [domain for domain in domains if domain in word_totals]

    def log_likelihood(domain: str) -> Column:
        feature_count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        # Smooth towards the pooled distribution to avoid favouring small domains.
        pooled = F.sum("count") / sum(word_totals.values())
        return F.log(
            (1 - _SMOOTHING) * feature_count / word_totals[domain] + _SMOOTHING * pooled
        )

    likelihoods = (
        array(*map(log_likelihood, seen_domains))
        .cast("array<double>")
        .alias("likelihoods")
    )
    log_priors = [
        log(word_totals[domain] / sum(word_totals.values())) for domain in seen_domains
    ]
    return DomainClassifier(
        seen_domains, log_priors, counts.groupBy("feature").agg(likelihoods)
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return doc_id, key, n_rows, n_tokens (word count) and posteriors in classifier domain order.

    Rows are deduplicated by id and text, with their count in n_rows. Texts with no known words get
    the priors. Log likelihoods are divided by the square root of the length, because words are far
    from independent and the posteriors would otherwise saturate at 0 or 1.
    """
    domain_ids = range(len(classifier.domains))
    n_rows = count_if(col("place") == 0)
    evidence = [
        coalesce(F.sum(col("likelihoods")[d]), lit(0.0)) / n_rows for d in domain_ids
    ]
    doc_totals = (
        select_keyed_text(docs)
        .select(
            "doc_id", *DOC_KEY_COLUMNS, posexplode(_split_text()).alias("place", "word")
        )
        .select("doc_id", *DOC_KEY_COLUMNS, "place", _hashed_feature())
        .join(broadcast(classifier.likelihoods), "feature", "left")
        .groupBy("doc_id", *DOC_KEY_COLUMNS)
        .agg(
            n_rows.alias("n_rows"),
            (count("feature") / n_rows).cast("long").alias("n_tokens"),
            array(*evidence).cast("array<double>").alias("evidence"),
        )
    )
    damping = sqrt(greatest("n_tokens", lit(1)))
    logits = [
        classifier.log_priors[d] + col("evidence")[d] / damping for d in domain_ids
    ]
    return (
        doc_totals.withColumn("logits", array(*logits).cast("array<double>"))
        .withColumn("odds", transform("logits", lambda x: exp(x - array_max("logits"))))
        .withColumn("total", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .withColumn("posteriors", transform("odds", lambda x: x / col("total")))
        .drop("evidence", "logits", "odds", "total")
    )


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Extend `compute_domain_posteriors` with each document's sampling rate and sampled copy count.

    Posteriors are returned as a map keyed by domain. A domain that is not the top prediction for
    any document gets no target, so a missing domain cannot empty the mix. The remaining weights are
    normalised to sum to 1. The budget defaults to the corpus size, capped by what `max_rate`
    allows. Infeasible targets are met as closely as possible. Documents without tokens keep a rate
    of 1, as do all documents if no weighted domain is present.
    """
    if min(weights.values(), default=0) < 0 or max_rate < 1:
        raise ValueError(
            "weights must not be negative, and max_rate must be at least 1"
        )
    rates = stored(compute_domain_posteriors(docs, classifier)).withColumn(
        "rate", lit(1.0)
    )
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    rates = _fit_rates(rates, target_weights, token_budget, max_rate)
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    return rates.withColumns(
        {
            "posteriors": map_from_arrays(domain_names, "posteriors"),
            "copies": floor(col("rate") + uniform(*DOC_KEY_COLUMNS, seed=seed)).cast(
                "int"
            ),
        }
    )


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its `copies` value from `compute_mixing_rates`."""
    joined = pack_documents(docs).join(
        rates.select(*DOC_KEY_COLUMNS, "copies"), DOC_KEY_COLUMNS
    )
    return unpack_documents(
        joined.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _fit_rates(
    rates: DataFrame,
    weights: np.ndarray,
    budget: float | None,
    max_rate: float,
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Find rates in [0, max_rate] that minimise the squared error against the token targets.

    Residuals are weighted by the inverse domain overlap matrix, and each document's gradient by its
    inverse token count, which makes 1 the right step size. Each step runs one aggregation that
    collects a single value per domain; the rates are never collected to the driver.
    """
    present = _find_present_domains(rates)
    if not weights[present].any():
        return rates
    shares = weights[present] / weights[present].sum()
    posteriors = [col("posteriors")[d] for d in present]
    overlap = _compute_overlap_matrix(rates, len(weights))[present]
    available_tokens = overlap.sum(axis=1)
    if budget is None:
        budget_limits = max_rate * available_tokens[shares > 0] / shares[shares > 0]
        budget = min(available_tokens.sum(), budget_limits.min())
    preconditioner = np.linalg.pinv(
        overlap[:, present] + 1e-6 * np.diag(available_tokens)
    )
    totals = available_tokens
    with Workspace(rates.sparkSession, "mixing") as workspace:
        for step in range(1, max_steps + 1):
            residuals = preconditioner @ (totals - budget * shares)
            gradient = sum(
                p * residual for p, residual in zip(posteriors, residuals.tolist())
            )
            updated = col("rate") - when(col("n_tokens") > 0, gradient).otherwise(0.0)
            projected = least(greatest(updated, lit(0.0)), lit(float(max_rate)))
            rates = rates.withColumn("rate", projected)
            if step % _STEPS_PER_TABLE == 0:
                rates = workspace.table(rates)
            expected_tokens = [
                F.sum(_total_tokens() * col("rate") * p) for p in posteriors
            ]
            prev_totals, totals = totals, np.array(rates.agg(*expected_tokens).first())
            if np.abs(totals - prev_totals).max() <= tolerance * budget:
                break
        return stored(rates)


def _find_present_domains(posteriors: DataFrame) -> list[int]:
    """Return the indices of domains that are the top prediction for any document with tokens."""
    top_domain = array_position("posteriors", array_max("posteriors")) - 1
    return sorted(
        posteriors.filter(col("n_tokens") > 0).agg(collect_set(top_domain)).first()[0]
    )


def _compute_overlap_matrix(posteriors: DataFrame, n_domains: int) -> np.ndarray:
    """Sum token counts for each pair of domains, weighted by the product of their posteriors."""
    overlap = np.zeros((n_domains, n_domains))
    by_domain = posteriors.select("*", posexplode("posteriors").alias("domain", "part"))
    sums = [
        F.sum(_total_tokens() * col("part") * col("posteriors")[d])
        for d in range(n_domains)
    ]
    for domain, *row in by_domain.groupBy("domain").agg(*sums).collect():
        overlap[domain] = row
    return overlap


def _total_tokens() -> Column:
    return col("n_rows") * col("n_tokens")


def _split_text() -> Column:
    """Split on whitespace. Empty text and leading or trailing whitespace yield empty strings."""
    return split("text", r"[\x20\x09-\x0D]+")


def _hashed_feature() -> Column:
    word = col("word")
    return when(word != "", xxhash64(word).bitwiseAND(NUM_FEATURES - 1)).alias(
        "feature"
    )
