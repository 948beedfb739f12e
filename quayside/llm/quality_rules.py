"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
estimates each rule's accuracy on good and bad texts from their agreement, without labels (Dawid
and Skene, 1979). Texts are then filtered by their posterior probability of being good, so a single
negative vote from an unreliable rule does not reject a good document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, broadcast, col, exp, lit, when

from quayside.llm.common.documents import (
    DOC_KEY_COLUMNS,
    unpack_documents,
    pack_documents,
)
from quayside.llm.common.text_statistics import share, compute_text_statistics
from quayside.llm.common.workspace import stored

GOOD, ABSTAIN, BAD = 1, 0, -1
# Limits the vote patterns collected to the driver for fitting to 3 ** MAX_RULES.
MAX_RULES = 12
# Pseudocounts of (correct, incorrect) votes per rule, which stabilise the fit on small datasets.
_PRIOR_ON_GOOD = (9.5, 0.5)
_PRIOR_ON_BAD = (1.0, 1.0)
# Broadcast the rejected keys up to this limit; above it, fall back to a shuffle join.
_MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class Rule:
    """A labelling function based on the ratio of two text statistics.

    Votes GOOD if the ratio is within `usual` and BAD if it is outside `tolerated`. Abstains
    otherwise, including when the ratio is undefined.
    """

    name: str
    part: str
    whole: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        ratio = share(self.part, self.whole)
        return (
            when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", "word_chars", "n_words", usual=(4, 8), tolerated=(3, 10)),
    Rule("symbols", "n_symbols", "n_words", usual=(0, 0.02), tolerated=(0, 0.1)),
    Rule("letters", "n_letters", "word_chars", usual=(0.92, 1), tolerated=(0.75, 1)),
    Rule(
        "words_with_letters",
        "n_letter_words",
        "n_words",
        usual=(0.95, 1),
        tolerated=(0.8, 1),
    ),
    Rule(
        "plain_words", "n_plain_words", "n_words", usual=(0.85, 1), tolerated=(0.7, 1)
    ),
    Rule("capitals", "n_capitals", "n_letters", usual=(0, 0.1), tolerated=(0, 0.4)),
    Rule(
        "exclamations", "n_exclamations", "n_words", usual=(0, 0.02), tolerated=(0, 0.2)
    ),
    Rule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        usual=(0.03, 0.2),
        tolerated=(0.01, 0.5),
    ),
    Rule(
        "duplicate_lines", "n_dup_lines", "n_lines", usual=(0, 0.1), tolerated=(0, 0.3)
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        usual=(0, 0.2),
        tolerated=(0, 0.4),
    ),
    Rule("top_word", "n_top_word", "n_words", usual=(0, 0.15), tolerated=(0, 0.3)),
    Rule(
        "variety", "n_distinct_words", "n_words", usual=(0.3, inf), tolerated=(0.1, inf)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and per-class rule accuracies, excluding abstentions."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        log_odds = lit(log(self.good_share / (1 - self.good_share)))
        for i, (tpr, tnr) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            log_odds += (
                when(votes[i] == GOOD, log(tpr / (1 - tnr)))
                .when(votes[i] == BAD, log((1 - tpr) / tnr))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return doc_id, statistics, objections, quality_probability, base_failed and kept per row.

    Texts that are too short or mostly repeated phrases fail the base check regardless of votes, so
    null and empty texts are never kept. Duplicate rows each count in the fit and get the same result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = col("votes")
    doc_votes = stored(
        compute_text_statistics(docs).withColumn(
            "votes", array(*(r.vote() for r in rules))
        )
    )
    model = fit_label_model(doc_votes, len(rules))
    failed_rules = [when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules)]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    scored = doc_votes.withColumns(
        {
            "objections": array_compact(array(*failed_rules)),
            "quality_probability": model.posterior(votes),
            "base_failed": (n_words < min_words) | is_repetitive,
        }
    )
    meets_threshold = col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    rejected = stored(
        evaluate_quality(docs, **settings)
        .filter(~col("kept"))
        .select(DOC_KEY_COLUMNS)
        .distinct()
    )
    if rejected.count() <= _MAX_BROADCAST_KEYS:
        rejected = broadcast(rejected)
    return unpack_documents(
        pack_documents(docs).join(rejected, DOC_KEY_COLUMNS, "left_anti")
    )


def fit_label_model(
    doc_votes: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-8
) -> LabelModel:
    """Estimate rule accuracies from the `votes` array column by expectation-maximisation (EM).

    Rows with the same votes have the same posterior, so Spark counts the vote patterns and EM runs
    on those counts. Texts with two or more BAD votes are initialised as bad.
    """
    patterns = doc_votes.groupBy("votes").count().orderBy("votes").toArrow()
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    counts = patterns["count"].to_numpy()
    good_votes = votes == GOOD
    bad_votes = votes == BAD
    posterior = (bad_votes.sum(axis=1) < 2).astype(float)
    for _ in range(max_steps):
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        good_prior = (n_good.sum() + 1) / (counts.sum() + 2)
        tpr = _smoothed_accuracy(
            n_good @ good_votes, n_good @ bad_votes, _PRIOR_ON_GOOD
        )
        # Clamp each rule to at least chance accuracy; anything lower would invert its votes.
        tnr = np.maximum(
            _smoothed_accuracy(n_bad @ bad_votes, n_bad @ good_votes, _PRIOR_ON_BAD),
            1 - tpr,
        )
        log_odds = (
            np.log(good_prior / (1 - good_prior))
            + good_votes @ np.log(tpr / (1 - tnr))
            + bad_votes @ np.log((1 - tpr) / tnr)
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return LabelModel(float(good_prior), tpr.tolist(), tnr.tolist())


def _smoothed_accuracy(
    correct: np.ndarray, incorrect: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (correct + prior[0]) / (correct + incorrect + sum(prior))
