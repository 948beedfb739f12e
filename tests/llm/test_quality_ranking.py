import numpy as np
import pytest

from quayside.llm.quality_ranking import (
    fit_ranker,
    rank_by_labels,
    threshold_by_quantile,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_low_quality_text, generate_prose

LABEL_SCHEMA = "doc_id long, label int"


def test_weights_are_recovered_from_noisy_preferences(frame):
    rng = np.random.default_rng(0)
    true_weights = np.array([3.0, -2.0, 0.0])
    features = rng.random((300, 3))
    pairs = rng.integers(0, 300, (20_000, 2))
    logits = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    swap_mask = rng.random(len(pairs)) > 1 / (1 + np.exp(-logits))
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    fitted_weights = fit_ranker(
        frame("doc_id long, features array<double>", *enumerate(features.tolist())),
        frame("winner long, loser long", *pairs.tolist(), (1, 999), (None, 2)),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.15)


def test_classifies_unlabelled_documents_despite_skewed_labels(documents, cluttered):
    high_quality_rows = [(i, generate_prose(i, 60 + 3 * i)) for i in range(150)] + [
        (150, generate_prose(0, 50_000))
    ]
    low_quality_rows = [
        (i, generate_low_quality_text(i, i - 140)) for i in range(200, 260)
    ]
    labels = [
        *((i, 1) for i in range(0, 150, 5)),
        *((i, 0) for i in range(200, 260, 2)),
    ]
    labels += [(0, 1), (None, 0), (7, None), (777, 1)]
    ranked_df = rank_by_labels(
        documents([*high_quality_rows, *low_quality_rows, *EDGE_CASE_ROWS]),
        cluttered(LABEL_SCHEMA, *labels),
        0.3,
    )
    rows = ranked_df.collect()
    assert len(rows) == len(high_quality_rows) + len(low_quality_rows) + len(
        EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in rows)
    assert {row.doc_id for row in rows if row.kept} & set(range(260)) == set(range(151))


def test_quantile_threshold_does_not_split_ties(frame):
    ranked_df = frame(
        "doc_id long, strength double", *enumerate([0.0, 1.0, 1.0, 1.0, 2.0, 3.0])
    )
    kept_counts = [
        threshold_by_quantile(ranked_df, q).filter("kept").count()
        for q in (0, 0.3, 0.6, 1)
    ]
    assert kept_counts == [6, 5, 2, 0]


@pytest.mark.parametrize(
    "labels, kept", [([], True), ([(9004, 1)], True), ([(9004, 0)], False)]
)
def test_all_documents_tie_with_empty_or_single_class_labels(
    documents, frame, labels, kept
):
    ranked_df = rank_by_labels(documents(EDGE_CASE_ROWS), frame(LABEL_SCHEMA, *labels))
    assert [row.kept for row in ranked_df.collect()] == [kept] * len(EDGE_CASE_ROWS)


def test_empty_input(documents, frame):
    assert (
        rank_by_labels(documents([]), frame(LABEL_SCHEMA, (1, 1), (2, 0))).collect()
        == []
    )
