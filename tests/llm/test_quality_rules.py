from collections import Counter

import numpy as np
import pytest

from quayside.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpus import EDGE_CASE_ROWS, generate_low_quality_text, generate_prose

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_counts_match_brute_force(documents):
    texts = [
        "a b c a b c d",
        "a a a a",
        "x\n\nx\n \n \nx \nx\r\nx",
        "a b",
        "c a b c",
        generate_low_quality_text(0, 90),
    ]
    rows = [*enumerate([*texts, generate_prose(1, 400_000)]), *EDGE_CASE_ROWS]
    actual = (
        evaluate_quality(documents(rows))
        .select("doc_id", *BASE_COUNT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )


def test_accuracies_are_recovered_without_labels(frame):
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracy, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.2] = 0
    model = fit_label_model(frame("votes array<int>", *zip(votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy, abs=0.03)


def test_drops_low_quality_documents_and_overrides_unreliable_rule(documents):
    high_quality_rows = [
        (i, generate_prose(i, 150) + "\nsee above" * 9 * (i % 5 == 0))
        for i in range(200)
    ]
    docs_df = documents(
        [
            *high_quality_rows,
            *((i, generate_low_quality_text(i, 150)) for i in range(200, 245)),
            *EDGE_CASE_ROWS,
        ]
    )
    results_by_id = {row.doc_id: row for row in evaluate_quality(docs_df).collect()}
    assert results_by_id[0].objections == ["duplicate_lines"] and results_by_id[0].kept
    assert results_by_id[9001].base_failed and not results_by_id[200].base_failed
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(200))


def test_keeps_all_documents_in_high_quality_corpus(documents):
    assert (
        drop_low_quality(
            documents([(i, generate_prose(i, 60)) for i in range(300)])
        ).count()
        == 300
    )


def test_empty_input(documents):
    assert drop_low_quality(documents([])).collect() == []
