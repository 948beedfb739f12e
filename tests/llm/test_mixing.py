from collections import Counter

import pytest

from quayside.llm.mixing import (
    apply_rates,
    compute_mixing_rates,
    train_domain_classifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, words_of

SYLLABLES_BY_DOMAIN = {
    "north": ["ka", "ko"],
    "south": ["li", "lu"],
    "west": ["ma", "mo"],
}
LABELLED_DOC_SCHEMA = "doc_id long, text string, domain string"
DOMAIN_WEIGHTS = {"north": 2, "south": 1, "west": 1, "unheard of": 5}


@pytest.fixture(scope="module")
def classifier(cluttered):
    rows = [
        (i, generate_prose(i, 300, SYLLABLES_BY_DOMAIN[domain]), domain)
        for i, domain in enumerate([*SYLLABLES_BY_DOMAIN] * 5)
    ]
    edge_case_rows = [
        (None, "ka", "north"),
        (50, None, "west"),
        (51, "ka", None),
        (52, "ka", "elsewhere"),
    ]
    return train_domain_classifier(
        cluttered(LABELLED_DOC_SCHEMA, *rows, *edge_case_rows), list(DOMAIN_WEIGHTS)
    )


@pytest.fixture(scope="module")
def rows():
    domains = ["north"] * 7 + ["south"] * 2 + ["west"]
    single_domain_rows = [
        (i, generate_prose(100 + i, 40 + i, SYLLABLES_BY_DOMAIN[domains[i % 10]]))
        for i in range(200)
    ]
    return [
        *single_domain_rows,
        *((i, "ka li " * 30) for i in range(200, 240)),
        *EDGE_CASE_ROWS,
    ]


def compute_expected_tokens(rates: list) -> dict[str, float]:
    contributions = [
        (row.n_rows * row.n_tokens * row.rate, row.posteriors) for row in rates
    ]
    return {
        domain: sum(
            n_tokens * posteriors[domain] for n_tokens, posteriors in contributions
        )
        for domain in SYLLABLES_BY_DOMAIN
    }


def test_expected_token_counts_match_targets(documents, classifier, rows):
    rates_df = compute_mixing_rates(documents(rows), classifier, DOMAIN_WEIGHTS)
    rates = rates_df.collect()
    total_tokens = sum(len(words_of(text)) for _, text in rows)
    targets = {
        "north": total_tokens / 2,
        "south": total_tokens / 4,
        "west": total_tokens / 4,
    }
    assert compute_expected_tokens(rates) == pytest.approx(targets, rel=1e-3)
    rates_by_id = {row.doc_id: row for row in rates}
    assert (
        rates_by_id[0].posteriors["north"] > 0.99
        and 0.05 < rates_by_id[200].posteriors["north"] < 0.95
    )
    assert (
        rates_by_id[9001].n_tokens,
        rates_by_id[9001].rate,
        rates_by_id[9006].n_rows,
    ) == (0, 1.0, 2)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)


def test_mix_without_upsampling_is_limited_by_scarcest_domain(
    documents, classifier, rows
):
    rates = compute_mixing_rates(
        documents(rows), classifier, DOMAIN_WEIGHTS, max_rate=1
    ).collect()
    token_counts = compute_expected_tokens(rates)
    assert max(row.copies for row in rates) == 1
    assert [token_counts["north"] / 2, token_counts["south"]] == pytest.approx(
        [token_counts["west"]] * 2, rel=0.01
    )


def test_apply_rates_replicates_rows_and_drops_excluded_domain(
    documents, classifier, rows
):
    docs_df = documents([*rows[:200], rows[9], (None, None)])
    rates_df = compute_mixing_rates(docs_df, classifier, {"south": 1, "west": 1})
    mixed_df = apply_rates(docs_df, rates_df)
    expected = Counter()
    for row in rates_df.collect():
        expected[row.doc_id] += row.n_rows * row.copies
    assert mixed_df.dtypes == docs_df.dtypes and expected[0] == 0 and expected[9] > 1
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_missing_domain_weight_is_redistributed(documents, classifier, rows):
    rows_without_west = [row for row in rows[:200] if row[0] % 10 != 9]
    rates = compute_mixing_rates(
        documents(rows_without_west), classifier, DOMAIN_WEIGHTS
    ).collect()
    token_counts = compute_expected_tokens(rates)
    total_tokens = sum(row.n_tokens for row in rates)
    assert [token_counts["north"] / 2, token_counts["south"]] == pytest.approx(
        [total_tokens / 3] * 2, rel=0.01
    )


def test_untrained_classifier_preserves_row_count(documents, frame):
    untrained_classifier = train_domain_classifier(
        frame(LABELLED_DOC_SCHEMA), list(DOMAIN_WEIGHTS)
    )
    docs_df = documents(EDGE_CASE_ROWS)
    assert apply_rates(
        docs_df, compute_mixing_rates(docs_df, untrained_classifier, DOMAIN_WEIGHTS)
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input(documents, classifier):
    assert (
        compute_mixing_rates(documents([]), classifier, DOMAIN_WEIGHTS).collect() == []
    )
