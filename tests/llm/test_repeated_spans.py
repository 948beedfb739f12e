from collections import Counter
from random import Random

import pytest

from quayside.llm.repeated_spans import edges, find_repeats, remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose


def generate_overlapping_texts(length: int) -> list[str]:
    """Generate texts that share spans near the length threshold, including at text boundaries."""
    rng = Random(length)
    source = generate_prose(0, 3 * length)
    span_lengths = [length - 1, length, length + 1, length * 3 // 2, 5 * length]

    def sample_span() -> str:
        start = rng.randrange(len(source) - 5 * length)
        return source[start : start + rng.choice(span_lengths)]

    overlapping_texts = [
        sample_span() + generate_prose(i, rng.randrange(40)) + sample_span()
        for i in range(1, 25)
    ]
    passage = generate_prose(99, length)
    threshold_texts = [
        f"{delimiter}{passage[n * length :][: length - n]}{delimiter}"
        for n in (0, 1)
        for delimiter in "<>"
    ]
    return [*overlapping_texts, *threshold_texts]


@pytest.mark.parametrize("length, hot_uses", [(25, edges.HOT_USES), (400, 3)])
def test_removal_matches_brute_force(documents, monkeypatch, length, hot_uses):
    monkeypatch.setattr(edges, "HOT_USES", hot_uses)
    repeated_passage = generate_prose(200, length // 2)
    long_text = generate_prose(201, 30_000)
    texts = [
        *generate_overlapping_texts(length),
        f"{repeated_passage} in between {repeated_passage}",
        "é" * (length // 2),
        "b" * (length + 1),
        "ab 😀" * length,
        *[generate_prose(202, length)] * 3,
        long_text,
        long_text[65_000:67_000],
    ]
    duplicate_row = (5000, generate_prose(203, length))
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, duplicate_row, duplicate_row]
    expected = remove_repeated_spans([text for _, text in rows], length)
    actual = find_repeats(documents(rows), length).collect()
    assert Counter(
        (row.doc_id, bytes(row.kept), len(row.spans)) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert all(
        row.n_bytes - len(row.kept) == sum(span.stop - span.start for span in row.spans)
        for row in actual
    )


def test_removal_preserves_utf8_boundaries_and_schema(documents):
    shared_passage = generate_prose(1, 30)
    rows = [
        (1, f"a{shared_passage}é!"),
        (2, f"b{shared_passage}è?"),
        (3, shared_passage),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    docs_df = documents(rows)
    result_df = remove_repeats(docs_df, 48)
    assert result_df.dtypes == docs_df.dtypes
    assert {
        row.doc_id: row.text for row in result_df.filter("kept = 'extra'").collect()
    } == {1: "a!", 2: "b?", 4: None, 5: "", 6: "own"}


def test_empty_input(documents):
    assert find_repeats(documents([])).collect() == []


def test_rejects_length_threshold_below_minimum(documents):
    with pytest.raises(ValueError):
        find_repeats(documents([]), 10)
