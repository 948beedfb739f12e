"""Integration tests for the jobs and the corpus pipeline on the provided datasets."""

import re
from collections import Counter
from hashlib import sha256
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm import jobs
from quayside.llm.common.workspace import stored
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, words_of


@pytest.fixture(scope="module")
def folder(given_data) -> str:
    return str(given_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> list[str]:
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def test_repeat_removal(spark, folder, texts):
    actual = sorted(jobs.compute_repeat_removal_stats(spark, folder).collect())
    sizes = [len(text.encode()) for text in texts]
    expected_by_bytes = brute_force.remove_repeated_spans(texts, 400)
    expected_by_words = brute_force.remove_repeated_spans(texts, max(sizes) + 1, 51)
    assert [row[2:] for row in actual] == [
        (
            size - len(without_spans),
            n_spans,
            sha256(without_spans).hexdigest(),
            size - len(without_passages),
            n_passages,
        )
        for size, (without_spans, n_spans), (without_passages, n_passages) in zip(
            sizes, expected_by_bytes, expected_by_words
        )
    ]


def test_reports_repeats_over_fifty_words_regardless_of_byte_length(
    spark, documents, tmp_path
):
    above_threshold, at_threshold = (
        " ".join(word[:3] for word in generate_prose(n, n).split()) for n in (51, 50)
    )
    passages = [
        above_threshold,
        above_threshold.replace(" ", "\n"),
        at_threshold,
        at_threshold,
    ]
    texts = [f"é{i} {passage} {i}é" for i, passage in enumerate(passages)]
    original = generate_prose(1, 400).split()
    edited = [*original[:200], "changed", *original[201:]]
    texts += [
        " ".join(words)
        for words in (original, original, edited, original[90:141], ["on"] * 52)
    ]
    texts += [None, ""]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(jobs.compute_repeat_removal_stats(spark, str(tmp_path)).collect())
    assert [row.n_passage_bytes for row in actual[:4]] == [
        len(above_threshold),
        len(above_threshold),
        0,
        0,
    ]
    assert [row.n_removed for row in actual[:4]] == [0, 0, 0, 0]
    assert [(row.n_bytes - row.n_passage_bytes, row.n_passages) for row in actual] == [
        (len(kept_bytes), n_passages)
        for kept_bytes, n_passages in brute_force.remove_repeated_spans(
            texts, 10_000, 51
        )
    ]


def test_simhash_groups(spark, folder, texts):
    actual = sorted(jobs.compute_simhash_groups(spark, folder).collect())
    assert [row.fingerprint for row in actual] == [
        f"{brute_force.simhash(text):016x}" for text in texts
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, folder):
    held_out = jobs.compute_perplexities(spark, folder).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_quality_predictions_match_held_out_labels(spark, given_data):
    data_dir = str(given_data / "sf0.01")
    labels_df = jobs.table(spark, data_dir, "labels")
    scored_rows = (
        jobs.compute_quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in scored_rows]) >= 0.97
    evaluated_df = (
        jobs.evaluate_document_quality(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row.kept == row.quality for row in evaluated_df.collect()]) >= 0.97


def test_extracted_text_matches_article_content(spark, folder):
    pages = (
        pq.read_table(f"{folder}/pages.parquet").sort_by("page_id")["html"].to_pylist()
    )
    articles = (
        re.search("<article>(.*)</article>", html, re.DOTALL)[1] for html in pages
    )
    expected = [
        " ".join(unescape(re.sub("<[^>]*>", " ", html)).split()) for html in articles
    ]
    assert [
        row.text for row in sorted(jobs.extract_article_texts(spark, folder).collect())
    ] == expected


@pytest.mark.parametrize(
    "job, name",
    [
        (jobs.language_mix, "documents"),
        (jobs.url_verdicts, "pages"),
        (jobs.embedding_groups, "embeddings"),
    ],
)
def test_job_preserves_row_count(spark, folder, job, name):
    assert len(job(spark, folder).collect()) == jobs.table(spark, folder, name).count()


def test_each_stage_processes_previous_stage_output(spark, folder, tokenizer_file):
    stage_dfs = [jobs.table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder)))
    *document_dfs, pieces_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    raw, filtered, deduplicated, without_repeats, mixed = (
        {row.doc_id: row for row in df.collect()} for df in document_dfs
    )
    assert (
        raw.keys()
        > filtered.keys()
        > deduplicated.keys()
        >= without_repeats.keys()
        > mixed.keys()
    )

    reference_results = brute_force.remove_repeated_spans(
        [row.text for row in deduplicated.values()], 400, 51
    )
    expected = {
        i: kept_bytes.decode(errors="ignore")
        for i, (kept_bytes, _) in zip(deduplicated, reference_results)
        if kept_bytes
    }
    assert {i: row.text for i, row in without_repeats.items()} == expected
    assert all(row.n_chars == len(row.text) for row in without_repeats.values())

    def compute_english_share_error(docs_by_id: dict) -> float:
        word_counts = Counter(
            row.lang for row in docs_by_id.values() for _ in words_of(row.text)
        )
        return abs(
            word_counts["en"] / word_counts.total() - jobs.LANGUAGE_WEIGHTS["en"]
        )

    assert compute_english_share_error(mixed) < max(
        compute_english_share_error(without_repeats), 0.1
    )
    assert {row.doc_id for row in pieces_df.collect()} == mixed.keys()


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, documents):
    short_words = [word[0] for word in generate_prose(1, 51).split()]
    at_threshold = " ".join(word[:3] for word in generate_prose(2, 50).split())
    passages = [
        " ".join(short_words),
        "\n".join(short_words),
        at_threshold,
        at_threshold,
    ]
    passages += [generate_prose(3, 200), "".join(generate_prose(4, 100).split())] * 2
    texts = [f"é{i} {passage} {i}é" for i, passage in enumerate(passages)]
    texts += ["go " + "on " * 52 + "end", "up " * 51]
    result_df = corpus_pipeline.cut_repeats(
        spark, documents([*enumerate(texts), (99, None)]), ""
    )
    actual = {row.doc_id: row.text for row in result_df.collect()}
    assert (actual[0], actual[2], actual.pop(99)) == ("é0  0é", texts[2], None)
    reference_results = brute_force.remove_repeated_spans(texts, 400, 51)
    assert actual == {
        i: kept_bytes.decode() for i, (kept_bytes, _) in enumerate(reference_results)
    }


@pytest.mark.parametrize("n_rows", [0, None])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, cluttered, tokenizer_file, n_rows
):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = cluttered(schema, *EDGE_CASE_ROWS[:n_rows])
    for _, stage in corpus_pipeline.STAGES:
        assert {row.doc_id for row in stage(spark, docs_df, folder).collect()} <= dict(
            EDGE_CASE_ROWS
        ).keys()
