from collections import Counter
from math import log10

import numpy as np
import pytest
from pyarrow import fs
from pyspark import SparkFiles

from quayside.llm.common.arrays import row_hashes
from quayside.llm.language_model import LanguageModel, score_texts, train_language_model
from quayside.llm.language_model.hash_arrays import ShardedHashTable, ShardReader
from tests.llm.brute_force import KneserNey
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, words_of

FEW_SYLLABLES = ["a", "B", "c"]
TRAINING_ROWS = [
    *((i, generate_prose(i, 5 * i, FEW_SYLLABLES)) for i in range(60)),
    *EDGE_CASE_ROWS,
]
HELD_OUT_TEXTS = [
    generate_prose(100, 20_000, FEW_SYLLABLES),
    "unknown words",
    None,
    "",
    "One",
    "ÉWORDS éwords",
]


@pytest.mark.parametrize(
    "order, shard_rows", [(1, 10**6), (2, 10**6), (3, 1000), (4, 5000)]
)
def test_scores_match_brute_force(documents, order, shard_rows):
    texts = [*HELD_OUT_TEXTS, *(text for _, text in TRAINING_ROWS)]
    model = train_language_model(documents(TRAINING_ROWS), order, shard_rows=shard_rows)
    actual = sorted(score_texts(documents(list(enumerate(texts))), model).collect())
    reference_model = KneserNey((text for _, text in TRAINING_ROWS), order)
    assert [row.score for row in actual] == pytest.approx(
        [reference_model.score(text) for text in texts]
    )

    training_counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*words_of(text, True), " end"]
    )
    for row, text in zip(actual, texts):
        counts = [training_counts[token] for token in [*words_of(text, True), " end"]]
        unigram_score = sum(
            log10((count + 1) / (training_counts.total() + len(training_counts) + 1))
            for count in counts
        )
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.unigram_score == pytest.approx(unigram_score)


def test_brute_force_model_probabilities_sum_to_one():
    model = KneserNey((text for _, text in TRAINING_ROWS), 3)
    tokens = [*model.counts[1], (" unknown",)]
    for context in [
        (" start", " start"),
        ("a", "b"),
        ("never", "a"),
        ("never", "seen"),
    ]:
        assert sum(
            model.probability(context + token) for token in tokens
        ) == pytest.approx(1)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, documents, tmp_path):
    docs_df = documents(EDGE_CASE_ROWS)
    model_dir = str(tmp_path / "a model")
    scores = Counter(
        score_texts(docs_df, train_language_model(docs_df, 2, model_dir)).collect()
    )
    assert (
        Counter(score_texts(docs_df, LanguageModel.load(spark, model_dir)).collect())
        == scores
    )
    assert scores.total() == len(EDGE_CASE_ROWS)
    with pytest.raises(FileExistsError):
        train_language_model(docs_df, 2, model_dir)


def test_hash_table_returns_stored_values_and_zero_for_missing_keys(tmp_path):
    table = ShardedHashTable(f"{tmp_path.as_uri()}/table", 2, 2)
    values = np.arange(200_000)
    hashes = np.sort(row_hashes(values))
    for shard in range(table.n_shards):
        write_mask = (table.shards_of(hashes) == shard) & (values % 2 == 1)
        table.write(
            shard, hashes[write_mask], [values[write_mask], values[write_mask] % 3]
        )
    assert (
        ShardReader(table)(hashes) == np.array([values, values % 3]) * (values % 2)
    ).all()


def test_remote_shard_is_downloaded_once(tmp_path, monkeypatch):
    remote_dir = tmp_path / "store"
    executor_dir = tmp_path / "executor"
    for directory in (remote_dir, executor_dir):
        directory.mkdir()
    remote_fs = fs.SubTreeFileSystem(str(remote_dir), fs.LocalFileSystem())
    monkeypatch.setattr(
        ShardedHashTable, "_file", lambda _, shard: (remote_fs, f"table-{shard}")
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(executor_dir))
    table = ShardedHashTable("table", 0, 1)
    hashes = row_hashes(np.array([7]))
    table.write(0, hashes, [np.array([3])])
    assert [ShardReader(table)(hashes).tolist() for _ in range(2)] == [[[3]]] * 2
    assert len(list(executor_dir.iterdir())) == 1


def test_empty_input(documents):
    model = train_language_model(documents([]))
    assert score_texts(documents([]), model).collect() == []
    assert tuple(score_texts(documents([(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
