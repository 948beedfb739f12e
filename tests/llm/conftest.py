from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.llm.jobs import TOKENIZER_FILE
from tests.llm.corpus import CLASHING_NAMES


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def cluttered(frame) -> Callable[..., DataFrame]:
    """Like `frame`, but adds columns whose names collide with those the operators create."""

    def create_df(ddl: str, *rows: tuple) -> DataFrame:
        df = frame(ddl, *rows).coalesce(2)
        extra_cols = [name for name in CLASHING_NAMES if name not in df.columns]
        return df.withColumns(dict.fromkeys(extra_cols, lit("extra")))

    return create_df


@pytest.fixture(scope="session")
def documents(cluttered) -> Callable[[Sequence[tuple]], DataFrame]:
    """`documents([(doc_id, text), ...])` creates a DataFrame of documents."""
    return lambda rows: cluttered("doc_id long, text string", *rows)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizers")
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
