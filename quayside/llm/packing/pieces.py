"""Tokenise documents and split them into pieces that fit in a sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quayside.llm.common.arrays import ranges
from quayside.llm.common.documents import select_keyed_text
from quayside.llm.common.words import split_batches_by_text_size
from quayside.llm.packing.encoding import TextEncoder, WordEncoder


def cut_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece with doc_id, piece, start, length and ids (little-endian uint32).

    `end_id` is appended to every document, so a null or empty text yields one token. Only documents
    longer than `capacity` are split, into full pieces and a remainder. Duplicate rows each produce
    their own pieces.

    Set `by_word` if the tokenizer splits on and discards whitespace, and also splits between a
    letter and a punctuation mark. Workers then encode each distinct word once, which is about ten
    times faster.
    """
    settings = {
        "definition": Path(tokenizer_file).read_text(encoding="utf-8"),
        "by_word": by_word,
    }
    shared = docs.sparkSession.sparkContext.broadcast(settings)
    encode_partition = partial(
        _encode_and_split, shared=shared, capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        select_keyed_text(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, schema)
    )


def _get_encoder(shared: dict) -> TextEncoder:
    """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
    if "encoder" not in shared:
        encoder_cls = WordEncoder if shared["by_word"] else TextEncoder
        shared["encoder"] = encoder_cls(shared["definition"])
    return shared["encoder"]


def _encode_and_split(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(shared.value)
    for batch in split_batches_by_text_size(batches):
        ids, sizes = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(sizes), end_id)
        sizes = sizes + 1
        n_pieces = -(-sizes // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.array([part.tobytes() for part in parts], pa.binary()),
            }
        )
