from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from quayside.llm.packing.encoding import PUNCTUATION, TextEncoder, WordEncoder
from quayside.llm.packing.layouts import plan_layouts
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpus import EDGE_CASE_ROWS, generate_low_quality_text, generate_prose

# Tokenizer edge cases: whitespace, punctuation, contractions, accents and special tokens.
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u0301\u0338aZΣİ1'-<|",
    *PUNCTUATION,
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders(tokenizer_file) -> tuple[TextEncoder, WordEncoder]:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json)


def count_packed_sequences(
    length_counts: dict[int, int], capacity: int, n_groups: int, small=0.25
) -> int:
    layouts = plan_layouts(length_counts, capacity, n_groups, small)
    packed_counts = Counter()
    for layout in layouts:
        assert sum(length * n_slots for length, n_slots in layout.slots) <= capacity
        for length, n_slots in layout.slots:
            packed_counts[length] += n_slots * layout.sequences
    assert packed_counts == length_counts
    return sum(layout.sequences for layout in layouts)


@settings(max_examples=150)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**11)), st.integers(1, 20))
def test_each_piece_is_assigned_exactly_one_slot(length_counts, n_groups):
    count_packed_sequences(length_counts, 50, n_groups, small=0.1)


def test_layouts_outperform_best_fit_decreasing_on_its_worst_case():
    length_counts = {51: 60, 27: 60, 26: 60, 23: 120}
    assert best_fit_decreasing(Counter(length_counts).elements(), 100) == 110
    assert count_packed_sequences(length_counts, 100, 5, small=0.2) == 90


def test_packing_is_near_optimal_for_typical_lengths():
    rng = Random(0)
    lengths = [min(ceil(rng.lognormvariate(6.4, 1)), 4096) for _ in range(50_000)]
    assert (
        count_packed_sequences(Counter(lengths), 4096, 512)
        <= 1.002 * sum(lengths) / 4096
    )


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    encoded_by_text, encoded_by_word = (
        encoder.encode(pa.array(texts)) for encoder in encoders
    )
    assert [array.tolist() for array in encoded_by_word] == [
        array.tolist() for array in encoded_by_text
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_document_tokens_round_trip_through_packed_sequences(
    documents, tokenizer_file, by_word
):
    texts = [
        generate_prose(1, 3000),
        generate_low_quality_text(2, 30),
        "It's e\u0301 \u0301x 12<|endoftext|>ΟΔΟΣ 漢字",
        "a " * 63,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS[:7]]
    packed_df = pack_pieces(
        cut_pieces(documents(rows), tokenizer_file, 64, 1, by_word), 64
    )
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id]) == 64 * piece.piece
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            piece.offset :
        ][: piece.length].tolist()
    encode = Tokenizer.from_file(tokenizer_file).encode
    assert tokens_by_doc == {
        doc_id: encode(text or "", add_special_tokens=False).ids + [1]
        for doc_id, text in rows
    }
    assert max(map(len, tokens_by_sequence.values())) <= 64 and sorted(
        tokens_by_sequence
    ) == list(range(len(tokens_by_sequence)))


def test_duplicate_rows_are_assigned_distinct_slots(cluttered):
    pieces_df = cluttered(
        "length long, offset string, serial string", *[(5, "old", "own")] * 4000
    )
    actual = (
        pack_pieces(pieces_df, 20).select("sequence_id", "offset", "serial").collect()
    )
    assert sorted(actual) == [(i // 4, i % 4 * 5, "own") for i in range(4000)]


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError):
        pack_pieces(frame("length long", (length,)), 20)


def test_empty_input(documents, tokenizer_file):
    assert (
        pack_pieces(cut_pieces(documents([]), tokenizer_file, 64, 1), 64).collect()
        == []
    )
