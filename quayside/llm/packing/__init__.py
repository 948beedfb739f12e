"""Tokenise documents and pack them into fixed-capacity sequences, splitting only oversized ones."""

from quayside.llm.packing.pieces import cut_pieces
from quayside.llm.packing.placement import assemble_sequences, pack_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_pieces"]
