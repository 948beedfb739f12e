"""Extract the main text of web pages, removing boilerplate repeated across a host."""

from quayside.llm.extraction.boilerplate import Repeats, extract_main_text

__all__ = ["Repeats", "extract_main_text"]
