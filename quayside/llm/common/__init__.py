"""Shared utilities for the LLM data operators."""
