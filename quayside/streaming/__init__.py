"""Restartable Structured Streaming loads and monitors."""
