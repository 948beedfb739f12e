"""Readers for the source types that can be configured in the control table."""
