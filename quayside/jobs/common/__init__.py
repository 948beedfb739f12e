"""Shared job helpers for input tables, landing folders, warehouses and DuckDB subqueries."""
