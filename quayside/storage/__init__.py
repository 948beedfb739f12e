"""Persistence on shared storage: target tables, the control table and the audit log."""
