"""Orchestration of single loads, audited runs, batches of runs and backlogs."""
