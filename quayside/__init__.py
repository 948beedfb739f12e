"""Ingest files, databases and APIs into bronze tables, driven by a single control table."""

from quayside.config import Mark, SourceConfig, Target
from quayside.errors import BatchFailed, LoadError
from quayside.operators.validation import validate
from quayside.plans.batch import resume_batch, run_batch
from quayside.plans.load import load, write
from quayside.plans.restore import restore_target
from quayside.plans.run import run, run_source
from quayside.sources.registry import Sources, reader
from quayside.storage.quarantine import Quarantine
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse
from quayside.streaming.loads import watch_source

__all__ = [
    "BatchFailed",
    "LoadError",
    "Mark",
    "Quarantine",
    "SourceConfig",
    "Sources",
    "Table",
    "Target",
    "Warehouse",
    "load",
    "reader",
    "restore_target",
    "resume_batch",
    "run",
    "run_batch",
    "run_source",
    "validate",
    "watch_source",
    "write",
]
