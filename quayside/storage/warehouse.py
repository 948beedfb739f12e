"""Warehouse layout: a root directory holding the control table, audit log and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.config import Target
from quayside.errors import ConfigError
from quayside.paths import SharedPath
from quayside.storage.audit import AuditLog
from quayside.storage.control import ControlTable
from quayside.storage.table import Table


class Warehouse:
    """Resolves tables under a root directory. It is stateless, so any process can open it."""

    def __init__(self, spark: SparkSession, root: str | SharedPath):
        self.spark = spark
        self.root = SharedPath(spark, str(root))
        self.control = ControlTable(Table(spark, str(self.root / "loader/control")))
        self.audit = AuditLog(self.root / "loader/audit")

    def bootstrap(self, control_df: DataFrame | None = None) -> None:
        """Create the control table and audit log if they do not exist. Idempotent."""
        self.control.create(control_df)
        self.audit.create()

    def table(self, target: Target) -> Table:
        """Return a handle to the target table, which may not exist yet."""
        parts = (target.catalog, target.schema, target.table)
        if any("/" in part or part in (".", "..") for part in parts):
            raise ConfigError(
                f"target {target} would lie outside its folder in the warehouse"
            )
        return Table(self.spark, str(self.root / target.path))

    def stream_progress(self, config_id: int) -> str:
        """Return the streaming checkpoint location for a source config."""
        return str(self.root / f"loader/streams/{config_id}")
