"""The command line: python -m quayside --warehouse PATH COMMAND."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.config import SourceConfig
from quayside.errors import BatchFailed, ConfigError, LoadError
from quayside.functions.columns import METADATA_COLUMNS
from quayside.functions.times import utc_now
from quayside.plans.batch import resume_batch, run_batch
from quayside.plans.parallel import DEFAULT_WORKERS
from quayside.plans.preview import describe_sources, dry_run
from quayside.plans.restore import restore_target
from quayside.plans.run import run_source
from quayside.reports import audit, control, estimates, forecasts, quality, targets
from quayside.sources.registry import READERS, Sources
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse
from quayside.streaming.loads import watch_source

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "runs": lambda w: audit.runs(w.audit.read()),
    "findings": lambda w: audit.summarise_run_findings(
        w.audit.read(), w.audit.findings.read()
    ),
    "days": lambda w: audit.summarise_daily_storage(w.audit.read()),
    "unfinished": lambda w: audit.find_unfinished_runs(w.audit.read()),
    "failed": lambda w: audit.find_failed_runs(w.audit.read()),
    "streaks": lambda w: audit.find_failure_streaks(w.audit.read()),
    "errors": lambda w: audit.group_errors_by_signature(w.audit.read()),
    "batches": lambda w: audit.summarise_batches(w.audit.read()),
    "latest-batch": lambda w: audit.get_batch_records(w.audit.read()),
    "totals": lambda w: audit.compute_daily_totals(w.audit.read()),
    "volumes": lambda w: audit.find_volume_anomalies(w.audit.read()),
    "costliest": lambda w: audit.find_costliest_loads(w.audit.read()),
    "overlaps": lambda w: audit.find_overlapping_runs(w.audit.read()),
    "durations": lambda w: estimates.estimate_duration_percentiles(w.audit.read()),
    "expected-durations": lambda w: forecasts.predict_durations(
        w.audit.read(), _get_default_cutoff()
    ),
    "risks": lambda w: forecasts.predict_failures(
        w.audit.read(), _get_default_cutoff()
    ),
    "retry": lambda w: audit.find_sources_to_retry(w.audit.read(), w.control.read()),
    "freshness": lambda w: audit.compute_source_freshness(
        w.audit.read(), w.control.read()
    ),
    "preflight": lambda w: control.preflight(w.control.read(), READERS),
    "collisions": lambda w: control.find_target_collisions(w.control.read()),
    "lineage": lambda w: control.lineage(w.control.read(), str(w.root)),
}


@dataclass(frozen=True)
class Commands:
    """One method per command. Its docstring is the help text, and rows it returns are shown."""

    options: Namespace
    warehouse: Warehouse
    sources: Sources

    def bootstrap(self) -> None:
        """Create the control table and the audit log where absent."""
        self.warehouse.bootstrap(
            self._control_rows() if self.options.control_rows else None
        )

    def configure(self) -> None:
        """Add control rows, or change them by config_id."""
        self.warehouse.control.upsert(self._control_rows())

    def run(self) -> None:
        """Load every active source, or a single one."""
        if self.options.config_id is None:
            run_batch(self.warehouse, self.sources, workers=self.options.workers)
            return
        result = run_source(self.warehouse, self.sources, self.options.config_id)
        if result.error is not None:
            raise LoadError(f"run {result.run_id} failed") from result.error

    def resume(self) -> None:
        """Run what a stopped or failed batch has not loaded yet."""
        options = self.options
        resume_batch(
            self.warehouse, self.sources, options.batch_id, workers=options.workers
        )

    def watch(self) -> None:
        """Load each file of a source once, as it lands."""
        stream = watch_source(
            self.warehouse, self.sources, self._config(), self.options.every
        )
        stream.awaitTermination()

    def describe(self) -> DataFrame:
        """Show the columns and sizes of the active sources."""
        return describe_sources(self.sources, self.warehouse.control.active())

    def dry_run(self) -> DataFrame:
        """Validate the active sources without writing."""
        return dry_run(self.sources, self.warehouse.control.active())

    def profile(self) -> DataFrame:
        """Count the nulls and distinct values in each column of a source."""
        return quality.profile_columns(
            self.sources.read(self._config()).drop(*METADATA_COLUMNS)
        )

    def drift(self) -> DataFrame:
        """Show how the columns of a source differ from those of its target."""
        config = self._config()
        target = (
            self.warehouse.table(config.target)
            .read()
            .drop(config.file_name_column or "")
        )
        source = self.sources.read(config, target.schema).drop(*METADATA_COLUMNS)
        return quality.report_schema_drift(source, target)

    def report(self) -> DataFrame:
        """Query the audit log and the control table."""
        return REPORTS[self.options.name](self.warehouse)

    def rejections(self) -> DataFrame:
        """Count what the loads of a source have quarantined, by file and reason."""
        return targets.rejections(self._table())

    def changes(self) -> DataFrame:
        """List the keys of a target that have changed since a version."""
        config = self._config()
        if not config.key:
            raise ConfigError("changes are listed by key, but no primary_key is set")
        table = self.warehouse.table(config.target)
        return targets.diff_versions(table, config.key, self.options.version)

    def read(self) -> DataFrame:
        """Show the rows of a table."""
        return self._table().read(self.options.version)

    def history(self) -> None:
        """List the versions of a table."""
        for version in self._table().history():
            print(version.number, version.committed_at, version.operation, sep="\t")

    def restore(self) -> None:
        """Return a table to an earlier version; a target takes its marks with it."""
        if self.options.config_id is None:
            self.warehouse.control.table.restore(self.options.version)
        else:
            restore_target(self.warehouse, self._config().target, self.options.version)

    def compact(self) -> None:
        """Rewrite the small files of a table as evenly sized ones."""
        self._table().compact()

    def fold_audit(self) -> None:
        """Fold the small files of the audit log's closed days together."""
        log.info("folded %d days", len(self.warehouse.audit.fold()))

    def unused(self) -> None:
        """List the folders that the latest versions of a table do not need."""
        for folder in self._table().unused_folders(self.options.keep):
            print(folder)

    def _config(self) -> SourceConfig:
        return self.warehouse.control.get(self.options.config_id)

    def _table(self) -> Table:
        if self.options.config_id is None:
            return self.warehouse.control.table
        return self.warehouse.table(self._config().target)

    def _control_rows(self) -> DataFrame:
        path = self.options.control_rows
        reader = self.warehouse.spark.read
        if path.endswith(".csv"):
            return reader.csv(path, header=True, multiLine=True, mode="FAILFAST")
        if path.endswith(".json"):
            return reader.json(
                path, multiLine=True, primitivesAsString=True, mode="FAILFAST"
            )
        return reader.parquet(path)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit code is 1 if it, or any run of its batch, failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName("quayside").getOrCreate()
    warehouse = Warehouse(spark, options.warehouse)
    sources = Sources(spark, options.landing)
    try:
        rows = options.command(Commands(options, warehouse, sources))
    except (BatchFailed, LoadError, LookupError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if rows is not None and options.output:
        rows.write.parquet(options.output)
    elif rows is not None:
        rows.show(options.show, truncate=80)
    return 0


def _get_default_cutoff() -> datetime:
    return utc_now() - timedelta(days=7)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside", description="Load sources into bronze tables."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of all stored tables"
    )
    parser.add_argument(
        "--landing", help="folder that relative source paths start from"
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(method: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        command.set_defaults(command=method)
        return command

    rows, source, table, batch = (ArgumentParser(add_help=False) for _ in range(4))
    rows.add_argument("--output", help="write all rows to this new Parquet folder")
    rows.add_argument("--show", type=int, default=50, help="rows to print otherwise")
    source.add_argument(
        "--config-id", type=int, required=True, help="the source's control row"
    )
    table.add_argument(
        "--config-id", type=int, help="this row's target, not the control table"
    )
    batch.add_argument(
        "--workers", type=int, default=DEFAULT_WORKERS, help="loads that may overlap"
    )

    file_help = "control rows as .json, .csv or Parquet"
    add(Commands.bootstrap).add_argument("control_rows", nargs="?", help=file_help)
    add(Commands.configure).add_argument("control_rows", help=file_help)

    add(Commands.run, batch).add_argument(
        "--config-id", type=int, help="only this, active or not"
    )
    add(Commands.resume, batch).add_argument("batch_id")
    add(Commands.watch, source).add_argument(
        "--every", help="such as '1 minute'; else just once"
    )

    add(Commands.describe, rows)
    add(Commands.dry_run, rows)
    add(Commands.profile, source, rows)
    add(Commands.drift, source, rows)
    add(Commands.report, rows).add_argument("name", choices=REPORTS)
    add(Commands.rejections, source, rows)
    add(Commands.changes, source, rows).add_argument("version", type=int)

    add(Commands.read, table, rows).add_argument("--version", type=int)
    add(Commands.history, table)
    add(Commands.restore, table).add_argument("version", type=int)
    add(Commands.compact, table)
    add(Commands.fold_audit)
    add(Commands.unused, table).add_argument(
        "--keep", type=int, default=7, help="versions to keep"
    )
    return parser
