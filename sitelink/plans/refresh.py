"""Daily refresh job: load workbooks and build validated compliance tables.

Each run is one atomic warehouse update, so an interrupted run changes nothing and a rerun
overwrites that day's rows. Marts are published together, and only if all nine tables
were built; after a failed run, consumers still see the last published marts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitelink.concurrency import map_concurrently
from sitelink.operators.marts import SITE_DIMENSION_SCHEMA
from sitelink.plans.build import (
    BUILT,
    FAILED,
    LAYER_OF,
    QUALITY_REPORT,
    SKIPPED,
    VIOLATIONS,
    Build,
    published_name,
)
from sitelink.plans.ingest import DayLoad, Exports, list_export_dates, write_day
from sitelink.sources.tables import create_local_df
from sitelink.sources.warehouse import Update, Warehouse

TABLE_LOG = "logs/tables"
TABLE_LOG_SCHEMA = (
    "export_date date, table_name string, outcome string, row_count bigint"
)
RUN_LOG = "logs/runs"
RUN_LOG_SCHEMA = "export_date date, outcome string"

SUCCEEDED = "succeeded"
LOAD_FAILED = "load_failed"
CHECKS_FAILED = "checks_failed"

_log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when a table fails a blocking check, which prevents publishing."""


@dataclass(frozen=True)
class Run:
    """One day's load and build. Its writes are not visible until committed."""

    warehouse: Warehouse
    update: Update
    load: DayLoad
    build: Build | None

    @classmethod
    def write(cls, exports: Exports, warehouse: Warehouse, run_date: date) -> Run:
        update = warehouse.update()
        load = write_day(exports, update, run_date)
        run = cls(
            warehouse,
            update,
            load,
            Build(load.raw, update, run_date).run() if load.succeeded else None,
        )
        logs = {TABLE_LOG: run.table_log(), RUN_LOG: run._run_log()}
        map_concurrently(
            warehouse.spark,
            lambda name: update.put(name, run_date.isoformat(), logs[name]),
            logs,
        )
        return run

    @property
    def table_outcomes(self) -> dict[str, str]:
        return {
            table: self.build.outcome(table) if self.build else SKIPPED
            for table in LAYER_OF
        }

    @property
    def outcome(self) -> str:
        if not self.load.succeeded:
            return LOAD_FAILED
        return (
            SUCCEEDED if set(self.table_outcomes.values()) == {BUILT} else CHECKS_FAILED
        )

    def commit(self) -> None:
        """Commit the run. Rerunning an earlier date never overwrites newer published marts."""
        last_published_date = (
            self.warehouse.last_date(published_name("site_compliance")) or date.min
        )
        if self.outcome == SUCCEEDED and self.load.export_date >= last_published_date:
            self.build.publish()
        self.update.commit()

    def raise_if_failed(self) -> None:
        self.load.raise_if_failed()
        if failed_tables := [
            table for table, outcome in self.table_outcomes.items() if outcome == FAILED
        ]:
            raise ChecksFailed(
                f"{', '.join(failed_tables)} failed on {self.load.export_date}; see {QUALITY_REPORT} and {VIOLATIONS}"
            )

    def table_log(self) -> DataFrame:
        row_counts = self.build.row_counts() if self.build else {}
        rows = [
            (
                self.load.export_date,
                table,
                outcome,
                row_counts[table] if outcome == BUILT else None,
            )
            for table, outcome in self.table_outcomes.items()
        ]
        return create_local_df(self.warehouse.spark, rows, TABLE_LOG_SCHEMA)

    def _run_log(self) -> DataFrame:
        return create_local_df(
            self.warehouse.spark,
            [(self.load.export_date, self.outcome)],
            RUN_LOG_SCHEMA,
        )


def refresh(files_df: DataFrame, warehouse: Warehouse, run_date: date) -> Run:
    """Run the daily job on the workbooks for ``run_date``. Failures are recorded before being raised."""
    run = Run.write(
        Exports.decode(files_df.filter(col("export_date") == run_date)),
        warehouse,
        run_date,
    )
    run.commit()
    run.raise_if_failed()
    return run


def replay(files_df: DataFrame, warehouse: Warehouse) -> list[Run]:
    """Backfill the daily job for every export date, continuing past failed runs.

    Each date depends only on its own files, so the runs are built concurrently and then
    committed in order.
    """
    exports = Exports.decode(files_df)
    runs = map_concurrently(
        warehouse.spark,
        lambda day: Run.write(exports, warehouse, day),
        list_export_dates(files_df),
    )
    for run in runs:
        run.commit()
        if run.outcome != SUCCEEDED:
            _log.warning(
                "nothing published for %s: %s", run.load.export_date, run.outcome
            )
    return runs


def read_published_sites(warehouse: Warehouse) -> DataFrame:
    """Return the published site dimension with its run's ``export_date`` prepended, or no rows if none is published."""
    table = warehouse.tables().get(published_name("site_compliance"))
    if table is None:
        return create_local_df(
            warehouse.spark, [], f"export_date date, {SITE_DIMENSION_SCHEMA}"
        )
    return warehouse.scan(table).select(lit(table.dates[-1]).alias("export_date"), "*")
