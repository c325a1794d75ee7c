"""Build nine tables in three layers, validating each before it is used downstream."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sitelink.concurrency import map_concurrently, run_concurrently
from sitelink.operators import marts
from sitelink.operators.linkage import Linker
from sitelink.operators.master import Deduplication
from sitelink.operators.staging import find_rejected_rows, stage
from sitelink.plans.quality import (
    ValidationResult,
    union_violations,
    inspect_tables,
    build_quality_report,
)
from sitelink.records import RECORD_KINDS, RecordKind
from sitelink.schemas import SITES, Source
from sitelink.sources.tables import create_local_df
from sitelink.sources.warehouse import Update, Warehouse

LAYERS = {
    "staging": ("site_master", "stage_audits", "stage_documents"),
    "intermediate": ("match_audits", "match_documents"),
    "marts": ("site_compliance", "site_documents", "site_audits", "activity_feed"),
}
LAYER_OF = {table: layer for layer, tables in LAYERS.items() for table in tables}

# Upstream dependencies that must pass their checks before a table can be released.
NEEDS = {
    "match_audits": ("site_master", "stage_audits"),
    "match_documents": ("site_master", "stage_documents"),
    "site_compliance": ("match_audits", "match_documents"),
    "site_documents": ("site_compliance",),
    "site_audits": ("site_compliance",),
    "activity_feed": ("site_compliance",),
}

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

QUALITY_REPORT = "quality/report"
VIOLATIONS = "quality/violations"


def stored_name(table: str) -> str:
    return f"{LAYER_OF[table]}/{table}"


def published_name(mart: str) -> str:
    """Return the name that consumers read a mart from. Only versions that passed their checks are published."""
    return f"published/{mart}"


def write_master(raw_sites: DataFrame, update: Update) -> dict[str, DataFrame]:
    """Write the site master and its rejected rows, and return ``site_master`` and ``site_survivors``."""
    dedup = Deduplication(raw_sites)
    name = stored_name("site_master")
    stored = update.replace_all(
        {name: dedup.master(), "rejects/site_master": dedup.set_aside()}
    )
    return {"site_master": stored[name], "site_survivors": dedup.survivors()}


def write_staged(raw_df: DataFrame, kind: RecordKind, update: Update) -> DataFrame:
    """Write the staged and rejected rows for one record kind, and return the staged rows."""
    name = stored_name(kind.staged_table)
    tables = {
        name: stage(raw_df, kind.source),
        f"rejects/{kind.staged_table}": find_rejected_rows(raw_df, kind.source),
    }
    return update.replace_all(tables)[name]


class Build:
    """A single build of the nine tables, within an update that the caller commits.

    A table that fails a check is quarantined under ``withheld/`` and its downstream tables are
    skipped, so the layers keep their last valid contents. With ``keep_going``, all nine are
    written to their layers regardless of failures, for inspection.
    """

    def __init__(
        self,
        raw_tables: Mapping[Source, DataFrame],
        update: Update,
        run_date: date,
        keep_going: bool = False,
    ):
        self.tables = {source.raw_table: df for source, df in raw_tables.items()}
        self._spark = raw_tables[SITES].sparkSession
        self._update = update
        self._today = run_date
        self._keep_going = keep_going
        self._inspections: dict[str, ValidationResult] = {}

    def run(self) -> Build:
        self._stage()
        self._match()
        self._build_marts()
        if not self._keep_going:
            for table in LAYER_OF:
                if self.outcome(table) == FAILED:
                    self._update.divert(stored_name(table), f"withheld/{table}")
        self._record_checks()
        return self

    def failed_checks(self, table: str) -> int:
        """Count the table's blocking check failures, excluding those of upstream tables."""
        validation = self._inspect().get(table)
        return (
            sum(result.blocking for result in validation.results) if validation else 0
        )

    def is_released(self, table: str) -> bool:
        """Return whether the table and all its upstream dependencies passed their checks."""
        return (
            table in self.tables
            and not self.failed_checks(table)
            and self._has_sound_inputs(table)
        )

    def outcome(self, table: str) -> str:
        if table not in self.tables:
            return SKIPPED
        return FAILED if self.failed_checks(table) else BUILT

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table that was not skipped."""
        names = [table for table in LAYER_OF if table in self.tables]
        return dict(
            zip(
                names,
                map_concurrently(
                    self._spark, lambda table: self.tables[table].count(), names
                ),
                strict=True,
            )
        )

    def publish(self) -> None:
        """Copy the released marts to their published locations."""
        for mart in filter(self.is_released, LAYERS["marts"]):
            self._update.copy(stored_name(mart), published_name(mart))

    def _stage(self) -> None:
        def stage_records(kind: RecordKind) -> dict[str, DataFrame]:
            return {
                kind.staged_table: write_staged(
                    self.tables[kind.source.raw_table], kind, self._update
                )
            }

        jobs = [partial(write_master, self.tables[SITES.raw_table], self._update)]
        for written in run_concurrently(
            self._spark, *jobs, *(partial(stage_records, kind) for kind in RECORD_KINDS)
        ):
            self.tables |= written

    def _match(self) -> None:
        staged = {
            kind: self.tables[kind.staged_table]
            for kind in RECORD_KINDS
            if self._may_build(kind.match_table)
        }
        if staged:
            matches = Linker(self.tables["site_master"]).match_tables(staged)
            self._store({kind.match_table: df for kind, df in matches.items()})

    def _build_marts(self) -> None:
        if not self._may_build("site_compliance"):
            return
        matches = {kind: self.tables[kind.match_table] for kind in RECORD_KINDS}
        self._store(
            {
                "site_compliance": marts.site_compliance(
                    self.tables["site_master"], matches
                )
            }
        )
        downstream_marts = marts.build_facts_and_feed(
            self.tables["site_compliance"], matches
        )
        self._store(
            {
                table: df
                for table, df in downstream_marts.items()
                if self._may_build(table)
            }
        )

    def _record_checks(self) -> None:
        """Write the quality report and violating rows for the run date. A rerun for that date overwrites them."""
        validations = self._inspect().values()
        quality_tables = {
            QUALITY_REPORT: build_quality_report(self._spark, validations),
            VIOLATIONS: union_violations(self._spark, validations),
        }
        outputs = {
            name: df.withColumn("run_date", lit(self._today))
            for name, df in quality_tables.items()
        }
        map_concurrently(
            self._spark,
            lambda name: self._update.put(name, self._today.isoformat(), outputs[name]),
            outputs,
        )

    def _store(self, tables: Mapping[str, DataFrame]) -> None:
        by_stored_name = {stored_name(table): df for table, df in tables.items()}
        stored = self._update.replace_all(by_stored_name, label=self._today.isoformat())
        self.tables |= {table: stored[stored_name(table)] for table in tables}

    def _may_build(self, table: str) -> bool:
        return self._keep_going or self._has_sound_inputs(table)

    def _has_sound_inputs(self, table: str) -> bool:
        return all(self.is_released(dependency) for dependency in NEEDS.get(table, ()))

    def _inspect(self) -> dict[str, ValidationResult]:
        """Validate the tables written since the last call, and return the results for all tables."""
        unchecked = [table for table in self.tables if table not in self._inspections]
        self._inspections |= inspect_tables(
            self._spark, unchecked, self.tables, self._today
        )
        return self._inspections


def build_all_tables(
    raw_tables: Mapping[Source, DataFrame], warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Write all nine tables, publish the marts that pass validation, and return a summary row per table."""
    with warehouse.update() as update:
        build = Build(raw_tables, update, run_date, keep_going=True).run()
        build.publish()
    return create_local_df(
        warehouse.spark,
        (
            (
                table,
                LAYER_OF[table],
                row_count,
                build.failed_checks(table),
                build.is_released(table),
            )
            for table, row_count in build.row_counts().items()
        ),
        "table_name string, layer string, row_count bigint, failed_checks bigint, released boolean",
    )
