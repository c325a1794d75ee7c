"""Tables derived on demand from a snapshot of the three raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from sitelink.concurrency import map_concurrently, run_concurrently
from sitelink.operators import linkage, marts
from sitelink.operators.linkage import (
    MASTER_SITE_FIELDS,
    DEFAULT_MATCH_THRESHOLD,
    MATCH_KEYS,
    Linker,
)
from sitelink.operators.master import site_master
from sitelink.operators.relational import union_all
from sitelink.operators.staging import stage
from sitelink.records import RECORD_KINDS, RecordKind
from sitelink.schemas import SITES, Source
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import read_raw_tables


class Snapshot:
    """The site master, records and their links, for queries that do not need a persisted build."""

    def __init__(
        self,
        raw_tables: Mapping[Source, DataFrame],
        threshold: float = DEFAULT_MATCH_THRESHOLD,
    ):
        self.raw = raw_tables
        self._threshold = threshold

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        threshold: float = DEFAULT_MATCH_THRESHOLD,
    ) -> Snapshot:
        return cls(read_raw_tables(spark, data_dir), threshold)

    @cached_property
    def linker(self) -> Linker:
        return Linker(site_master(self.raw[SITES]), self._threshold)

    def keyed_sites(self) -> DataFrame:
        """Return the ID and match keys of each master site, for queries that need no similarity search."""
        keyed_df = linkage.with_match_keys(
            site_master(self.raw[SITES]), MASTER_SITE_FIELDS
        )
        return materialize(keyed_df.select("site_id", *MATCH_KEYS), "keyed-sites")

    def staged(self, kind: RecordKind) -> DataFrame:
        return stage(self.raw[kind.source], kind.source)

    def records(self, kind: RecordKind) -> DataFrame:
        """Return the staged records of one kind with their match keys."""
        return linkage.prepare_for_linkage(self.staged(kind), kind)

    def all_records(self) -> DataFrame:
        """Union documents and audits into a common schema, including ``record_name`` and the match keys."""
        return union_all(
            marts.to_activity_schema(
                self.records(kind),
                kind,
                [f"{kind.own_place.name} AS record_name", *MATCH_KEYS],
            )
            for kind in RECORD_KINDS
        )

    def stored_records(self) -> DataFrame:
        """Materialize :meth:`all_records` for queries that search by match key and then reuse the records."""
        return self.linker.prepare(self.all_records())

    def decisions(self) -> DataFrame:
        """Return each match key with its document and audit counts, matched site (if any) and unrounded scores."""
        return self.linker.decide(linkage.count_by_match_key(self.all_records()))

    def spelling_activity(self, *kinds: RecordKind) -> DataFrame:
        """Return match decisions for the given kinds, with the report count and latest document per match key."""
        return self.linker.decide(
            marts.summarize_activity(
                {kind: self.records(kind) for kind in kinds}, MATCH_KEYS
            )
        )

    def match_tables(self, *kinds: RecordKind) -> dict[RecordKind, DataFrame]:
        return self.linker.match_tables(self._stage_once(*kinds))

    def match_table(self, kind: RecordKind) -> DataFrame:
        return self.match_tables(kind)[kind]

    def site_compliance(self, *kinds: RecordKind) -> DataFrame:
        """Build the site dimension. Records are aggregated before linkage to avoid a record-level join."""
        activity_df = self.spelling_activity(*kinds)
        return marts.build_site_dimension(self.linker.master, activity_df)

    def activity_feed(self) -> DataFrame:
        return marts.activity_feed(*self._sites_and_matches())

    def all_tables(self) -> dict[str, DataFrame]:
        """Return all nine build tables by name, without validation. Shared upstream tables are computed once."""
        sites_df, lazy_matches = self._sites_and_matches()
        materialized_dfs = map_concurrently(
            sites_df.sparkSession,
            lambda df: materialize(df, "matches"),
            lazy_matches.values(),
        )
        matches = dict(zip(lazy_matches, materialized_dfs, strict=True))
        return {
            "site_master": self.linker.master,
            **{kind.staged_table: self.staged(kind) for kind in RECORD_KINDS},
            **{kind.match_table: df for kind, df in matches.items()},
            "site_compliance": sites_df,
            **marts.build_facts_and_feed(sites_df, matches),
        }

    def _stage_once(self, *kinds: RecordKind) -> dict[RecordKind, DataFrame]:
        """Materialize the columns a match table needs, since both the similarity search and the final join read them."""

        def materialize_staged(kind: RecordKind) -> DataFrame:
            site_fields = kind.staged_place
            columns = [
                *kind.facts,
                *site_fields,
                f"{site_fields.name}_normalized",
                f"{site_fields.address}_normalized",
            ]
            return materialize(self.staged(kind).select(*columns), "staged")

        jobs = [partial(materialize_staged, kind) for kind in kinds]
        return dict(
            zip(
                kinds,
                run_concurrently(
                    self.raw[SITES].sparkSession, *jobs, self.linker.build_index
                ),
                strict=False,
            )
        )

    def _sites_and_matches(self) -> tuple[DataFrame, dict[RecordKind, DataFrame]]:
        """Build the site dimension and both match tables from a single similarity search."""
        records_by_kind = {
            kind: linkage.prepare_for_linkage(df, kind)
            for kind, df in self._stage_once(*RECORD_KINDS).items()
        }
        links_df = self.linker.links_of(
            marts.summarize_activity(records_by_kind, MATCH_KEYS)
        )
        sites_df = materialize(
            marts.build_site_dimension(self.linker.master, links_df), "sites"
        )
        return sites_df, {
            kind: linkage.join_links_to_records(df, links_df).select(
                *linkage.get_match_columns(kind)
            )
            for kind, df in records_by_kind.items()
        }
