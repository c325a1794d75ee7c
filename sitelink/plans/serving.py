"""Serving layer for the backend's three queries, reading only from the published marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sitelink.functions.compliance import NON_COMPLIANT
from sitelink.operators import marts
from sitelink.plans.build import published_name
from sitelink.sources.warehouse import TableNotFoundError, Warehouse

QUESTIONS = ("non_compliant_sites", "coverage_gaps", "search_activity")

_ACTIVITY_SCHEMA = """
    source string, reference_id string, activity_detail string, activity_date date,
    match_method string, name_score double, address_score double, sort_position bigint
"""
RESPONSE_SCHEMA = f"question string, export_date date, {marts.SITE_DIMENSION_SCHEMA}, {_ACTIVITY_SCHEMA}"


class NoPublishedRun(TableNotFoundError):
    """Raised when there is no published run with a complete set of marts."""


@dataclass(frozen=True)
class PublishedRun:
    """A snapshot of one run's marts. Queries stay pinned to that run, even if another is published later."""

    export_date: date
    sites: DataFrame
    feed: DataFrame

    @classmethod
    def last(cls, warehouse: Warehouse) -> PublishedRun:
        """Return the latest published run, or raise :class:`NoPublishedRun`."""
        tables = warehouse.tables()
        sites_table, feed_table = (
            tables.get(published_name(mart))
            for mart in ("site_compliance", "activity_feed")
        )
        if (
            sites_table is None
            or feed_table is None
            or sites_table.dates != feed_table.dates
        ):
            raise NoPublishedRun(
                f"no complete run has been published under {warehouse.folder.path}"
            )
        return cls(
            sites_table.dates[-1],
            warehouse.scan(sites_table),
            warehouse.scan(feed_table),
        )

    def answer(self, query_name: str, pattern: str = "%") -> DataFrame:
        """Return the mart rows selected by the named query, with their site attributes, in ``RESPONSE_SCHEMA``.

        Only ``search_activity`` uses the LIKE pattern and populates the activity columns (``source`` onward).
        """
        activity_schema = StructType.fromDDL(_ACTIVITY_SCHEMA)
        null_activity_columns = {
            field.name: lit(None).cast(field.dataType) for field in activity_schema
        }
        match query_name:
            case "non_compliant_sites":
                result_df = self.sites.filter(
                    col("compliance_status") == NON_COMPLIANT
                ).withColumns(null_activity_columns)
            case "coverage_gaps":
                result_df = marts.coverage_gaps(self.sites).withColumns(
                    null_activity_columns
                )
            case "search_activity":
                timeline_df = marts.build_activity_timeline(
                    marts.search_activity(self.feed, pattern)
                )
                sites_df = marts.search_activity(self.sites, pattern)
                result_df = timeline_df.select("site_id", *activity_schema.names).join(
                    sites_df, "site_id"
                )
            case _:
                raise ValueError(f"{query_name!r} is not one of {', '.join(QUESTIONS)}")
        metadata_columns = lit(query_name).alias("question"), lit(
            self.export_date
        ).alias("export_date")
        return result_df.select(
            *metadata_columns, *self.sites.columns, *activity_schema.names
        )
