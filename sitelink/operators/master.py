"""Build the site master: one non-deleted, canonical site per normalized name and address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from sitelink.operators.relational import (
    first_per_group,
    join_null_safe,
    repartition_if_small,
)
from sitelink.operators.runs import RUN_MASK_COLUMN, select_best_by_run
from sitelink.operators.staging import (
    DUPLICATE_POINTER_COLUMN,
    clean_columns,
    is_readable,
    filter_canonical_sites,
    stage,
    stage_sites,
    staged_columns,
    with_parsed_cells,
)
from sitelink.schemas import SITES
from sitelink.sources.scratch import materialize

SITE_DEDUP_KEYS = ["site_name_normalized", "address_normalized"]
MASTER_COLUMNS = staged_columns(SITES)
KEPT = "kept"


def _survivor_sort_order(tie_breakers: Sequence[str]) -> list[Column | str]:
    """Order by ``updated_at`` descending, nulls first, breaking ties deterministically on the other columns."""
    other_columns = [
        name for name in MASTER_COLUMNS if name not in ("updated_at", "site_id")
    ]
    return [
        desc_nulls_first("updated_at"),
        asc_nulls_last("site_id"),
        *other_columns,
        *tie_breakers,
    ]


def filter_not_deleted(staged_sites: DataFrame) -> DataFrame:
    """Keep sites where ``is_deleted`` is false; rows with a null flag are dropped."""
    return staged_sites.filter("NOT is_deleted")


def deduplicate_sites(
    non_deleted_sites: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked row per name and address. City and country are not part of the deduplication key."""
    return first_per_group(
        non_deleted_sites, SITE_DEDUP_KEYS, _survivor_sort_order(tie_breakers)
    )


def enforce_unique_site_id(
    survivors: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Make ``site_id`` a primary key: drop rows with a null id and keep the top-ranked row per id."""
    return first_per_group(
        survivors.filter("site_id IS NOT NULL"),
        ["site_id"],
        _survivor_sort_order(tie_breakers),
    )


def site_survivors(raw_sites: DataFrame) -> DataFrame:
    """Return the deduplicated sites before id uniqueness is enforced, so checks can find null or duplicate ids."""
    return deduplicate_sites(filter_not_deleted(stage_sites(raw_sites)))


def site_master(raw_sites: DataFrame) -> DataFrame:
    return enforce_unique_site_id(site_survivors(raw_sites))


def build_site_master_by_run(raw_sites: DataFrame, n_runs: int) -> DataFrame:
    """Build the :func:`site_master` for each run from raw sites that have a run mask."""
    # The order of _survivor_sort_order, expressed as ascending sort keys.
    sort_keys = [
        expr("timestamp_ntz '1970-01-01' - updated_at"),
        isnull("site_id"),
        "site_id",
    ]
    non_deleted_sites = filter_not_deleted(
        stage(filter_canonical_sites(raw_sites), SITES, [RUN_MASK_COLUMN])
    )
    survivors = select_best_by_run(
        non_deleted_sites, SITE_DEDUP_KEYS, sort_keys, n_runs
    ).select(*MASTER_COLUMNS, RUN_MASK_COLUMN)
    return select_best_by_run(
        survivors.filter("site_id IS NOT NULL"), ["site_id"], sort_keys, n_runs
    )


class Deduplication:
    """Builds the site master and tracks the outcome of every raw row.

    Rows get a unique id and are materialized first, so only one of two identical rows can survive. Survivors
    are then selected and joined back, so a site's duplicates never all land in a single window partition.
    """

    def __init__(self, raw_sites: DataFrame):
        numbered = with_parsed_cells(repartition_if_small(raw_sites), SITES).select(
            monotonically_increasing_id().alias("row_id"),
            struct(*raw_sites.columns).alias("raw"),
            when(isnotnull(DUPLICATE_POINTER_COLUMN), "pointer")
            .when(~is_readable(SITES), "unreadable")
            .alias("fate"),
            *clean_columns(SITES),
        )
        self._rows = materialize(numbered, "numbered-sites")
        staged = self._rows.filter("fate IS NULL").select(
            *MASTER_COLUMNS, "raw.siteid", "raw.sitename", "row_id"
        )
        tie_breakers = ["siteid", "sitename", "row_id"]
        self._survivors = materialize(
            deduplicate_sites(filter_not_deleted(staged), tie_breakers), "survivors"
        )
        self._kept = enforce_unique_site_id(self._survivors, tie_breakers)

    def survivors(self) -> DataFrame:
        return self._survivors.select(*MASTER_COLUMNS)

    def master(self) -> DataFrame:
        return self._kept.select(*MASTER_COLUMNS)

    def fates(self) -> DataFrame:
        """Return every raw row, unchanged, with its outcome (``fate``) and its surviving site (``survivor_id``).

        The outcomes are 'pointer', 'unreadable', 'not_live', 'duplicate', 'id_conflict' and 'kept'.
        """
        survivor_lookup = self._survivors.join(
            self._kept.selectExpr("row_id", "true AS is_kept"), "row_id", "left"
        ).selectExpr(
            *SITE_DEDUP_KEYS,
            "row_id AS survivor_row",
            "site_id AS survivor_id",
            "is_kept",
        )
        outcome = expr(f"""
            CASE WHEN fate IS NOT NULL THEN fate
                 WHEN is_deleted IS NOT FALSE THEN 'not_live'
                 WHEN row_id != survivor_row THEN 'duplicate'
                 WHEN is_kept THEN '{KEPT}'
                 ELSE 'id_conflict' END
        """)
        survivor_id = expr(f"""
            CASE WHEN fate = 'pointer' THEN raw.{DUPLICATE_POINTER_COLUMN}
                 WHEN fate IN ('duplicate', '{KEPT}') THEN survivor_id END
        """)
        return (
            join_null_safe(self._rows, survivor_lookup, SITE_DEDUP_KEYS, "left")
            .withColumn("fate", outcome)
            .select("raw.*", "fate", survivor_id.alias("survivor_id"))
        )

    def set_aside(self) -> DataFrame:
        """Return the raw rows excluded from the master, each with its ``reason``."""
        return (
            self.fates().filter(col("fate") != KEPT).withColumnRenamed("fate", "reason")
        )
