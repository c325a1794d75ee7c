"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, monotonically_increasing_id

from sitelink.operators.relational import join_aggregate, union_all
from sitelink.operators.similarity.salting import SHARD_ROWS, skew_join
from sitelink.sources.scratch import materialize


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` that occurs more than once, with its ``occurrences``."""
    return _count_occurrences(df.filter(isnotnull(column)), column).filter(
        "occurrences > 1"
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each ``value`` not in ``accepted_values``, with its ``occurrences``. Nulls pass."""
    return _count_occurrences(df.filter(~col(column).isin(*accepted_values)), column)


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(expr(f"{column} AS value")).agg(expr("count(*) AS occurrences"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once for every listed column that is null, with that column's name in ``column_name``."""
    null_column_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in columns
    )
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return invalid_df.selectExpr(
        "*", f"explode(array({null_column_exprs})) AS column_name"
    ).filter("column_name IS NOT NULL")


def check_relationship(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent. Keys are compared first to avoid shuffling valid rows."""
    orphaned_keys = (
        child_df.select(key)
        .filter(isnotnull(key))
        .distinct()
        .join(parent_df.select(key), key, "anti")
    )
    return join_aggregate(child_df, orphaned_keys, key, "semi")


def check_chronological_order(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return rows where ``end_column`` is earlier than ``start_column``. Equal times and nulls pass."""
    return df.filter(f"{end_column} < {start_column}")


def check_no_future_dates(
    df: DataFrame, columns: Sequence[str], today: date
) -> DataFrame:
    """Return rows where any of the date columns is later than ``today``."""
    return df.filter(
        " OR ".join(f"{name} > date '{today.isoformat()}'" for name in columns)
    )


def compare_row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return a single row with ``expected_rows`` and ``actual_rows``."""
    combined_df = expected.selectExpr("true AS is_expected").union(
        actual.selectExpr("false")
    )
    return combined_df.selectExpr(
        "count_if(is_expected) AS expected_rows",
        "count_if(NOT is_expected) AS actual_rows",
    )


def check_row_counts_match(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return a single row with both counts if they differ, meaning a step dropped or duplicated rows."""
    return compare_row_counts(expected, actual).filter("expected_rows != actual_rows")


def check_duplicate_links(
    raw_sites: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return duplicate-site links whose target is missing or has a link of its own, comparing ids as raw strings.

    The site master assumes that one hop leads to the surviving site. Chains, cycles, self-links
    and dangling links all violate that. A link is reported once for each target row that has its own link.
    """
    links = materialize(
        _select_duplicate_links(raw_sites).withColumn(
            "number", monotonically_increasing_id()
        ),
        "pointers",
    )
    target_links = links.toDF("points_to", "target_also_points_to", "target_number")
    columns = "duplicate_site_id", "points_to", "target_also_points_to"
    chained_links = skew_join(links, target_links, "points_to", shard_rows).select(
        *columns
    )
    dangling_links = join_aggregate(
        links,
        raw_sites.selectExpr("siteid AS points_to").distinct(),
        "points_to",
        "anti",
    )
    return union_all([chained_links, dangling_links]).select(*columns)


def count_invalid_duplicate_links(raw_sites: DataFrame) -> DataFrame:
    """Count the ``failures`` that :func:`check_duplicate_links` would report for each invalid ``points_to`` target."""
    links = _select_duplicate_links(raw_sites).selectExpr(
        "points_to", "true AS is_pointer"
    )
    targets = raw_sites.selectExpr(
        "siteid AS points_to", "newentityreferenceid IS NOT NULL AS points_onward"
    )
    failures = expr(
        "count(is_pointer) * if(count(points_onward) = 0, 1, count_if(points_onward)) AS failures"
    )
    return (
        union_all([links, targets])
        .groupBy("points_to")
        .agg(failures)
        .filter("failures > 0")
    )


def _select_duplicate_links(raw_sites: DataFrame) -> DataFrame:
    linked_sites = raw_sites.filter("newentityreferenceid IS NOT NULL")
    return linked_sites.selectExpr(
        "siteid AS duplicate_site_id", "newentityreferenceid AS points_to"
    )
