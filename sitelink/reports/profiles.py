"""Source data profiling to identify candidate keys and validate assumptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnotnull, lit

from sitelink.functions.compliance import DOCUMENT_TYPES
from sitelink.functions.text import normalize_text
from sitelink.operators.relational import repartition_if_small, union_all
from sitelink.operators.staging import FIELDS
from sitelink.schemas import Source

# The staged document fields that the register may leave empty.
OPTIONAL_FIELDS = (
    "mia_number",
    "site_nca_reference",
    "duns_number",
    "postcode",
    "address_2",
    "address_3",
    "address_4",
    "oms_org_id",
    "oms_location_id",
    "last_updated_date",
)

# A HyperLogLog sketch with 2**14 buckets estimates a distinct count with a standard error below 1%.
SKETCH_BITS = 14


def profile_match_keys(raw_tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Return each distinct raw name and address with its normalized match key and occurrence count."""

    def extract_key_values(source: Source) -> DataFrame:
        key_columns = [
            field.raw_name for field in FIELDS[source] if field.clean is normalize_text
        ]
        return raw_tables[source].select(explode(array(*key_columns)).alias("raw_text"))

    value_counts = (
        union_all(map(extract_key_values, raw_tables))
        .dropna()
        .groupBy("raw_text")
        .agg(count("*").alias("occurrences"))
    )
    return value_counts.select(
        "raw_text", normalize_text("raw_text").alias("normalized_text"), "occurrences"
    )


def _build_column_metrics_expr(metrics_template: str, columns: Sequence[str]) -> str:
    """Build a single-pass aggregate with one metrics struct per column. ``{0}`` is the column name placeholder."""
    structs = ", ".join(
        f"struct('{name}' AS column_name, {metrics_template.format(name)})"
        for name in columns
    )
    return f"array({structs})"


def profile_source(raw_df: DataFrame, source: Source) -> DataFrame:
    """Profile each business column with exact null and blank counts and an approximate distinct count."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    metrics_template = f"""
        count(*) AS row_count,
        count_if({{0}} IS NULL) AS null_count,
        count_if(trim({{0}}) = '') AS blank_count,
        max(length({{0}})) AS max_length,
        hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS})) AS approx_distinct
    """
    metrics = repartition_if_small(raw_df).selectExpr(
        f"{_build_column_metrics_expr(metrics_template, source.columns)} AS columns"
    )
    return metrics.selectExpr(f"'{source.raw_table}' AS table_name", "inline(columns)")


def document_field_profile(documents: DataFrame) -> DataFrame:
    """Compute the fill rate of each optional field for certificates and non-compliance reports."""
    metrics_template = "count(*) AS document_count, count({0}) AS filled_count, count({0}) / count(*) AS filled_share"
    return (
        documents.filter(col("document_type").isin(*DOCUMENT_TYPES))
        .groupBy("document_type")
        .agg(
            expr(_build_column_metrics_expr(metrics_template, OPTIONAL_FIELDS)).alias(
                "columns"
            )
        )
        .selectExpr("document_type", "inline(columns)")
    )


def find_hierarchy_conflicts(documents: DataFrame) -> DataFrame:
    """Find organisations with multiple site names and locations that belong to multiple organisations."""

    def find_conflicts(
        rule_name: str, id_column: str, dependent_column: str
    ) -> DataFrame:
        return (
            documents.filter(isnotnull(id_column))
            .groupBy(
                lit(rule_name).alias("rule_name"),
                col(id_column).alias("oms_id"),
                dependent_column,
            )
            .count()
            .groupBy("rule_name", "oms_id")
            .agg(
                count(dependent_column).alias("distinct_values"),
                F.min(dependent_column).alias("lowest_value"),
                F.max(dependent_column).alias("highest_value"),
                F.sum("count").alias("document_count"),
            )
            .filter("distinct_values > 1")
        )

    return find_conflicts("one_name_per_organisation", "oms_org_id", "site_name").union(
        find_conflicts("one_organisation_per_location", "oms_location_id", "oms_org_id")
    )
