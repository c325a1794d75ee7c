"""Tests that validate approximate queries against their error bounds and held-out labels."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sitelink.operators.linkage import exclude_exact_matches
from sitelink.queries import matching, matching_sql, staging
from sitelink.reports.profiles import profile_source
from sitelink.schemas import AUDITS, SOURCES
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import read_table
from tests.support.example import create_source_df
from tests.support.frames import collect_row_counts, run_sql


def test_source_profile_is_exact_except_for_distinct_counts(spark, data_root):
    data_dir = data_root / "sf0.1"
    profile = {
        row[:2]: row[2:]
        for row in collect_row_counts(
            staging.approx_source_profile(spark, str(data_dir))
        )
    }
    assert len(profile) == 39
    for source in SOURCES:
        raw_table = pq.read_table(
            data_dir / f"{source.raw_table}.parquet", columns=list(source.columns)
        )
        for column_name, values in raw_table.to_pydict().items():
            non_null_values = [value for value in values if value is not None]
            *exact_stats, approx_distinct_count = profile[source.raw_table, column_name]
            blank_count = sum(not value.strip(" ") for value in non_null_values)
            assert exact_stats == [
                len(values),
                values.count(None),
                blank_count,
                max(map(len, non_null_values), default=None),
            ]
            assert approx_distinct_count == pytest.approx(
                len(set(non_null_values)), rel=0.05, abs=2
            )


def test_profile_counts_blanks_as_values_and_measures_length_in_code_points(spark):
    raw_df = create_source_df(
        spark,
        AUDITS,
        [{"sitename": name} for name in ("", "  ", "\t", "𠮷𠮷𠮷", "𠮷𠮷𠮷", None)],
    )
    profile = {
        row[1]: row[2:] for row in collect_row_counts(profile_source(raw_df, AUDITS))
    }
    assert profile["sitename"] == (6, 1, 2, 3, 4)
    assert profile["sitecity"] == (6, 6, 0, None, 0)


def test_unblocked_matching_has_no_false_positives_and_high_recall(spark, data_root):
    true_matches = collect_row_counts(
        run_sql(matching_sql.ALL_UNBLOCKED_MATCHES, data_root / "sf0.01")
    )
    actual_matches = collect_row_counts(
        matching.approx_unblocked_matches(spark, str(data_root / "sf0.01"))
    )
    assert actual_matches <= true_matches
    assert len(actual_matches) >= 0.9 * len(true_matches) > 20
