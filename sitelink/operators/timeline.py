"""Validity intervals and as-of joins.

The window functions here expect one row per key and day. Callers aggregate to that grain first,
so the size of a window partition is bounded by the number of days, however many records its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from sitelink.operators.relational import union_all


def build_validity_intervals(
    daily_df: DataFrame,
    key: str,
    date_col: str,
    state_cols: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Collapse a key's consecutive rows with the same state into one row with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the first day of the next interval, or null for the last interval. ``totals`` are summed.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state_changed = ~struct(*state_cols).eqNullSafe(
        lag(struct(*state_cols)).over(window)
    )
    intervals = (
        daily_df.withColumn("_turns", state_changed)
        .withColumn(
            "valid_from", F.max(when(col("_turns"), col(date_col))).over(window)
        )
        .groupBy(key, "valid_from", *state_cols)
        .agg(count("*"), *(F.sum(name).alias(name) for name in totals))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return intervals.select(
        key, "valid_from", valid_to.alias("valid_to"), *state_cols, *totals
    )


def with_adjacent_events(
    df: DataFrame, events: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each row to its key's last ``event`` on or before the row's date, and to the first one after it.

    ``events`` must have one row per key and day. The two events are added as ``previous`` and ``next``.
    """
    timeline = union_all([events, df.select(key, date_col).distinct()])
    is_lookup_row = isnull("event")

    def forward_fill_event(*sort_cols):
        window = (
            Window.partitionBy(key)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return last("event", ignorenulls=True).over(window)

    adjacent_events = timeline.withColumns(
        {
            "previous": forward_fill_event(date_col, is_lookup_row),
            "next": forward_fill_event(desc(date_col), is_lookup_row.desc()),
        }
    )
    return df.join(adjacent_events.filter(is_lookup_row).drop("event"), [key, date_col])
