"""Track the lag from document issue to arrival, aggregated over six-hour arrival windows.

Rows can be arbitrarily late and must still be counted exactly once, so no watermark could safely
evict state. Processed IDs are kept in a table for deduplication instead of in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_date, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from sitelink.functions.compliance import is_ncr
from sitelink.operators.staging import stage
from sitelink.operators.versions import DELIVERY
from sitelink.plans.appending import append_unseen
from sitelink.schemas import DOCUMENTS
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming.batches import start_stream

LAGS_TABLE = "monitoring/change_lags"
LAGS_SCHEMA = "change_id bigint, window_start timestamp, is_ncr boolean, lag_days int"
WINDOWS_TABLE = "monitoring/change_promptness"
WINDOWS_SCHEMA = """
    window_start timestamp, is_ncr boolean, change_count bigint, late_count bigint,
    dated_count bigint, total_lag_days bigint, max_lag_days int
"""

WINDOW_DURATION = "6 hours"
# A document is late if it arrives more than this many days after its issue date.
LATE_THRESHOLD_DAYS = 1


def change_lags(changes_df: DataFrame) -> DataFrame:
    """Return each parseable change with its window and the days from its issue date to its UTC arrival date."""
    arrival_day = floor(unix_seconds("_loaded_at") / 86400)
    return stage(changes_df, DOCUMENTS, DELIVERY).select(
        "change_id",
        window("_loaded_at", WINDOW_DURATION).start.alias("window_start"),
        is_ncr().alias("is_ncr"),
        (arrival_day - unix_date("issue_date")).cast("int").alias("lag_days"),
    )


def update_window_totals(windows_df: DataFrame, lags_df: DataFrame) -> DataFrame:
    """Merge new changes into the existing per-window aggregates."""
    sum_inputs = {
        "change_count": "1",
        "late_count": f"if(lag_days > {LATE_THRESHOLD_DAYS}, 1, 0)",
        "dated_count": "nvl2(lag_days, 1, 0)",
        "total_lag_days": "lag_days",
    }
    metric_exprs = [f"{expr} AS {name}" for name, expr in sum_inputs.items()]
    return (
        windows_df.unionByName(
            lags_df.selectExpr(
                "window_start", "is_ncr", *metric_exprs, "lag_days AS max_lag_days"
            )
        )
        .groupBy("window_start", "is_ncr")
        .agg(
            *(F.sum(name).alias(name) for name in sum_inputs),
            F.max("max_lag_days").alias("max_lag_days"),
        )
    )


def start_promptness_stream(
    changes_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates changes and adds them to the stored window aggregates."""

    def process_batch(batch_df: DataFrame) -> None:
        windows_df = warehouse.read(WINDOWS_TABLE, if_missing=WINDOWS_SCHEMA)
        with warehouse.update() as update:
            new_lags_df = append_unseen(
                update, LAGS_TABLE, batch_df.distinct(), ["change_id"]
            )
            update.replace(WINDOWS_TABLE, update_window_totals(windows_df, new_lags_df))

    return start_stream(
        change_lags(changes_df), warehouse, "change_promptness", process_batch, interval
    )


def read_promptness(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(WINDOWS_TABLE, if_missing=WINDOWS_SCHEMA).selectExpr(
        "window_start",
        "is_ncr",
        "change_count",
        "late_count",
        "try_divide(total_lag_days, dated_count) AS mean_lag_days",
        "max_lag_days",
    )
