"""Speed layer: update alerts and statuses as documents arrive. Daily batch runs correct them in the same warehouse."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from sitelink.operators.linkage import Linker
from sitelink.plans.build import stored_name
from sitelink.plans.ingest import raw_name
from sitelink.schemas import DOCUMENTS
from sitelink.sources.scratch import scratch_scope
from sitelink.sources.warehouse import TableMetadata, Warehouse
from sitelink.streaming.alerts import start_ncr_alerts
from sitelink.streaming.documents import start_site_status

POLL_SECONDS = 5

_MASTER = stored_name("site_master")
_DOCUMENTS = raw_name(DOCUMENTS)


def run_change_streams(
    changes_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Run the alert and status streams against the site master and documents stored by the daily job.

    With a trigger ``interval``, run until a stream stops or fails, relinking all documents to the new
    master after each daily run without emitting duplicate alerts. Otherwise, return once all available
    data is processed.
    """
    while True:
        upstream_snapshot = _get_upstream_tables(warehouse)
        with scratch_scope(warehouse.spark), ExitStack() as stack:
            linker = Linker(warehouse.read(_MASTER))
            alert_query = start_ncr_alerts(changes_df, linker, warehouse, interval)
            stack.callback(alert_query.stop)
            status_query = start_site_status(
                changes_df, warehouse.read(_DOCUMENTS), linker, warehouse, interval
            )
            stack.callback(status_query.stop)
            while _get_upstream_tables(warehouse) == upstream_snapshot:
                terminated = [
                    query.awaitTermination(POLL_SECONDS)
                    for query in (alert_query, status_query)
                ]
                if any(terminated) if interval else all(terminated):
                    return


def _get_upstream_tables(warehouse: Warehouse) -> list[TableMetadata | None]:
    tables = warehouse.tables()
    return [tables.get(name) for name in (_MASTER, _DOCUMENTS)]
