"""Capture task metrics for a block of code using a Spark event log in a temporary directory."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


class ExecutionMetrics:
    def __init__(self):
        self.events: list[dict] = []

    @property
    def tasks(self) -> list[dict]:
        return [
            event
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event
        ]

    def rows(self) -> Counter:
        """Return the total rows read from storage, shuffled and written across all tasks."""
        totals = Counter()
        for metrics in (task["Task Metrics"] for task in self.tasks):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
        return totals

    def bytes_moved(self) -> Counter:
        """Return the total bytes shuffled, spilled and written across all tasks."""
        totals = Counter()
        for metrics in (task["Task Metrics"] for task in self.tasks):
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["spilled"] += metrics["Disk Bytes Spilled"]
            totals["written"] += metrics["Output Metrics"]["Bytes Written"]
        return totals

    def shuffles_of(self, at_least: int, unit: str = "Records") -> int:
        """Count the stages with a shuffle write of ``at_least`` or more, measured in ``Records`` or ``Bytes``."""
        stage_totals = Counter()
        for task in self.tasks:
            stage_totals[task["Stage ID"]] += task["Task Metrics"][
                "Shuffle Write Metrics"
            ][f"Shuffle {unit} Written"]
        return sum(total >= at_least for total in stage_totals.values())

    def largest_share_of_a_join(self, at_least: int) -> float:
        """Measure skew as the largest single-task fraction of output among joins with ``at_least`` or more rows."""
        accumulator_ids, nodes = set(), [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes.extend(node["children"])
            if "Join" in node["nodeName"]:
                accumulator_ids |= {
                    metric["accumulatorId"]
                    for metric in node["metrics"]
                    if metric["name"] == "number of output rows"
                }
        row_counts_by_join = defaultdict(list)
        for accumulator in (
            acc
            for task in self.tasks
            for acc in task["Task Info"]["Accumulables"]
            if acc["ID"] in accumulator_ids
        ):
            row_counts_by_join[accumulator["ID"]].append(int(accumulator["Update"]))
        return max(
            max(row_counts) / sum(row_counts)
            for row_counts in row_counts_by_join.values()
            if sum(row_counts) >= at_least
        )


@contextmanager
def recorded(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    folder.mkdir(parents=True)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        metrics.events = [json.loads(line) for line in log_file]
