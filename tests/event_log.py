"""Helpers for capturing execution metrics from the test session's Spark event log."""

import json
import os
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from pathlib import Path
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import SparkSession

_PLAN_UPDATE_EVENT = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
)
_TIMEOUT_SECONDS = 120


@dataclass
class ExecutionMetrics:
    """Query metrics: plan nodes, failed tasks, rows written and shuffle rows read per task."""

    nodes: list[str] = field(default_factory=list)
    failed_tasks: int = 0
    rows_written: int = 0
    rows_by_stage: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def note(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self.nodes += _collect_node_names(event["sparkPlanInfo"])
        elif event["Event"] == "SparkListenerTaskEnd":
            if event["Task End Reason"]["Reason"] == "Success":
                shuffle_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                self.rows_by_stage[event["Stage ID"]].append(shuffle_rows)
                self.rows_written += event["Task Metrics"]["Output Metrics"][
                    "Records Written"
                ]
            else:
                self.failed_tasks += 1


def build_spark_config(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for writing a single uncompressed event log to ``log_dir``."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": f"SparkListenerTaskStart,{_PLAN_UPDATE_EVENT}",
        "spark.sql.ui.explainMode": "simple",
    }


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture metrics for all jobs run in the context. The yielded object is populated on exit."""
    (path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    metrics = ExecutionMetrics()
    with path.open("rb") as log:
        log.seek(0, os.SEEK_END)
        _read_synced_lines(spark, log)
        yield metrics
        for line in _read_synced_lines(spark, log):
            metrics.note(json.loads(line))


def _read_synced_lines(spark: SparkSession, log: BinaryIO) -> list[bytes]:
    """Run a marker job and read lines until it appears, as the log is written asynchronously."""
    marker = uuid4().hex
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    return list(
        takewhile(lambda line: marker.encode() not in line, _iter_complete_lines(log))
    )


def _iter_complete_lines(log: BinaryIO) -> Iterator[bytes]:
    line = b""
    deadline = time.monotonic() + _TIMEOUT_SECONDS
    while time.monotonic() < deadline:
        line += log.readline()
        if line.endswith(b"\n"):
            yield line
            line = b""
        else:
            time.sleep(0.02)
    raise TimeoutError("the event log is not being written")


def _collect_node_names(plan: dict) -> list[str]:
    return [
        plan["nodeName"],
        *(name for child in plan["children"] for name in _collect_node_names(child)),
    ]
