"""Helpers for inspecting executed physical plans, including writes, through the Spark event log."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_steps(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the nodes of every plan executed inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    nodes = []
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield nodes
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in _read_event_log(folder):
        if "sparkPlanInfo" in event:
            nodes.extend(_iter_plan_nodes(event["sparkPlanInfo"]))
    assert nodes


def get_peak_write_memory(folder: Path) -> int:
    """Return the peak on-heap execution memory, in bytes, of any write task in the event log.

    This reveals the writer's internal sort, which does not appear in any plan.
    """
    tasks = [
        event["Task Metrics"]
        for event in _read_event_log(folder)
        if "Task Metrics" in event
    ]
    return max(
        task["Peak On Heap Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    )


def find_sorts_by(nodes: list[dict], *columns: str) -> list[str]:
    """Return the sorts whose leading sort key is one of `columns`."""
    return [
        node["simpleString"]
        for node in nodes
        if re.match(rf"Sort \[({'|'.join(columns)})#", node["simpleString"])
    ]


def find_pre_shuffle_aggregations(nodes: list[dict], column: str) -> list[str]:
    """Return the hash aggregations grouped by `column` that run in the scan stage, before any shuffle."""
    return [
        node["simpleString"]
        for node in nodes
        if re.match(rf"HashAggregate\(keys=\[[^\]]*\b{column}#", node["simpleString"])
        and not any(
            "Exchange" in descendant["nodeName"]
            for descendant in _iter_plan_nodes(node)
        )
    ]


def find_hash_shuffles_by(nodes: list[dict], column: str) -> list[str]:
    """Return the shuffles whose hash partitioning keys include `column`."""
    pattern = rf"Exchange hashpartitioning\(.*\b{column}#"
    return [
        node["simpleString"]
        for node in nodes
        if re.match(pattern, node["simpleString"])
    ]


def _read_event_log(folder: Path) -> Iterator[dict]:
    return map(json.loads, (folder / "events").read_bytes().splitlines())


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
