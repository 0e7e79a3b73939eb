"""Collect a job's task metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExecutionMetrics:
    """The executed physical ``plans`` and per-task memory and shuffle metrics.

    ``memory`` is the peak reported by operators; ``reserved`` also includes a file writer's internal sort.
    """

    plans: list[str]
    memory: list[int]
    reserved: list[int]
    rows_sent: list[int]
    rows_received: list[int]


def collect_execution_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "costs", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "costs").read_bytes().splitlines()
        ]
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return ExecutionMetrics(
        [
            event["physicalPlanDescription"]
            for event in events
            if "physicalPlanDescription" in event
        ],
        [task["Peak Execution Memory"] for task in tasks],
        [task["Peak On Heap Execution Memory"] for task in tasks],
        [task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks],
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks],
    )


def generate_sales_lines(spark: SparkSession, count: int) -> DataFrame:
    """Generate a single-partition DataFrame of ``count`` orders, each for one funghi pizza."""
    return spark.range(count, numPartitions=1).selectExpr(
        "id AS order_id",
        "concat('2015-01-0', id % 3 + 1) AS order_date",
        "concat('12:00:0', id % 10) AS order_time",
        "'funghi' AS pizza_name",
        "1 AS quantity",
        "10D AS price",
    )
