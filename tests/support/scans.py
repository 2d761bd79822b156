"""Helpers for inspecting Spark's scans of a path using executed query plans."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from tests.support.settings import override_spark_conf

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "99",
}


def get_scanned_columns(
    spark: SparkSession, path: str, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the read schema of each scan of ``path``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    start_time_ms = spark._jvm.System.currentTimeMillis()
    with override_spark_conf(spark, UNTRUNCATED_PLAN_CONF):
        action()
    listener_bus.waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    plans = [
        query.physicalPlanDescription()
        for query in executions
        if query.submissionTime() >= start_time_ms
    ]
    return [
        schema
        for plan in plans
        for location, schema in _parse_executed_scans(plan)
        if path in location
    ]


def get_scan_row_counts(
    spark: SparkSession, path: str, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the output row count of each scan of ``path``, in ascending order."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    start_time_ms = spark._jvm.System.currentTimeMillis()
    with override_spark_conf(spark, UNTRUNCATED_PLAN_CONF):
        action()
    listener_bus.waitUntilEmpty()
    row_counts = []
    for query in as_java(status_store.executionsList()):
        if (
            query.submissionTime() < start_time_ms
            or path not in query.physicalPlanDescription()
        ):
            continue
        metrics = {
            pair._1(): pair._2()
            for pair in as_java(
                status_store.executionMetrics(query.executionId()).toList()
            )
        }
        for node in as_java(status_store.planGraph(query.executionId()).allNodes()):
            if node.name().startswith("Scan") and path in node.desc():
                (row_count_metric,) = (
                    m
                    for m in as_java(node.metrics())
                    if m.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metrics.get(row_count_metric.accumulatorId(), "0").replace(
                            ",", ""
                        )
                    )
                )
    return sorted(row_counts)


def _parse_executed_scans(plan: str) -> list[tuple[str, str]]:
    final_plan_tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
    scans = re.findall(
        r"^(\(\d+\)) Scan (?:parquet|csv).*?Location: (.*?)$.*?ReadSchema: (.*?)$",
        plan,
        re.S | re.M,
    )
    return [
        (location, schema)
        for node_id, location, schema in scans
        if node_id in final_plan_tree
    ]
