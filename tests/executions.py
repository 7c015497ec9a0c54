"""Context managers that capture query plans and execution metrics from Spark's status stores."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wayfold.session import session_settings


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _executions_after(spark: SparkSession, last_id: int) -> Iterator:
    """Yield SQL executions with an ID greater than ``last_id``, newest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_id
    ):
        yield execution


def _last_execution_id(spark: SparkSession) -> int:
    return next(
        (execution.executionId() for execution in _executions_after(spark, -1)), -1
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with this thread's final physical plans, including checkpoints and writes."""
    plans = []
    last_id = _last_execution_id(spark)
    description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(description)
    with session_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield plans
    spark.sparkContext.setJobDescription(None)
    executions = (
        execution
        for execution in _executions_after(spark, last_id)
        if execution.description() == description
    )
    plans += [
        execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        for execution in executions
    ]


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the output row count of each Parquet scan."""
    row_counts = []
    last_id = _last_execution_id(spark)
    yield row_counts
    store = spark._jsparkSession.sharedState().statusStore()
    for execution in _executions_after(spark, last_id):
        values = {
            pair._1(): pair._2()
            for pair in _seq_to_list(
                store.executionMetrics(execution.executionId()).toSeq()
            )
        }
        scans = (
            node
            for node in _seq_to_list(
                store.planGraph(execution.executionId()).allNodes()
            )
            if "parquet" in node.name()
        )
        metrics = (
            metric
            for scan in scans
            for metric in _seq_to_list(scan.metrics())
            if metric.name() == "number of output rows"
        )
        row_counts += [
            int(values.get(metric.accumulatorId(), "0").replace(",", ""))
            for metric in metrics
        ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of records written by each shuffle."""
    row_counts = []
    last_id = _last_execution_id(spark)
    yield row_counts
    store = spark._jsparkSession.sharedState().statusStore()
    for execution in _executions_after(spark, last_id):
        values = {
            pair._1(): pair._2()
            for pair in _seq_to_list(
                store.executionMetrics(execution.executionId()).toSeq()
            )
        }
        shuffles = (
            node
            for node in _seq_to_list(
                store.planGraph(execution.executionId()).allNodes()
            )
            if node.name() == "Exchange"
        )
        metrics = (
            metric
            for node in shuffles
            for metric in _seq_to_list(node.metrics())
            if metric.name() == "shuffle records written"
        )
        row_counts += [
            int(values.get(metric.accumulatorId(), "0").replace(",", ""))
            for metric in metrics
        ]


@contextmanager
def rows_per_task(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of shuffle records read by each task in this thread's jobs."""
    row_counts = []
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    yield row_counts
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    store = sc._jsc.sc().statusStore()
    for job_id in sc._jsc.sc().statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            task_metrics = (
                task.taskMetrics()
                for task in _seq_to_list(store.taskList(stage_id, 0, 10_000))
            )
            row_counts += [
                metrics.get().shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
                if metrics.isDefined()
            ]
