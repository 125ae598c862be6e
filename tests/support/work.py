"""Collect Spark task metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics summed over all tasks. ``memory`` is their peak execution memory for sorts, joins and aggregations.

    ``rows_per_sender`` is the maximum, across stages, of the average shuffle records written per task.
    """

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    memory: int = 0
    rows_per_sender: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the jobs run inside the ``with`` block. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.memory += stage.peakExecutionMemory()
        metrics.rows_per_sender = max(
            metrics.rows_per_sender,
            stage.shuffleWriteRecords() / max(stage.numTasks(), 1),
        )
