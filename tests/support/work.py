"""Helpers for capturing Spark physical plans and job metrics."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.support.compare import final_plan


@contextmanager
def written_plans():
    """Capture the physical plan of each `parquet` or `saveAsTable` write inside the block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(final_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


@dataclass
class JobMetrics:
    """Input and shuffle write totals for a set of jobs, and the max shuffle read rows per task."""

    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    largest_task: int = 0


@contextmanager
def measured_work(spark):
    """Yield `JobMetrics` for the jobs this thread runs inside the block, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.shuffleReadRecords() > metrics.largest_task:
            tasks = jvm_sc.statusStore().taskList(
                stage_id, stage.attemptId(), stage.numTasks()
            )
            shuffle_reads = (
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics()
                for i in range(tasks.size())
            )
            metrics.largest_task = max(
                metrics.largest_task, *(read.recordsRead() for read in shuffle_reads)
            )
