"""Collect Spark stage metrics for the jobs run inside a ``with`` block."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield shuffle metrics for this thread's jobs, populated when the block exits.

    ``shuffled`` is the total number of shuffle records written. ``tasks`` is the largest
    completed task count of any stage that reads shuffle data.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker, stage_ids = sc.statusTracker(), set()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        # In long sessions Spark evicts skipped stages first. All completed stages must be retained.
        retained_stage_ids = list(
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        assert (
            len(retained_stage_ids)
            >= jvm_sc.statusStore().job(job_id).numCompletedStages()
        )
        stage_ids.update(retained_stage_ids)
    for stage_id in stage_ids:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteRecords()
        if stage.shuffleReadRecords():
            metrics["tasks"] = max(metrics["tasks"], stage.numCompleteTasks())
