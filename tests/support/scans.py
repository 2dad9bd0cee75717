"""Helpers for collecting a job's input and shuffle metrics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return metrics, such as ``inputRecords()``, for each executed stage."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]
