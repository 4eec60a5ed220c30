"""Helpers for measuring the shuffle volume of Spark jobs."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tests.support.datasets import settings


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action with auto-broadcast joins disabled and count its shuffle write records."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
