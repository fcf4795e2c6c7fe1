"""Test helper for collecting Spark shuffle metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A full status store evicts skipped stages first. They wrote nothing, but every stage that ran must be retained.
    retained_stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    num_completed = sum(
        stage.status().toString() == "COMPLETE" for stage in retained_stages
    )
    assert num_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    record_counts += (stage.shuffleWriteRecords() for stage in retained_stages)
