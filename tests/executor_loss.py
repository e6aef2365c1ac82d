"""Simulate executor loss in a local session by unregistering its shuffle output."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffles(spark, every=1):
    """Unregister all shuffle output during one out of ``every`` jobs.

    Yields a list that is populated with the retried stage IDs on exit. Each job is disrupted at
    most once, because Spark aborts a stage after several consecutive failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    seen_job_ids = set()
    retried_stage_ids = []
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                if len(seen_job_ids) % every == 0:
                    map_output_tracker.removeOutputsOnExecutor("driver")

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()
    for job in filter(None, map(status_tracker.getJobInfo, seen_job_ids)):
        stages = filter(None, map(status_tracker.getStageInfo, job.stageIds))
        retried_stage_ids.extend(
            stage.stageId for stage in stages if stage.currentAttemptId
        )
