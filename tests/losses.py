"""Helpers that simulate executor loss by repeatedly dropping shuffle output while a job runs."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_INITIAL_DELAY_SECONDS = 0.05

# Back off exponentially between drops so that every job eventually finishes, even on a slow machine.
_BACKOFF_FACTOR = 1.1
_MAX_ATTEMPTS = 5


def sorted_rows(df: DataFrame) -> list[str]:
    """Collect all rows as sorted ``repr`` strings for order-independent comparison."""
    return sorted(map(repr, df.collect()))


def _drop_shuffle_outputs_until(spark: SparkSession, done: threading.Event) -> None:
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    delay = _INITIAL_DELAY_SECONDS
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    while not done.wait(delay):
        map_output_tracker.removeOutputsOnExecutor(executor_id)
        delay *= _BACKOFF_FACTOR


def _has_retried_stage(spark: SparkSession, job_group: str) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId for stage in stages)


def collect_with_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[str]:
    """Run ``job`` with shuffle loss and return the ``sorted_rows`` of a run that retried at least one stage."""
    for _ in range(_MAX_ATTEMPTS):
        job_group = uuid.uuid4().hex
        done = threading.Event()
        fault_injector = threading.Thread(
            target=_drop_shuffle_outputs_until, args=(spark, done)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        fault_injector.start()
        try:
            rows = sorted_rows(job())
        finally:
            done.set()
            fault_injector.join()
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        if _has_retried_stage(spark, job_group):
            return rows
    raise AssertionError("no loss ever struck the job")
