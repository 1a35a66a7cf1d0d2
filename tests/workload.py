"""Collect shuffle and input metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from areajoin.plans import settings


@dataclass
class WorkloadMetrics:
    """Row counts for the largest single-stage shuffle write, total shuffle writes and total input."""

    largest_shuffle: int = 0
    all_shuffles: int = 0
    rows_read: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect metrics for the stages that run inside the block. The result is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = WorkloadMetrics()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    shuffle_write_counts = [stage.shuffleWriteRecords() for stage in stages]
    metrics.largest_shuffle, metrics.all_shuffles = max(shuffle_write_counts), sum(
        shuffle_write_counts
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session that treats every index as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.BROADCAST_BYTES, 0)
    return session


def with_low_broadcast_threshold(spark: SparkSession) -> SparkSession:
    """Return a new session that can broadcast a few narrow rows, but not a polygon's tiles."""
    session = without_broadcasts(spark)
    session.conf.set(settings.BROADCAST_BYTES, 500)
    return session
