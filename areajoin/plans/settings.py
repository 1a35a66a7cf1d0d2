"""Query planning thresholds, read from the session config. They never affect results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.areajoin.broadcastBytes"
ROWS_PER_TASK = "spark.areajoin.rowsPerTask"
BUCKETS = "spark.areajoin.buckets"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task handles before the key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def buckets(spark: SparkSession) -> int:
    """Return the bucket count for new keyed tables. Defaults to one per core, capped at 256."""
    return int(
        spark.conf.get(BUCKETS, str(min(spark.sparkContext.defaultParallelism, 256)))
    )
