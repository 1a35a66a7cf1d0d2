"""Truncate lineage by checkpointing to shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="areajoin-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and save it as a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return _reset_size_estimate(df.checkpoint())


def _reset_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it is unrealistically large.

    A checkpoint inherits Spark's size estimate, which every join multiplies. In a loop, the estimate's digit count
    grows exponentially until query planning takes longer than execution.
    """
    execution = checkpointed._jdf.queryExecution()
    spark = checkpointed.sparkSession
    if int(str(execution.analyzed().stats().sizeInBytes())) < 2**63:
        return checkpointed
    jdf = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), checkpointed._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def materialize_if_derived(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` if its plan has a join, aggregate, distinct or window. Plain scans are cheap to re-read."""
    plan = df._jdf.queryExecution().analyzed()
    tree_pattern = df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    expensive_patterns = (
        tree_pattern.JOIN(),
        tree_pattern.AGGREGATE(),
        tree_pattern.DISTINCT_LIKE(),
        tree_pattern.WINDOW(),
    )
    return materialize(df) if any(map(plan.containsPattern, expensive_patterns)) else df
