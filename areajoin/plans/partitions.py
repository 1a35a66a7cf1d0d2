"""Repartitioning helpers that keep all cores busy in compute-heavy stages with small inputs."""

from pyspark.sql import Column, DataFrame, SparkSession

from areajoin.plans import settings

# Approximate minimum size of a Spark file split, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20
# Spark's default size estimate for sources without statistics, such as JDBC tables.
_UNKNOWN_SIZE = 2**63 - 1


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the estimated size of the plan's first leaf relation, or 0 if unknown. Does not trigger a job."""
    size_bytes = int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    return 0 if size_bytes == _UNKNOWN_SIZE else size_bytes


def target_partition_count(spark: SparkSession, count: int) -> int:
    """Return the partition count for ``count`` rows: one per core, or more based on the rows-per-task setting."""
    return max(default_parallelism(spark), count // settings.rows_per_task(spark))


def repartition_by_key(df: DataFrame, *keys: str, count: int = 0) -> DataFrame:
    """Hash-partition by key across all cores. AQE coalesces by byte size and would leave a single task.

    For inputs that scale with data volume, pass the row ``count`` to allow more partitions than cores.
    """
    return df.repartition(target_partition_count(df.sparkSession, count), *keys)


def repartition_if_large(df: DataFrame, *keys: str, count: int) -> DataFrame:
    """Repartition by key only if ``count`` rows need more than one partition per core."""
    spark = df.sparkSession
    return (
        repartition_by_key(df, *keys, count=count)
        if target_partition_count(spark, count) > default_parallelism(spark)
        else df
    )


def repartition_by_range(df: DataFrame, *keys: Column | str, count: int) -> DataFrame:
    """Range-partition by the keys, so each task gets few values of the leading key and skewed values are split."""
    return df.repartitionByRange(target_partition_count(df.sparkSession, count), *keys)


def ensure_parallelism(
    df: DataFrame, *keys: str, least_bytes: int = _MIN_SPLIT_BYTES // 8
) -> DataFrame:
    """Repartition if the source table has too few input splits to use all cores.

    Skips large tables, which have enough splits, and tables below ``least_bytes``, which are not worth a shuffle.
    """
    needs_repartition = (
        least_bytes
        <= estimate_input_bytes(df)
        <= _MIN_SPLIT_BYTES * default_parallelism(df.sparkSession) / 2
    )
    return repartition_by_key(df, *keys) if needs_repartition else df
