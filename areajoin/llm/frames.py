"""DataFrame helpers that let operators handle arbitrary pass-through columns and duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from areajoin.plans.expressions import column
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def pack_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add the working columns."""
    return rows.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in working_columns.items())
    )


def unpack_input_columns(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``pack_input_columns`` and append the result columns, replacing input columns of the same name."""
    input_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def deduplicate_by_id(rows: DataFrame, id_column: str, priority: Column) -> DataFrame:
    """Keep the highest-``priority`` row for each id. Only rows with duplicate non-null ids are aggregated."""
    counts_df = rows.groupBy(id_column).count()
    duplicate_ids = measure(
        counts_df.filter((col("count") > 1) & col(id_column).isNotNull()).select(
            id_column
        )
    )
    if not duplicate_ids.count:
        return rows
    duplicates_df = size_aware_join(rows, duplicate_ids, [id_column], "left_semi")
    deduped_df = (
        duplicates_df.groupBy(id_column)
        .agg(max_by(struct("*"), priority).alias("chosen"))
        .select("chosen.*")
    )
    return size_aware_join(rows, duplicate_ids, [id_column], "left_anti").unionByName(
        deduped_df
    )


def add_position_within_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Add each row's zero-based ``position`` within its key, without shuffling all of a key's rows to one task.

    Rows are range-partitioned and numbered per partition, then offset by the key's row count in earlier partitions.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(key, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("range")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(key, "range")
        .count()
        .select(key, "range", preceding_count.alias("offset"))
    )
    local_position = (
        row_number().over(Window.partitionBy(key, "range").orderBy(*order_by)) - 1
    )
    numbered_df = partitioned_df.withColumn("position", local_position).join(
        offsets_df, [key, "range"]
    )
    return numbered_df.withColumn("position", col("offset") + col("position")).drop(
        "range", "offset"
    )
