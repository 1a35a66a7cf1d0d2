"""Per-group selections and statistics that never collect a whole group in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)

from areajoin.plans import settings
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import repartition_by_key

# Maximum rank error of percentile_approx, as a fraction of the group size.
_RANK_ERROR = 1e-4


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filters push down to the Parquet scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def union_tables(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables with the same columns, prepending each row's source table name as ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_col), "*") for name, df in tables.items()),
    )


def sum_per_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns of several DataFrames per key, treating a missing column or key as 0.

    This is a full outer join of aggregates in a single shuffle. An input with only key columns just adds its keys.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*totals)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    subsets: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, nulls first, with partial aggregation before the shuffle.

    If ``subsets`` conditions are given, return each key's first matching row, if any, for each condition. Unlike an
    extra grouping key, they leave the result partitioned by ``keys`` alone.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sortable_row = struct(
        struct(*order_by).alias("order"), struct(*value_cols).alias("row")
    )
    first_per_subset = [F.min(when(subset, sortable_row)) for subset in subsets]
    first_row = (
        explode(array_compact(array(*first_per_subset)))
        if subsets
        else F.min(sortable_row)
    )
    return (
        df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.row.*")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``rank_col``. Spark also limits rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Large counts are split across several tasks."""
    chunk_size = settings.rows_per_task(df.sparkSession)
    count = col(count_col)
    large_df = df.filter(count > chunk_size).withColumn(
        "_made", explode(sequence(lit(0), count - 1, lit(chunk_size)))
    )
    chunks = (
        repartition_by_key(large_df, "_made")
        .withColumn(count_col, least(count - col("_made"), lit(chunk_size)))
        .drop("_made")
    )
    chunks = df.filter(count.between(1, chunk_size)).union(chunks)
    return chunks.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and exact ``median`` of a double column per key. Keys and values must not be null."""
    middle = middle_values(df, keys, col(value_col), col(value_col))
    return middle.select(
        *keys, "count", ((col("lower") + col("upper")) / 2).alias("median")
    )


def middle_values(
    df: DataFrame, keys: Sequence[str], value: Column, estimate: Column
) -> DataFrame:
    """Return the ``count`` and the ``lower`` and ``upper`` median per key, for values of any orderable type.

    ``estimate`` is a double that is non-decreasing in ``value``. The first pass bounds its median with a quantile
    sketch. The second keeps individual values only within the bounds and aggregates those below and above into one
    row each, so only a small fraction of a group is ever sorted.
    """
    df = materialize(
        df.select(*keys, value.alias("_value"), estimate.alias("_estimate"))
    )
    value, estimate, bounds, side = map(
        col, ("_value", "_estimate", "_bracket", "_side")
    )
    quantiles = [0.5 - 2 * _RANK_ERROR, 0.5 + 2 * _RANK_ERROR]
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(estimate, quantiles, int(1 / _RANK_ERROR)).alias("_bracket")
    )

    joined = size_aware_join(df, bounds_df, keys)
    joined = joined.withColumn(
        "_side",
        when(estimate < bounds[0], -1).when(estimate > bounds[1], 1).otherwise(0),
    )
    # A median can fall at most one rank outside the bounds, in which case it is the value closest to them.
    closest_value = when(side < 0, F.max(value)).otherwise(F.min(value))
    buckets = joined.groupBy(*keys, side, when(side == 0, value).alias("_single"))
    buckets = buckets.agg(F.count("*").alias("_rows"), closest_value.alias("_value"))

    window = Window.partitionBy(*keys)
    running_count = F.sum("_rows").over(window.orderBy(value))
    total = F.sum("_rows").over(window)
    is_middle = (running_count * 2 >= total) & (
        (running_count - col("_rows")) * 2 <= total
    )
    middle = buckets.select(
        *keys, value, total.alias("count"), is_middle.alias("_middle")
    ).filter("_middle")
    return middle.groupBy(*keys, "count").agg(
        F.min(value).alias("lower"), F.max(value).alias("upper")
    )
