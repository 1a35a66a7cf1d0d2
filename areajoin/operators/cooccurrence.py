"""Find pairs of groups that have at least two members in common."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from areajoin.plans.joins import Measured, measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import target_partition_count


def count_shared_members(memberships: DataFrame) -> DataFrame:
    """Count ``shared`` members per pair ``group_a`` < ``group_b``, from distinct ``group`` and ``member`` rows.

    Only pairs sharing at least two members are returned, but a naive self-join would pair nearly all groups on one
    very frequent member. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids that without losing a pair:
    each group's most frequent member (its suffix) is excluded from the join, and two groups with two members in
    common still match on another one. Of two different suffixes, only the less frequent can be in both groups, and
    it is looked up afterwards.

    Candidate pairs grow quadratically with a member's frequency, so they are counted in the task that generates them.
    """
    frequencies = (
        memberships.groupBy("member").agg(count("*").alias("reach")).filter("reach > 1")
    )
    # Replace each member with its rank in ascending frequency order, which also keeps the rows narrow.
    ranks = measure(
        frequencies.orderBy("reach", "member").select(
            "member", monotonically_increasing_id().alias("rank")
        )
    )
    ranked = materialize(
        size_aware_join(memberships, ranks, ["member"]).select("group", "rank")
    )
    suffixes = measure(ranked.groupBy("group").agg(F.max("rank").alias("held")))
    prefixes = measure(
        size_aware_join(ranked, suffixes, ["group"])
        .filter("rank < held")
        .select("rank", "group", "held")
    )

    # Two groups with the same suffix share that member and need no lookup, so the lookup group is null.
    lookup_group = expr(
        "CASE WHEN held_a < held_b THEN group_b WHEN held_b < held_a THEN group_a END"
    ).alias("group")
    lookup_rank = least("held_a", "held_b").alias("rank")
    pairs = (
        _generate_group_pairs(prefixes)
        .groupBy("task", "group_a", "group_b", lookup_rank, lookup_group)
        .count()
    )

    suffix_ranks = suffixes.rows.selectExpr("held AS rank").distinct()
    suffix_lookup = size_aware_join(prefixes.rows, suffix_ranks, ["rank"], "left_semi")
    joined = size_aware_join(pairs, suffix_lookup, ["group", "rank"], "left")
    shared_expr = "count + int(`group` IS NULL OR held IS NOT NULL) AS shared"
    return joined.selectExpr("group_a", "group_b", shared_expr).filter("shared >= 2")


def _generate_group_pairs(prefixes: Measured) -> DataFrame:
    """Return one row per group pair and shared prefix member, partitioned by a ``task`` derived from the pair."""
    pair_count = (
        prefixes.rows.groupBy("rank")
        .count()
        .selectExpr("sum(count * (count - 1) div 2)")
        .first()[0]
        or 0
    )
    num_partitions = target_partition_count(
        prefixes.rows.sparkSession, prefixes.count + pair_count
    )
    left, right = (
        prefixes.rows.toDF("rank", f"group_{side}", f"held_{side}") for side in "ab"
    )
    if prefixes.fits_broadcast:
        left = left.withColumn(
            "task", _block("group_a", num_partitions)
        ).repartitionById(num_partitions, "task")
        return left.join(broadcast(right), "rank").filter("group_a < group_b")

    # Each task joins one block of groups with another. A row is replicated only to blocks in which it has a match.
    num_blocks = math.ceil(math.sqrt(num_partitions))
    block_ranges = prefixes.rows.groupBy(
        "rank", _block("group", num_blocks).alias("block")
    )
    block_ranges = measure(
        block_ranges.agg(
            F.min("group").alias("lowest"), F.max("group").alias("highest")
        )
    )

    def replicate_to_blocks(
        df: DataFrame, condition: str, task_id: Column
    ) -> DataFrame:
        replicated = size_aware_join(df, block_ranges, ["rank"]).filter(condition)
        return replicated.select(*df.columns, task_id.alias("task")).repartitionById(
            num_blocks**2, "task"
        )

    left = replicate_to_blocks(
        left,
        "highest > group_a",
        _block("group_a", num_blocks) * num_blocks + col("block"),
    )
    right = replicate_to_blocks(
        right,
        "lowest < group_b",
        col("block") * num_blocks + _block("group_b", num_blocks),
    )
    return left.join(right.hint("merge"), ["task", "rank"]).filter("group_a < group_b")


def _block(group_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(group_col), lit(num_blocks)).cast("int")
