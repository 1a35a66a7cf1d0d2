"""Temperature sampling: smooth the token distribution across sources, then sample each budget in shuffled blocks.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps the natural
distribution and 0 makes it uniform; lowering it increases the entropy and upsamples small sources more heavily.
"""

import bisect
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sqrt,
    substr,
    when,
    xxhash64,
)

from areajoin.llm.frames import (
    WORD_PATTERN,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from areajoin.plans.expressions import column
from areajoin.plans.joins import Measured, measure, size_aware_join
from areajoin.plans.lineage import materialize

# Each pass over the source totals evaluates every midpoint that six bisection steps could need.
_STEPS_PER_PASS = 2**6
_PASSES = 4
_ROUNDING = 1e-12
_MAX_DRAW = 2**63 - 1


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mixture.

    ``entropy`` is the target entropy of the weights, normalised by that of uniform weights; the distribution is
    smoothed only enough to reach it. ``max_epochs`` caps how often a source is repeated and takes precedence over
    ``entropy``. If ``entropy`` is None, the most uniform distribution within that cap is used. ``budget`` is the
    size of the mixture as a multiple of the input token count.
    """

    entropy: float | None = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError("entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "budget must be positive, and cannot be met if it exceeds max_epochs"
            )


@dataclass(frozen=True)
class Mixture:
    """The selected ``exponent``, per-source statistics in ``sources``, and the sampled ``documents``."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


class _ExponentTrial(NamedTuple):
    exponent: float
    normaliser: float
    entropy: float
    most_epochs: float


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture that meets the target. ``tokens`` is the per-row token count (default: words in ``text``).

    ``documents`` has one row each time a document is sampled, with its source's ``weight``, a zero-based ``epoch``
    and a ``position`` in [0, 1). These three replace input columns with the same names. Sorting by position
    interleaves the sources according to their weights. Each source meets its budget to within half a document, and
    the sample counts of its documents differ by at most one.

    Null is treated as a separate source. Null and empty texts have zero tokens and are sampled like any other, but a
    source with no tokens gets no weight. Within a source, rows with duplicate or null ids are sampled together.
    Equal token shares get equal weights, and empty input produces an empty mixture.
    """
    tokens = (
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    df = pack_input_columns(
        docs,
        key=coalesce(concat(lit("="), column(source).cast("string")), lit("")),
        draw=xxhash64(lit(seed), column(id_column)),
        tokens=greatest(tokens.cast("bigint"), lit(0)),
    )
    token_counts = materialize(df.drop("row"))
    totals = token_counts.groupBy("key").agg(
        count("*").alias("n_docs"), F.sum("tokens").alias("n_tokens")
    )
    totals = measure(
        totals.filter("n_tokens > 0"),
        tokens=F.sum("n_tokens"),
        fewest=F.min("n_tokens"),
    )

    best_trial = (
        _bisect_exponent(totals, target)
        if totals.count
        else _ExponentTrial(1.0, 1.0, 1.0, 0.0)
    )
    total_tokens = totals.stats.tokens or 1
    weight = (
        F.pow(col("n_tokens") / total_tokens, best_trial.exponent)
        / best_trial.normaliser
    )
    budget = F.round(weight * (target.budget * total_tokens)).cast("bigint")
    # Use sqrt(n_docs) blocks per source to limit each downstream window partition to about sqrt(n_docs) rows.
    plan = measure(
        totals.rows.withColumns(
            {"weight": weight, "budget": budget, "blocks": ceil(sqrt("n_docs"))}
        )
    )

    scheduled_docs = size_aware_join(
        _assign_blocks(df, plan),
        _schedule_blocks(_assign_blocks(token_counts, plan), seed),
        ["key", "block"],
    )
    source_name = when(col("key") != "", substr("key", lit(2))).alias("source")
    return Mixture(
        best_trial.exponent,
        plan.rows.select(source_name, "n_docs", "n_tokens", "weight", "budget"),
        unpack_input_columns(
            scheduled_docs.filter("draw <= last_draw"), "weight", "epoch", "position"
        ),
    )


def _bisect_exponent(totals: Measured, target: MixTarget) -> _ExponentTrial:
    """Find the exponent by bisection. Entropy and epochs both decrease as it increases, so one search covers both."""

    def within_epoch_limit(trial: _ExponentTrial) -> bool:
        return trial.most_epochs <= target.max_epochs * (1 + _ROUNDING)

    def needs_more_smoothing(trial: _ExponentTrial) -> bool:
        return within_epoch_limit(trial) and (
            target.entropy is None or trial.entropy < target.entropy - _ROUNDING
        )

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        exponents = [
            low + (high - low) * step / _STEPS_PER_PASS
            for step in range(_STEPS_PER_PASS + 1)
        ]
        trials = _evaluate_exponents(totals, exponents, target.budget)
        upper_index = bisect.bisect_left(trials, True, key=needs_more_smoothing)
        lower_trial = trials[max(upper_index - 1, 0)]
        upper_trial = trials[min(upper_index, _STEPS_PER_PASS)]
        low, high = lower_trial.exponent, upper_trial.exponent
        if low == high:
            break
    return lower_trial if within_epoch_limit(lower_trial) else upper_trial


def _evaluate_exponents(
    totals: Measured, exponents: list[float], budget: float
) -> list[_ExponentTrial]:
    """Evaluate each candidate exponent. Sums use decimals so that results do not depend on row order."""
    share = col("n_tokens") / totals.stats.tokens
    raw_weight = F.pow(share, "exponent")
    sums = (
        totals.rows.coalesce(1 + totals.count // 100_000)
        .withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(
            *(
                F.sum(term.cast("decimal(38,24)")).cast("double")
                for term in (raw_weight, raw_weight * log(raw_weight))
            )
        )
    )
    min_share = totals.stats.fewest / totals.stats.tokens
    trials = []
    for exponent, normaliser, log_sum in sorted(sums.collect()):
        entropy = (
            (math.log(normaliser) - log_sum / normaliser) / math.log(totals.count)
            if totals.count > 1
            else 1.0
        )
        trials.append(
            _ExponentTrial(
                exponent,
                normaliser,
                entropy,
                budget * min_share ** (exponent - 1) / normaliser,
            )
        )
    return trials


def _assign_blocks(df: DataFrame, plan: Measured) -> DataFrame:
    return size_aware_join(df, plan, ["key"]).withColumn(
        "block", pmod("draw", "blocks")
    )


def _schedule_blocks(token_counts: DataFrame, seed: int) -> DataFrame:
    """Return the blocks sampled in each ``epoch``, with their ``position`` and inclusive hash cutoff ``last_draw``.

    Each source's blocks are reshuffled every epoch and taken in order until the cumulative token count reaches
    the budget.
    """
    blocks = token_counts.groupBy("key", "block", "n_tokens", "budget").agg(
        F.sum("tokens").alias("size")
    )
    schedule = blocks.filter("budget > 0").withColumn(
        "epoch", expr("explode(sequence(0, (budget - 1) div n_tokens))")
    )
    epoch_window = Window.partitionBy("key", "epoch").orderBy(
        xxhash64(lit(seed), "key", "epoch", "block"), "block"
    )
    start_offset = (
        col("epoch") * col("n_tokens") + F.sum("size").over(epoch_window) - col("size")
    )
    schedule = materialize(
        schedule.withColumn("start", start_offset)
        .filter("start < budget OR start + size = budget")
        .selectExpr(
            "key",
            "block",
            "size",
            "budget - start AS room",
            "int(epoch) epoch",
            "start / budget AS position",
        )
    )

    schedule_columns = ["key", "block", "epoch", "position"]
    partial_blocks = size_aware_join(
        token_counts.select("key", "block", "draw", "tokens"),
        schedule.filter("size > room"),
        ["key", "block"],
    )
    partial_blocks = partial_blocks.groupBy(*schedule_columns, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    midpoint = (
        F.sum("tokens").over(Window.partitionBy("key").orderBy("draw"))
        - col("tokens") / 2
    )
    partial_blocks = (
        partial_blocks.withColumn("middle", midpoint)
        .filter("middle <= room")
        .groupBy(*schedule_columns)
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        schedule.filter("size <= room")
        .select(*schedule_columns, lit(_MAX_DRAW).alias("last_draw"))
        .union(partial_blocks)
    )
