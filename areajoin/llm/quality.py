"""A supervised quality classifier: interpretable rules over text statistics, evaluated without Python UDFs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, crc32, explode, xxhash64

from areajoin.llm.frames import pack_input_columns, unpack_input_columns, text_or_empty
from areajoin.llm.rule_ensemble import RuleEnsemble, RuleLearner
from areajoin.llm.text_statistics import with_statistics
from areajoin.plans.expressions import column
from areajoin.plans.partitions import ensure_parallelism


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Deterministically assign one in ``folds`` ids to the holdout set for evaluation. Null ids are never held out."""
    return (crc32(column(id_column).cast("string")) % folds).eqNullSafe(0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
    learner: RuleLearner = RuleLearner(),
) -> RuleEnsemble:
    """Train a classifier on the text statistics of at most ``max_rows`` labelled documents, sampled by id hash.

    The id is a join key, not a feature. Labels that are null, are not 0 or 1, or have no matching document are ignored,
    and rows are deduplicated. With no labels or only one class, all texts get the same score.
    """
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    valid_labels = labels.select(
        column(id_column).alias("id"), column(label).try_cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("id"), "label").limit(max_rows)
    )
    examples = with_statistics(
        ensure_parallelism(texts, "id").join(sampled_labels, "id")
    ).distinct()
    sample = (
        examples.orderBy("id", "label", "statistics")
        .limit(max_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[1:]}
    return learner.fit(statistics, np.asarray(sample["label"], float))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Existing columns with those names are overwritten. The score depends only on the full text, with null treated as
    empty, so identical texts get identical scores. Empty input gives an empty result. No shuffle is required.
    """
    df = with_statistics(pack_input_columns(docs, text=text_or_empty(text)))
    # Wrap the score in explode() so a downstream filter on it does not recompute the statistics for every rule.
    df = df.select(
        "row", explode(array(model.probability(col("statistics")))).alias("score")
    )
    return unpack_input_columns(
        df.withColumn("predicted", (col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def keep_quality(
    docs: DataFrame, model: RuleEnsemble, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, returning only the input columns."""
    scored = score_quality(
        pack_input_columns(docs, text=column(text)), model, threshold=threshold
    )
    return unpack_input_columns(scored.filter("predicted = 1"))
