import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from areajoin.llm.quality import keep_quality, score_quality, train_quality_model
from areajoin.llm.rule_ensemble import Condition, RuleEnsemble, RuleLearner
from areajoin.llm.text_statistics import with_statistics
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import random_junk_text, random_prose, table

LABELS_SCHEMA = "doc_id bigint, quality int"
UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    2.0, (((Condition("capitals", True, 0.5),), -6.0),)
)


def test_lasso_learns_sparse_rules_for_conjunction_with_noisy_labels(spark):
    rng = np.random.default_rng(13)
    features = rng.random((4000, 4))
    true_labels = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.05)
    model = RuleLearner().fit(
        dict(zip("abcd", features[:3000].T, strict=True)),
        noisy_labels[:3000].astype(float),
    )
    assert {condition.statistic for condition in model.rules[0][0]} >= {
        "a",
        "b",
    } and len(model.rules) < 60
    assert RuleEnsemble.from_json(model.to_json()) == model

    rows = [
        (*row, label)
        for row, label in zip(
            features[3000:].tolist(), true_labels[3000:].tolist(), strict=True
        )
    ]
    held_out_df = table(
        spark, rows, "a double, b double, c double, d double, truth boolean"
    )
    assert (
        held_out_df.filter(
            (model.probability(struct(*"abcd")) > 0.5) == col("truth")
        ).count()
        > 975
    )


def test_computes_statistics_for_short_text(spark):
    [(_, actual)] = collect_rows(
        with_statistics(table(spark, [(1, "Ab cd.\nAb cd.\n\nÉÉÉÉ 12!#")]))
    )
    assert actual == pytest.approx(
        {
            "n_chars": 24,
            "n_words": 6,
            "chars_per_word": 4,
            "words_per_line": 2,
            "short_words": 4 / 6,
            "word_sameness": 1 - np.log(5) / np.log(7),
            "repeated_phrases": 0,
            "repeated_lines": 1 / 3,
            "chars_in_repeated_lines": 6 / 24,
            "short_lines": 1,
            "finished_lines": 2 / 3,
            "capitals": 6 / 24,
            "digits": 2 / 24,
            "symbols": 1 / 24,
            "stops_per_word": 2 / 6,
            "commas_per_word": 0,
            "exclamations_per_word": 1 / 6,
        }
    )


def test_model_distinguishes_junk_from_prose_on_held_out_texts(spark):
    rng = random.Random(14)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(500)]
    docs_df = table(
        spark,
        [
            (
                doc_id,
                (
                    random_prose(rng, rng.randint(3, 20))
                    if is_prose
                    else random_junk_text(rng, 60)
                ),
            )
            for doc_id, is_prose in labels
        ],
    )
    labels_df = table(
        spark,
        [*labels[:300], *labels[:9], (301, None), (302, 7), (None, 1), (9999, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(
        docs_df.withColumn("label", lit("mine")), labels_df, max_rows=250
    )
    assert (
        sorted(
            collect_rows(score_quality(docs_df, model).select("doc_id", "predicted"))
        )[300:]
        == labels[300:]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)], ids=["none", "one kind"]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, labels, score):
    docs_df = table(spark, [(1, "Some text."), (2, None)])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_rows(scored_df.select("score")) == [(pytest.approx(score),)] * 2


def test_scores_full_text_and_preserves_columns_for_edge_case_rows(spark):
    expected = [(1, None), (None, ""), (2, "quiet"), (2, "quiet")]
    docs_df = table(spark, [*expected, (3, "quiet " * 50_000 + "LOUD " * 150_000)])
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "words", "statistics")}
    )
    assert_same_rows(
        collect_rows(keep_quality(docs_df, UPPERCASE_PENALTY_MODEL)),
        [(*row, *["mine"] * 3) for row in expected],
    )
    scored_df = score_quality(docs_df.limit(0), UPPERCASE_PENALTY_MODEL)
    assert scored_df.isEmpty() and scored_df.columns == [
        "doc_id",
        "text",
        "words",
        "statistics",
        "score",
        "predicted",
    ]
